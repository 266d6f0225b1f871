"""DataFrame utilities that keep jobs balanced and restartable under key skew."""
