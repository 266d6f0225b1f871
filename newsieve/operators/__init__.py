"""Information retrieval operators implemented as DataFrame transformations."""
