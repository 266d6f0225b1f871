"""Text scoring with a small language model trained on the corpus itself."""
