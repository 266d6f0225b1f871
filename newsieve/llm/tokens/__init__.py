"""Subword encoding, decoding and token counting, vectorised over Arrow batches and computed once per distinct word."""
