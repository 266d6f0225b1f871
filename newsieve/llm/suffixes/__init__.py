"""Exact substring deduplication across documents using suffix sorting."""
