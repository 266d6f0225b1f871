"""Ranked lexical search: exact BM25 top-k retrieval using range-maximum tables over posting lists."""
