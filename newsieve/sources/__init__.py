"""Readers and writers for text files, article JSON, Parquet tables, ranking files and committed table sets."""
