"""Batch jobs that read from input paths and write to output directories."""
