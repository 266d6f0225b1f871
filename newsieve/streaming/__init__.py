"""Structured Streaming jobs that update tables incrementally and recover from restarts."""
