"""Predefined reports over an archive directory; each is a function of ``(spark, data_dir)``."""
