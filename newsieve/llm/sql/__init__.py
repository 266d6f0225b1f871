"""DuckDB reference implementations of the reports expressible in SQL, for cross-checking on small datasets."""

from __future__ import annotations

from importlib.resources import files


def duckdb_sql(report: str) -> str:
    """Load the SQL statement for a report. The statement references the corpus tables by name."""
    return files(__name__).joinpath(f"{report}.sql").read_text("utf-8")
