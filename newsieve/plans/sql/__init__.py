"""DuckDB reference implementations of the reports expressible in SQL, for cross-checking results on small data.

The SQL specifies the expected results and is not optimized. The archive's tables must be registered under their names.
"""

from __future__ import annotations

from importlib.resources import files


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def with_definitions(query: str) -> str:
    """Combine the shared ``definitions.sql`` and ``query`` into a single statement."""
    return f"{_read('definitions')}SELECT * FROM (\n{query})"


def duckdb_sql(report: str) -> str:
    """Load ``<report>.sql`` and return a single statement that computes the report."""
    return with_definitions(_read(report))
