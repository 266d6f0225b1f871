"""Run SQL scripts that use the library's functions.

A script is a query that references tables through placeholders such as ``{articles}``. Spark recomputes a common table
expression at every reference, so a script may also be a series of queries, each under a ``-- table: name`` header. All
but the last are materialized once, and later queries reference them as ``{name}``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from newsieve.functions.text import Analyzer
from newsieve.scale.scratch import materialize
from newsieve.sql.functions import register_functions

_TABLE_HEADER_PATTERN = re.compile(r"^-- table: (\w+) *$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}|[{}]")
# SQL functions are session-scoped, so scripts with different stop words must not run concurrently.
_running = Lock()


def packaged_script(name: str) -> str:
    """Return the text of a SQL script bundled with the library."""
    return files(__package__).joinpath(f"{name}.sql").read_text("utf-8")


def _run_query(
    spark: SparkSession, query: str, tables: dict[str, DataFrame]
) -> DataFrame:
    """Run a query, substituting table placeholders. Other braces, such as those in a regex, are preserved."""

    def escape_braces(match: re.Match) -> str:
        return (
            match[0]
            if match[1] in tables
            else match[0].replace("{", "{{").replace("}", "}}")
        )

    return (
        spark.sql(_PLACEHOLDER_PATTERN.sub(escape_braces, query), **tables)
        if tables
        else spark.sql(query)
    )


def run_script(
    spark: SparkSession, script: str, analyzer: Analyzer, /, **tables: DataFrame
) -> DataFrame:
    """Run a script and return the result of its last query."""
    preamble, *sections = _TABLE_HEADER_PATTERN.split(script)
    *intermediate_queries, (_, final_query) = list(
        zip(sections[::2], sections[1::2])
    ) or [(None, preamble)]
    with _running:
        register_functions(spark, analyzer)
        for name, query in intermediate_queries:
            tables[name] = materialize(_run_query(spark, query, tables))
        return _run_query(spark, final_query, tables)
