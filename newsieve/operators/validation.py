"""Validate an article file before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    explode,
    isnull,
    json_object_keys,
    lit,
    when,
)

from newsieve.operators.titles import with_first_copy_values
from newsieve.schemas import ARTICLE_COLUMNS
from newsieve.sources.article_json import is_accepted, parse_articles


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Run row-level checks, replacing ``line`` with the article's ``id`` and an array of ``problems``."""
    checks = {
        "unknown_field": exists(
            json_object_keys("line"), lambda key: ~key.isin(ARTICLE_COLUMNS)
        ),
        "no_id": isnull("id"),
        "no_title": isnull("title"),
        "no_contents": isnull("contents"),
        "null_block": exists("contents", isnull),
    }
    failed_checks = array_compact(
        array(*(when(failed, problem) for problem, failed in checks.items()))
    )
    problems = when(is_accepted(), failed_checks).otherwise(array("status"))
    passthrough_columns = [column for column in lines.columns if column != "line"]
    return parse_articles(lines).select(
        *passthrough_columns, "id", problems.alias("problems")
    )


def find_line_problems(inspected_lines: DataFrame) -> DataFrame:
    """Return ``(line_no, problem, id)`` rows from materialized :func:`inspect_lines` output, plus duplicate IDs."""
    row_problems = inspected_lines.select(
        "line_no", explode("problems").alias("problem"), "id"
    )
    copies = with_first_copy_values(
        inspected_lines.select(col("line_no").alias("doc_id"), "id")
    )
    duplicates = copies.filter(col("doc_id") != col("first_doc_id"))
    return row_problems.unionByName(
        duplicates.select(
            col("doc_id").alias("line_no"), lit("repeated_id").alias("problem"), "id"
        )
    )
