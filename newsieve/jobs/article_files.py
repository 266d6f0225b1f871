"""Jobs for validating and sharding article files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, pmod

from newsieve.operators.validation import inspect_lines, find_line_problems
from newsieve.scale.ordering import add_row_numbers
from newsieve.sources.article_json import raise_on_first_bad_line
from newsieve.sources.files import Location
from newsieve.sources.lines import read_lines
from newsieve.sources.tables import write_table

DEFAULT_SHARDS = 24


def validate_files(
    spark: SparkSession,
    article_files: Location | Sequence[Location],
    output: Location,
    *,
    fail: bool = False,
) -> DataFrame:
    """Write and return a report of every line that would fail a strict search or distort its results.

    With ``fail``, write the report and then raise an error identifying the first invalid line.
    """
    report = write_table(
        find_line_problems(read_lines(spark, article_files, inspect_lines)), output
    )
    if fail:
        raise_on_first_bad_line(report)
    return report


def shard_files(
    spark: SparkSession,
    article_files: Location | Sequence[Location],
    output: Location,
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Distribute lines round-robin across ``num_shards`` directories and return the written table.

    Line numbers are preserved, and shard sizes differ by at most one line. Every task writes to all shards, so no
    shuffle is needed when line numbers are contiguous. Row numbers are only computed if there are gaps.
    """
    lines = read_lines(spark, article_files)
    count, min_line_no, max_line_no = lines.agg(
        F.count("*"), F.min("line_no"), F.max("line_no")
    ).first()
    if count == 0 or max_line_no - min_line_no + 1 == count:
        numbered = lines.withColumn("turn", col("line_no"))
    else:
        numbered = add_row_numbers(lines, [], [asc("line_no")], "turn")
    sharded = numbered.select(
        "line_no", "line", pmod("turn", lit(num_shards)).cast("int").alias("shard")
    )
    return write_table(sharded, output, "shard")
