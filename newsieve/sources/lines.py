"""Readers for line-oriented query, stop word and article files.

Each reader accepts plain or compressed text files, or a Parquet table of the same lines (a path ending in
``.parquet``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from newsieve import schemas
from newsieve.functions.text import Analyzer
from newsieve.scale.ordering import globalize_row_numbers
from newsieve.scale.scratch import materialize
from newsieve.sources.files import Location

# Stop words are compiled into the analyzer expression, so the list is treated as configuration and capped in size.
MAX_STOPWORD_LINES = 100_000

# The default stop words are Spark's English list, adjusted to reproduce the scores in legacy ranking files.
_EXCLUDED_STOPWORDS = {"now", "who", "will"}
_EXTRA_STOPWORDS = {"make", "without"}


def _is_parquet_path(path: Location) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession,
    paths: Location | Sequence[Location],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read all lines, including blank ones, as ``(line_no, line)``, numbered from 1 across files in name order.

    Text lines can only be numbered after every input split has been counted. To scan a large corpus only once, pass
    any per-line processing as ``transform``. It replaces ``line`` with the columns the caller needs and must preserve
    all rows and all other columns. Only its output is materialized and numbered.
    """
    paths = (
        [str(paths)] if isinstance(paths, Location) else [str(path) for path in paths]
    )
    is_parquet = [_is_parquet_path(path) for path in paths]
    if all(is_parquet):
        df = spark.read.schema(schemas.ARTICLE_LINES).parquet(*paths)
        return materialize(transform(df)) if transform else df
    if any(is_parquet):
        raise ValueError(
            "text files and line tables cannot be read together: their line numbers would collide"
        )

    df = spark.read.text(paths).select(
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )
    return globalize_row_numbers(
        materialize(transform(df) if transform else df),
        [],
        ["_file", "_split"],
        "line_no",
    )


def read_query_lines(spark: SparkSession, path: Location) -> DataFrame:
    """Read a query file as ``(query_id, query_text)``, using the line number as the id."""
    if _is_parquet_path(path):
        return spark.read.schema(schemas.QUERY_LINES).parquet(str(path))
    return read_lines(spark, path).toDF(*schemas.QUERY_LINES.names)


def read_analyzer(spark: SparkSession, path: Location | None) -> Analyzer:
    """Build an analyzer from a file with one stop word per line, or the default English list if ``path`` is None."""
    if path is None:
        return Analyzer(
            set(StopWordsRemover.loadDefaultStopWords("english")) - _EXCLUDED_STOPWORDS
            | _EXTRA_STOPWORDS
        )
    stopwords_df = spark.read.load(
        str(path), "parquet" if _is_parquet_path(path) else "text", schemas.STOPWORDS
    )
    stopwords = [row.word for row in stopwords_df.dropna().take(MAX_STOPWORD_LINES + 1)]
    if len(stopwords) > MAX_STOPWORD_LINES:
        raise ValueError(
            f"{path} has more than {MAX_STOPWORD_LINES} lines and cannot be a stop word list"
        )
    return Analyzer(stopwords)
