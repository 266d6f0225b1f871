"""Batch search job that reads a query file and article files and writes one ranking file per query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from newsieve.functions.distance import REDUNDANCY_THRESHOLD_PCT
from newsieve.operators.profiles import STANDARD, Profile
from newsieve.operators.queries import analyze_queries
from newsieve.operators.search import RESULTS_PER_QUERY, Search
from newsieve.scale.joins import join_large_table
from newsieve.scale.scratch import run_concurrently
from newsieve.scale.sizing import spread
from newsieve.sources.article_json import (
    is_accepted,
    raise_on_first_bad_line,
    parse_articles,
)
from newsieve.sources.files import Location
from newsieve.sources.lines import read_analyzer, read_lines, read_query_lines
from newsieve.sources.ranking_files import write_rankings
from newsieve.sources.store import Replace, TableStore


def _quarantine_store(spark: SparkSession, output: Location) -> TableStore:
    return TableStore(spark, f"{output}/quarantine")


def read_quarantine(spark: SparkSession, output: Location) -> DataFrame:
    """Return ``(line_no, status, line)`` for the lines quarantined by the latest search written to ``output``."""
    return _quarantine_store(spark, output).read("lines")


def run_search(
    spark: SparkSession,
    query_file: Location,
    article_files: Location | Sequence[Location],
    output: Location,
    *,
    stopwords: Location | None = None,
    profile: Profile = STANDARD,
    limit: int = RESULTS_PER_QUERY,
    threshold_pct: int = REDUNDANCY_THRESHOLD_PCT,
    fail_on_bad_lines: bool = False,
) -> DataFrame:
    """Run every query, write the ranking files followed by the completion marker, and return the results.

    Each accepted article line becomes a document, with its line number as ``doc_id``. Blank and malformed lines are
    quarantined under ``output``; with ``fail_on_bad_lines`` they instead fail the job before it writes anything. The
    article files are read, parsed and analyzed in a single pass.
    """
    analyzer = read_analyzer(spark, stopwords)
    queries = analyze_queries(read_query_lines(spark, query_file), analyzer)

    def parse_and_analyze(raw_lines: DataFrame) -> DataFrame:
        parsed = parse_articles(spread(raw_lines)).withColumn(
            "line", when(~is_accepted(), col("line"))
        )
        return profile.measure(
            parsed, queries, analyzer, *raw_lines.columns, "status", "id", "title"
        )

    lines = read_lines(spark, article_files, parse_and_analyze)
    rejected = lines.filter(~is_accepted()).select("line_no", "status", "line")
    if fail_on_bad_lines:
        raise_on_first_bad_line(
            rejected.select("line_no", col("status").alias("problem"))
        )
    documents = (
        lines.filter(is_accepted())
        .drop("status", "line")
        .withColumnRenamed("line_no", "doc_id")
    )

    search = Search.of_measured(documents, queries, profile)
    results, _ = run_concurrently(
        spark,
        lambda: search.distinct_results(limit, threshold_pct),
        lambda: _quarantine_store(spark, output).commit({"lines": Replace(rejected)}),
    )
    write_rankings(queries, results, output)
    results_with_ids = join_large_table(
        results, documents.select("doc_id", "id"), "doc_id"
    )
    return results_with_ids.select("query_id", "rank", "doc_id", "id", "score", "title")
