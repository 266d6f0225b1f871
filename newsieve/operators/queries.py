"""Query table operations. A query table has a unique ``query_id`` and the query's ``terms``."""

from __future__ import annotations

from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, size, transform

from newsieve.functions.arrays import term_counts
from newsieve.functions.text import Analyzer
from newsieve.scale.scratch import materialize

_MAX_LISTED_TERMS = 10_000
_MAX_LISTED_QUERIES = 1000

_query_terms_cache: WeakKeyDictionary[DataFrame, dict[int, list[str]] | None] = (
    WeakKeyDictionary()
)


def analyze_queries(query_lines: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Build a materialized query table from ``(query_id, query_text)`` rows, keeping blank and duplicate lines."""
    return materialize(query_lines.withColumn("terms", analyzer.terms("query_text")))


def with_term_counts(queries: DataFrame) -> DataFrame:
    """Add ``term_counts``: the frequency within the query of each element of ``terms``."""
    counts = transform(
        "terms", lambda term: size(F.filter("terms", lambda other: other == term))
    )
    return queries.withColumn("term_counts", counts)


def explode_query_terms(queries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per query and distinct term, with its count (``uses``) and relative frequency (``weight``)."""
    term_freqs = queries.select(
        "query_id",
        *passthrough_cols,
        size("terms").alias("size"),
        inline(term_counts("terms")),
    )
    weight = col("tf") / col("size")
    return term_freqs.select(
        "query_id",
        *passthrough_cols,
        "term",
        col("tf").alias("uses"),
        weight.alias("weight"),
    )


def count_query_term_uses(queries: DataFrame) -> DataFrame:
    """Count each term's occurrences across all queries as ``query_uses`` and materialize the result."""
    terms = queries.select(explode("terms").alias("term"))
    return materialize(terms.groupBy("term").agg(count("*").alias("query_uses")))


def collect_queries_if_small(queries: DataFrame) -> dict[int, list[str]] | None:
    """Collect a materialized query table as ``{query_id: terms}``, or return None if too large to inline in a plan."""
    if queries not in _query_terms_cache:
        rows = (
            queries.select("query_id", "terms")
            .coalesce(1)
            .take(_MAX_LISTED_QUERIES + 1)
        )
        is_small = (
            len(rows) <= _MAX_LISTED_QUERIES
            and sum(len(row.terms) for row in rows) <= _MAX_LISTED_TERMS
        )
        _query_terms_cache[queries] = dict(rows) if is_small else None
    return _query_terms_cache[queries]


def collect_terms_if_small(queries: DataFrame) -> list[str] | None:
    """Collect the distinct query terms, or return None if there are too many to inline in a plan.

    The list lets text analysis and index scans filter out other terms early. Without it, a later join filters them.
    """
    if (
        "query_id" in queries.columns
        and (terms_by_query := collect_queries_if_small(queries)) is not None
    ):
        return sorted({term for terms in terms_by_query.values() for term in terms})
    terms = (
        queries.select(explode("terms").alias("term"))
        .distinct()
        .take(_MAX_LISTED_TERMS + 1)
    )
    return (
        sorted(row.term for row in terms) if len(terms) <= _MAX_LISTED_TERMS else None
    )


def build_in_predicate(column: str, terms: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate. One string is much cheaper to send to the JVM than one literal per term."""
    return f"{column} IN ({', '.join(map(repr, terms)) or 'NULL'})"
