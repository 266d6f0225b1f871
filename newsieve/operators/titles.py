"""Resolve duplicate articles: those that share an ``id`` are all displayed with the values of the first copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize


def with_first_copy_values(
    documents: DataFrame, *columns: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``(doc_id, id, first_doc_id, copies)`` per document, with ``columns`` taken from its first copy.

    The first copy has the lowest ``doc_id`` for its ``id``; documents with a null ``id`` are treated as unique. Only
    duplicated IDs are joined back, so that side of the join is usually small enough to broadcast.
    """
    row_values = struct("doc_id", *columns)
    grouped = documents.filter(col("id").isNotNull()).groupBy("id")
    duplicates = grouped.agg(
        count("*").alias("copies"), min_by(row_values, "doc_id").alias("first")
    ).filter("copies > 1")
    first_copy = coalesce("first", row_values)
    return skew_aware_join(
        documents, materialize(duplicates), "id", "left", salt_by="doc_id"
    ).select(
        "doc_id",
        "id",
        first_copy["doc_id"].alias("first_doc_id"),
        coalesce("copies", lit(1)).alias("copies"),
        *(first_copy[column].alias(column) for column in columns),
        *carry,
    )


def get_display_titles(documents: DataFrame, *carry: str) -> DataFrame:
    """Return ``(doc_id, first_doc_id, copies, title)``, using the first copy's raw title (empty if null)."""
    return (
        with_first_copy_values(documents, "title", carry=carry)
        .drop("id")
        .fillna("", "title")
    )
