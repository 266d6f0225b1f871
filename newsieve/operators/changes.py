"""Change data capture (CDC) for article upserts and deletes, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, struct

from newsieve.functions.articles import scored_text
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize

UPSERT, DELETE = "upsert", "delete"


def is_valid_change() -> Column:
    """Return whether a change has an article id, a timestamp and a supported operation. Never null."""
    is_supported_op = col("op").eqNullSafe(UPSERT) | col("op").eqNullSafe(DELETE)
    return is_supported_op & col("id").isNotNull() & col("changed_at").isNotNull()


def is_upsert() -> Column:
    """Return whether a change is a valid upsert."""
    return is_valid_change() & (col("op") == UPSERT)


def extract_change_texts(changes: DataFrame) -> DataFrame:
    """Return the valid changes with their change metadata, article ``id``, ``title`` and scored ``text``."""
    columns = ["id", "change_id", "op", "changed_at", "arrived_at", "title"]
    return changes.filter(is_valid_change()).select(
        *columns, scored_text().alias("text")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each id, breaking ``changed_at`` ties by the highest ``change_id``."""
    latest_first = [desc("changed_at"), desc("change_id")]
    return top_n_per_group(
        changes.filter(is_valid_change()), ["id"], latest_first, 1, rank="_rank"
    ).drop("_rank")


def filter_newer_changes(
    latest_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Keep changes that are newer than the ``(changed_at, change_id)`` already applied for their id, if any."""
    version = struct("changed_at", "change_id")
    joined = latest_changes.join(
        applied_changes.select("id", version.alias("_applied")), "id", "left"
    )
    return joined.filter(col("_applied").isNull() | (version > col("_applied"))).select(
        latest_changes.columns
    )


def build_base_snapshot(articles: DataFrame) -> DataFrame:
    """Deduplicate articles by id, keeping the row with the lowest ``doc_id``, and drop the ``doc_id`` column.

    Articles with a null id are excluded because no change can refer to them.
    """
    with_id = articles.filter(col("id").isNotNull())
    id_counts = with_id.groupBy("id").agg(
        F.min("doc_id").alias("_first"), count("*").alias("_copies")
    )
    joined = skew_aware_join(
        with_id,
        materialize(id_counts.filter("_copies > 1")),
        "id",
        "left",
        salt_by="doc_id",
    )
    return joined.filter(col("doc_id") == coalesce("_first", "doc_id")).drop(
        "doc_id", "_first", "_copies"
    )


def apply_latest_changes(snapshot: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the materialized latest changes into a snapshot, adding ``change_id`` (null for unchanged articles).

    The inputs may both hold full articles or both hold the same derived columns.
    """
    upserts = latest_changes.filter(col("op") == UPSERT).select(
        *snapshot.columns, "change_id"
    )
    return snapshot.join(latest_changes, "id", "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def get_current_articles(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current version of every article that has an id and has not been deleted."""
    return apply_latest_changes(
        build_base_snapshot(articles), materialize(get_latest_changes(changes))
    )
