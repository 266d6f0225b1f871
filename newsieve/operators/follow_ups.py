"""Follow-up query suggestions mined from the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_distinct, log2, unix_micros

from newsieve.functions.time import MICROS_PER_MINUTE
from newsieve.functions.weighting import score_level
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import add_row_numbers, top_n_per_group
from newsieve.scale.scratch import materialize


def count_query_transitions(
    search_log: DataFrame, query_texts: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Count the distinct users who followed one query directly with a different one within ``gap_minutes``.

    Returns a materialized ``(query_key, next_key, users)`` table. Uses distributed row numbering and a self-join so
    that a bot's requests never end up in a single skewed window partition.
    """
    valid_log = search_log.dropna(subset=["user_id", "requested_at"]).dropDuplicates(
        ["request_id"]
    )
    keyed = skew_aware_join(
        valid_log,
        query_texts.select("query_text", "query_key"),
        "query_text",
        salt_by="request_id",
    )
    requests = keyed.select(
        "user_id", unix_micros("requested_at").alias("at"), "request_id", "query_key"
    )
    numbered = add_row_numbers(
        materialize(requests), ["user_id"], [asc("at"), asc("request_id")], "turn"
    )
    next_requests = numbered.selectExpr(
        "user_id", "turn - 1 AS turn", "at AS next_at", "query_key AS next_key"
    )
    within_gap = col("next_at") - col("at") <= gap_minutes * MICROS_PER_MINUTE
    transitions = numbered.join(next_requests, ["user_id", "turn"]).filter(
        within_gap & (col("query_key") != col("next_key"))
    )
    return materialize(
        transitions.groupBy("query_key", "next_key").agg(
            count_distinct("user_id").alias("users")
        )
    )


def suggest_follow_ups(
    transition_counts: DataFrame, answerable_keys: DataFrame, limit: int = 5
) -> DataFrame:
    """For each query key, rank the ``answerable_keys`` that follow it more often than expected by chance.

    The score is the user count multiplied by the pointwise mutual information (PMI) of the two keys.
    """
    with_totals = transition_counts
    users = col("users")
    for key, other_key in (("query_key", "next_key"), ("next_key", "query_key")):
        totals = transition_counts.groupBy(key).agg(F.sum(users).alias(f"of_{key}"))
        with_totals = skew_aware_join(
            with_totals, materialize(totals), key, salt_by=other_key
        )
    observed = users.cast("decimal(19)") * transition_counts.agg(F.sum(users)).scalar()
    expected = col("of_query_key").cast("decimal(19)") * col("of_next_key")
    scored = with_totals.filter(observed > expected).withColumn(
        "score", users * log2(observed.cast("double") / expected)
    )
    candidates = skew_aware_join(
        scored,
        answerable_keys.toDF("next_key"),
        "next_key",
        "left_semi",
        salt_by="query_key",
    )
    ranked = top_n_per_group(
        candidates, ["query_key"], [score_level().desc(), asc("next_key")], limit
    )
    return ranked.select("query_key", "rank", "next_key", "users", "score")
