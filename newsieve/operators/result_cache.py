"""Evaluate result cache staleness and hit rates against the logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    sequence,
    when,
)

from newsieve.operators.changes import DELETE, UPSERT, is_valid_change
from newsieve.operators.search import Search
from newsieve.scale.as_of import as_of_join
from newsieve.scale.inversions import BLOCK_ROWS, with_inversions
from newsieve.scale.joins import join_large_table, skew_aware_join
from newsieve.scale.ordering import add_row_numbers
from newsieve.scale.scratch import materialize


def deduplicate_and_key_requests(
    search_log: DataFrame, texts: DataFrame, *columns: str
) -> DataFrame:
    """Materialize the distinct requests that have terms, with their ``query_key`` from :func:`analyze_logged_texts`."""
    keyed = skew_aware_join(
        search_log,
        texts.select("query_text", "query_key"),
        "query_text",
        salt_by="request_id",
    )
    return materialize(keyed.select("request_id", "query_key", *columns).distinct())


def get_result_states_as_of(
    search: Search, requests: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ``state`` of each cached result at request time, for every request that has a timestamp.

    The state is ``original``, ``revised`` or ``withdrawn``, with the ``change_id`` and ``title`` in effect at that
    time. Only rows whose article had already changed by then go through the as-of join.
    """
    valid_changes = changes.filter(is_valid_change()).select(
        "id", "changed_at", "change_id", "op", "title"
    )
    results = (
        search.distinct_hits()
        .join(search.queries, "query_id")
        .select("query_key", "rank", "doc_id", "title")
    )
    results_with_ids = materialize(
        join_large_table(
            results, search.corpus.documents.select("doc_id", "id"), "doc_id"
        )
    )
    first_changes = materialize(
        valid_changes.groupBy("id").agg(F.min("changed_at").alias("first_change"))
    )
    cache = materialize(
        skew_aware_join(
            results_with_ids, first_changes, "id", "left", salt_by="query_key"
        )
    )

    served_results = skew_aware_join(
        requests.dropna(subset="requested_at"), cache, "query_key", salt_by="request_id"
    )
    is_stale = col("first_change") <= col("requested_at")
    result_cols = ["request_id", "rank", "doc_id"]
    fresh_results = served_results.filter(~is_stale.eqNullSafe(True)).select(
        *result_cols, lit("original").alias("state"), "title"
    )
    stale_results = materialize(
        served_results.filter(is_stale).select(*result_cols, "id", "requested_at")
    )
    with_changes = as_of_join(
        stale_results,
        valid_changes,
        "id",
        "requested_at",
        "changed_at",
        highest="change_id",
        salt_by="request_id",
    )
    state = when(col("op") == DELETE, "withdrawn").otherwise("revised").alias("state")
    title = when(col("op") == UPSERT, col("title")).alias("title")
    return with_changes.select(*result_cols, state, "change_id", title).unionByName(
        fresh_results, allowMissingColumns=True
    )


def reuse_distances(
    ordered_requests: DataFrame, num_requests: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the reuse ``distance`` of each materialized ``(place, query_key)`` row whose key was requested before.

    This is the number of distinct other keys since the key's previous request: the requests in that interval, minus
    the repeats. A request is a repeat exactly when its own previous request also falls within the interval.
    """
    prior_requests = ordered_requests.withColumnRenamed("place", "value")
    with_previous = as_of_join(
        ordered_requests,
        prior_requests,
        "query_key",
        "place",
        "value",
        highest="value",
        salt_by="place",
        strict=True,
    )
    reuses = with_inversions(
        materialize(with_previous.select("place", "value").dropna()),
        num_requests,
        block_rows,
    )
    return reuses.select(
        "place", (col("place") - col("value") - 1 - col("inversions")).alias("distance")
    )


def cache_hits_by_capacity(requests: DataFrame) -> DataFrame:
    """Count LRU cache hits for the requests from :func:`deduplicate_and_key_requests` at capacities 1, 2, 4, ...

    A request hits in every cache whose capacity exceeds its reuse distance (Mattson et al., 1970), so one histogram
    gives exact results for all capacities without simulating any cache.
    """
    num_requests, num_keys = requests.agg(
        count("*"), count_distinct("query_key")
    ).first()
    ordered_requests = add_row_numbers(
        requests, [], [col("arrived_at"), col("request_id")], "place"
    )
    distance = col("distance")
    min_capacity_log2 = (
        when(distance > 0, length(F.bin(distance)))
        .otherwise(0)
        .cast("long")
        .alias("id")
    )
    histogram = (
        reuse_distances(ordered_requests.select("place", "query_key"), num_requests)
        .groupBy(min_capacity_log2)
        .count()
    )
    num_capacities = (num_keys - 1).bit_length() + 1 if num_keys else 0
    capacity_hits = histogram.withColumn(
        "id", explode(sequence("id", lit(num_capacities - 1)))
    )
    zero_filled = capacity_hits.union(
        requests.sparkSession.range(num_capacities).withColumn("count", lit(0))
    )
    hit_count = F.sum("count")
    return zero_filled.groupBy(expr("shiftleft(1L, int(id))").alias("capacity")).agg(
        hit_count.alias("served"),
        (num_requests - hit_count).alias("missed"),
        (hit_count / num_requests).alias("served_share"),
    )
