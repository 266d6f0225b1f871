"""Incremental sessionization of search requests that stays correct for arbitrarily late data.

Time is bucketed into slots the length of the session gap, so a user's requests within one slot always belong to the
same session. Requests are sorted only within their slot, and sessions are then built from one summary row per slot.
A bot that never pauses therefore costs one row per half hour instead of one skewed task holding all its requests.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array_distinct,
    arrays_overlap,
    asinh,
    bool_or,
    col,
    count_if,
    explode,
    floor,
    lag,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from newsieve.functions.text import Analyzer
from newsieve.functions.time import MICROS_PER_MINUTE, period_index
from newsieve.scale.scratch import materialize
from newsieve.sources.files import Location
from newsieve.sources.store import Append, Change, TableStore, Upsert
from newsieve.streaming.feeds import deduplicate_stream
from newsieve.streaming.job import TableStreamJob

_SLOT_KEYS = ["user_id", "slot"]


def _is_reformulation(terms: Column, previous_terms: Column) -> Column:
    """Return 1 if two sorted sets of terms overlap but are not equal, otherwise 0."""
    return when(
        arrays_overlap(terms, previous_terms) & (terms != previous_terms), 1
    ).otherwise(0)


def _merge_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive request segments with the same ``keys`` into a single segment.

    Each segment has its ``first`` and ``last`` request, as (requested_at, request_id, terms) structs, and counts of
    ``requests`` and ``rewordings`` (query reformulations).
    """
    previous_terms = lag("last.terms").over(
        Window.partitionBy(*keys).orderBy("first.requested_at", "first.request_id")
    )
    flagged = segments.withColumn(
        "joint", _is_reformulation(col("first.terms"), previous_terms)
    )
    return flagged.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("requests").alias("requests"),
        F.sum(col("rewordings") + col("joint")).alias("rewordings"),
    )


def _summarise_slots(requests: DataFrame) -> DataFrame:
    """Aggregate requests into one segment per user and slot. Range partitioning splits up even a single hot slot."""
    partitioned = requests.repartitionByRange("user_id", "requested_at", "request_id")
    request = struct("requested_at", "request_id", "terms")
    segments = partitioned.withColumns(
        {"first": request, "last": request, "requests": lit(1), "rewordings": lit(0)}
    )
    pre_aggregated = _merge_segments(
        segments.withColumn("part", spark_partition_id()), *_SLOT_KEYS, "part"
    )
    return _merge_segments(pre_aggregated, *_SLOT_KEYS)


def _sessionize(slots: DataFrame, gap_micros: int) -> DataFrame:
    window = Window.partitionBy("user_id").orderBy("slot")
    idle_time = unix_micros("first.requested_at") - unix_micros(
        lag("last.requested_at").over(window)
    )
    numbered = slots.withColumn("opens", idle_time > gap_micros).withColumn(
        "session", count_if("opens").over(window)
    )
    return _merge_segments(numbered, "user_id", "session").select(
        "user_id",
        col("first.requested_at").alias("session_start"),
        col("last.requested_at").alias("session_end"),
        "requests",
        "rewordings",
    )


def _group_overlapping_sessions(fragments: DataFrame) -> DataFrame:
    """Assign the same ``session`` number to a user's session fragments that overlap in time."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn("opens", col("session_start") > max_previous_end)
    return flagged.withColumn("session", count_if("opens").over(window))


def _build_session_upsert(
    stored: DataFrame, before: DataFrame, after: DataFrame
) -> Upsert:
    """Build the upsert for ``stored`` sessions, given the affected slots' sessions ``before`` and ``after`` a batch.

    New requests never split a session, so overlapping sessions are merged and their counts adjusted by the delta.
    """
    retractions = before.withColumns(
        {col_name: -col(col_name) for col_name in ("requests", "rewordings")}
    )
    deltas = after.unionByName(retractions).withColumn("local", lit(True))
    fragments = _group_overlapping_sessions(
        deltas.unionByName(stored.withColumn("local", lit(False)))
    )
    is_affected = bool_or("local").over(Window.partitionBy("user_id", "session"))
    fragments = materialize(
        fragments.withColumn("touched", is_affected).filter("touched")
    )
    merged = fragments.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("rewordings").alias("rewordings"),
    )
    replaced_keys = fragments.filter("NOT local").select(
        "user_id", "session_start", "session_end"
    )
    return Upsert(
        *(
            df.sortWithinPartitions("session_end")
            for df in (merged.drop("session"), replaced_keys)
        )
    )


def _get_affected_ranges(batch: DataFrame) -> list[Row]:
    """Return user and slot ranges that cover a batch and its adjacent slots, for data skipping.

    Slots are bucketed on a roughly logarithmic scale by their offset from the batch's median slot, so there are at
    most a few hundred ranges and an outlier gets its own.
    """
    offset = col("slot") - batch.agg(approx_percentile("slot", 0.5)).scalar()
    buckets = batch.withColumn("box", floor(4 * asinh(offset))).groupBy("box")
    return (
        buckets.agg(
            F.min("user_id"), F.max("user_id"), F.min("slot") - 1, F.max("slot") + 1
        )
        .drop("box")
        .collect()
    )


def _build_range_predicate(
    ranges: list[Row], slot_filter: Callable[[int, int], str]
) -> str:
    """Build a SQL predicate matching any range, by its user ID bounds and ``slot_filter`` on its first and last slot."""
    clauses = (
        f"user_id >= {low} AND user_id <= {high} AND {slot_filter(first, last)}"
        for low, high, first, last in ranges
    )
    return " OR ".join(clauses) or "false"


class SearchSessions(TableStreamJob):
    """Maintains each user's sessions in ``sessions``, including open ones, with request and reformulation counts.

    A session ends after more than ``gap_minutes`` of inactivity. A reformulation (counted in ``rewordings``) is a
    request whose terms overlap but do not equal those of the previous request. Each batch recomputes only the affected
    slots and reads only the stored pages around those slots and their users, so a late request does not trigger a scan
    of the days in between.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        analyzer: Analyzer,
        gap_minutes: int = 30,
        redelivery_horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self.analyzer = analyzer
        self.gap_micros = gap_minutes * MICROS_PER_MINUTE
        self.redelivery_horizon = redelivery_horizon

    def prepare(self, feed: DataFrame) -> DataFrame:
        requests = deduplicate_stream(
            feed.dropna(subset=["user_id", "requested_at"]),
            "request_id",
            self.redelivery_horizon,
        )
        slot = period_index(unix_micros("requested_at"), self.gap_micros)
        terms = sort_array(array_distinct(self.analyzer.terms("query_text")))
        return requests.select(
            "user_id",
            slot.alias("slot"),
            "requested_at",
            "request_id",
            terms.alias("terms"),
        )

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        ranges = _get_affected_ranges(batch)

        def read_for_slots(
            slot_keys: DataFrame, table: str, template: DataFrame
        ) -> DataFrame:
            predicate = _build_range_predicate(
                ranges, "slot >= {} AND slot <= {}".format
            )
            return store.read_like(table, template, predicate).join(
                slot_keys, _SLOT_KEYS, "left_semi"
            )

        def build_overlap_filter(first_slot: int, last_slot: int) -> str:
            start, end = (
                f"timestamp_micros({slot * self.gap_micros})"
                for slot in (first_slot, last_slot + 1)
            )
            return f"session_end >= {start} AND session_start < {end}"

        stored_requests = materialize(
            read_for_slots(batch.select(*_SLOT_KEYS).distinct(), "requests", batch)
        )
        slots = materialize(_summarise_slots(batch.unionByName(stored_requests)))
        # The previous and next requests in a session are always in the same slot or an adjacent one.
        nearby_keys = slots.select(
            "user_id", explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")
        )
        old_slots = materialize(read_for_slots(nearby_keys, "slots", slots))
        new_sessions = _sessionize(
            slots.unionByName(old_slots.join(slots, _SLOT_KEYS, "left_anti")),
            self.gap_micros,
        )
        stored_sessions = store.read_like(
            "sessions",
            new_sessions,
            _build_range_predicate(ranges, build_overlap_filter),
        ).join(slots, "user_id", "left_semi")
        sorted_slots = slots.sortWithinPartitions("slot", "user_id")
        return {
            "requests": Append(batch.sortWithinPartitions("slot", "user_id")),
            "slots": Upsert(sorted_slots, sorted_slots.select(*_SLOT_KEYS)),
            "sessions": _build_session_upsert(
                stored_sessions, _sessionize(old_slots, self.gap_micros), new_sessions
            ),
        }
