"""Skew-tolerant as-of join: match each row to the version of its key in effect at the row's time.

Rows and versions are unioned in time order and the latest version is forward-filled, so the join costs one sort and
has no row fan-out. Sampled boundaries split a hot key's timeline into balanced ranges, however its rows are distributed
over time, and each range is seeded with a copy of the latest version from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    last,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_subtract,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, TimestampType

from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize

_ROWS_PER_RANGE = 200_000
# Each range boundary is only three numbers, so this many are safe to broadcast.
_MAX_RANGE_BOUNDARIES = 200_000
_ORDER_COLUMNS = ["_at", "_turn"]


def _time_sort_key(rows: DataFrame, time_col: str, forward: bool) -> Column:
    """Convert a time column to a numeric sort key that increases in the fill direction."""
    data_type = rows.schema[time_col].dataType
    if not isinstance(data_type, TimestampType | IntegralType):
        raise TypeError(f"{time_col} is neither a timestamp nor a whole number")
    numeric_time = (
        unix_micros(time_col)
        if isinstance(data_type, TimestampType)
        else col(time_col).cast("long")
    )
    return (bitwise_not(numeric_time) if forward else numeric_time).alias("_at")


def make_time_range_assigner(events: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds each event's ``_range`` in its key's timeline, and the key's ``_last_range``.

    About one in ``_ROWS_PER_RANGE`` events is sampled as a range boundary, so keys are split in proportion to their
    row counts and low-volume keys are rarely split.
    """
    key_hash = xxhash64("_key")
    sort_key = struct(*_ORDER_COLUMNS)
    sample_hash = xxhash64("_key", *_ORDER_COLUMNS)
    candidates = events.select(
        key_hash.alias("_hash"), sort_key.alias("cut"), sample_hash.alias("draw")
    )
    sample = (
        candidates.filter(col("draw") % _ROWS_PER_RANGE == 0)
        .orderBy("draw")
        .limit(_MAX_RANGE_BOUNDARIES)
    )
    boundaries = materialize(
        sample.groupBy("_hash").agg(sort_array(collect_set("cut")).alias("_cuts"))
    )
    max_boundaries_per_key = boundaries.agg(F.max(size("_cuts"))).first()[0] or 0

    def assign_ranges(rows: DataFrame) -> DataFrame:
        rows = rows.join(
            broadcast(boundaries), key_hash == col("_hash"), "left"
        ).withColumn("_range", lit(0))
        # Unroll the binary search so it stays in generated code and the boundary array is never copied into a row.
        for bit in reversed(range(max_boundaries_per_key.bit_length())):
            candidate_range = col("_range") + 2**bit
            reached_boundary = get("_cuts", candidate_range - 1) <= sort_key
            rows = rows.withColumn(
                "_range",
                when(reached_boundary, candidate_range).otherwise(col("_range")),
            )
        return rows.withColumn("_last_range", array_size("_cuts")).drop(
            "_hash", "_cuts"
        )

    return assign_ranges


def _forward_fill_versions(versions: DataFrame) -> DataFrame:
    """Copy each range's latest version into later ranges, up to and including the next one with its own version."""
    by_range = versions.filter("_last_range > 0").groupBy(
        "_key", "_range", "_last_range"
    )
    latest_versions = by_range.agg(
        max_by(struct(*_ORDER_COLUMNS, "_version"), "_at").alias("last")
    )
    fill_end = coalesce(
        lead("_range").over(Window.partitionBy("_key").orderBy("_range")), "_last_range"
    )
    to_fill = latest_versions.withColumn("reach", fill_end).filter("reach > _range")
    return to_fill.select(
        "_key", "last.*", explode(sequence(col("_range") + 1, "reach")).alias("_range")
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    on: str | Sequence[str],
    time_col: str,
    version_time_col: str,
    *,
    highest: str,
    salt_by: str,
    forward: bool = False,
    strict: bool = False,
    tolerance: timedelta | int | None = None,
) -> DataFrame:
    """Left-join each row to the latest version with the same join keys at or before the row's ``time_col``.

    Adds the non-key columns of ``versions``, which are null for unmatched rows. ``forward`` matches the earliest
    version at or after the row's time instead, and ``strict`` excludes exact time matches. Versions further away than
    ``tolerance`` are ignored. Versions with the same keys and time are deduplicated by keeping the largest value in
    the ``highest`` column, so duplicates are safe. Null keys and times never match. ``salt_by`` names a column of
    ``rows`` that varies among rows with the same keys and time. Time columns must be timestamps or integers.
    """
    keys = [on] if isinstance(on, str) else list(on)
    value_columns = [column for column in versions.columns if column not in keys]
    if conflicting_columns := set(value_columns) & set(rows.columns):
        raise ValueError(f"both sides have the columns {sorted(conflicting_columns)}")

    valid_versions = versions.dropna(subset=[*keys, version_time_col])
    sort_key = _time_sort_key(versions, version_time_col, forward)
    deduplicated = top_n_per_group(
        valid_versions, [*keys, version_time_col], [desc(highest)], 1, rank="_rank"
    )
    join_key = struct(*keys).alias("_key")
    version = struct(sort_key, *value_columns).alias("_version")
    version_events = materialize(
        deduplicated.select(join_key, sort_key, lit(0).alias("_turn"), version)
    )
    tiebreaker = (pmod(F.hash(salt_by), lit(2**30)) + 1) * (-1 if strict else 1)
    row_events = rows.select(
        join_key,
        _time_sort_key(rows, time_col, forward),
        tiebreaker.alias("_turn"),
        struct(*rows.columns).alias("_row"),
    )

    events = row_events.unionByName(version_events, allowMissingColumns=True)
    assign_ranges = make_time_range_assigner(events)
    seed_versions = _forward_fill_versions(
        assign_ranges(events.filter(col("_row").isNull()))
    )
    ranged_events = assign_ranges(events).unionByName(
        seed_versions, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy("_key", "_range")
        .orderBy(*_ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = ranged_events.withColumn(
        "_version", last("_version", ignorenulls=True).over(fill_window)
    ).filter("_turn <> 0")
    if tolerance is not None:
        max_gap = (
            tolerance // timedelta(microseconds=1)
            if isinstance(tolerance, timedelta)
            else tolerance
        )
        joined = joined.withColumn(
            "_version",
            when(try_subtract("_at", "_version._at") <= max_gap, col("_version")),
        )
    return joined.select(
        "_row.*", *(col("_version")[column].alias(column) for column in value_columns)
    )
