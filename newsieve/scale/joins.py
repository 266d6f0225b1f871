"""Skew-resistant equi-joins that stay balanced even when one key accounts for a third of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides are plain shuffles and nothing downstream relies
on the partitioning, which is rarely the case between two aggregations. These joins do not depend on AQE.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import NumericType

from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import broadcast_budget, fits_broadcast, looks_small

_ROWS_PER_SALT = 200_000
_MAX_HOT_KEYS = 100_000
_BITMAP_FILTER_WORDS = 2**19
_BROADCAST_ROW_BYTES = 128


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, a guaranteed upper bound on the row count, fits the broadcast budget.

    Only all-numeric DataFrames qualify, because the row width is otherwise unknown.
    """
    all_numeric = all(isinstance(field.dataType, NumericType) for field in df.schema)
    fits_budget = max_rows * 8 * (len(df.columns) + 1) <= broadcast_budget(
        df.sparkSession
    )
    return broadcast(df) if all_numeric and fits_budget else df


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a large table just because it compresses well."""
    return df.hint("merge") if looks_small(df) else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size fits the broadcast budget."""
    return broadcast(df) if fits_broadcast(df) else _disable_broadcast(df)


def join_large_table(df: DataFrame, large_df: DataFrame, on: str) -> DataFrame:
    """Inner join a typically small ``df`` to a corpus-sized ``large_df`` that has one row per join key.

    Spark greatly overestimates the size of derived DataFrames and would shuffle all of ``large_df``. Once materialized
    and measured, ``df`` can be broadcast, so ``large_df`` is only scanned.
    """
    return broadcast_if_small(materialize(df)).join(large_df, on)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized ``lookup_df``, broadcasting it if small and salting otherwise.

    ``how`` is inner, left, left_semi or left_anti. ``salt_by`` names a column that varies within a hot key.
    See :func:`salted_join` for ``counts``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how, salt_by=salt_by, counts=counts)


def skew_aware_join_with_counts(
    df: DataFrame, lookup_df: DataFrame, on: str, count_col: str, *, salt_by: str
) -> DataFrame:
    """Run an inner :func:`skew_aware_join` against a materialized ``lookup_df`` that includes key frequencies.

    ``lookup_df`` has one row per key, with that key's row count in ``count_col``. Regardless of its size, the most
    frequent keys are few enough to broadcast, so only rows with the remaining keys are shuffled.
    """
    max_keys = broadcast_budget(df.sparkSession) // _BROADCAST_ROW_BYTES
    if max_keys > 0 and not fits_broadcast(lookup_df):
        hot_df = materialize(
            lookup_df.filter(
                col(count_col) >= lookup_df.agg(F.sum(count_col) / max_keys).scalar()
            )
        )
        if fits_broadcast(hot_df):
            cold_joined_df = df.join(broadcast(hot_df), on, "left_anti").join(
                _disable_broadcast(lookup_df), on
            )
            return df.join(broadcast(hot_df), on).unionByName(cold_joined_df)
    return skew_aware_join(df, lookup_df, on, salt_by=salt_by)


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    Each key sets one bit in a fixed-size broadcast bitmap, like a single-hash Bloom filter. The key columns must have
    the same types on both sides.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
        ~may_match
    ).drop("_word", "_bits")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    *,
    salt_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join that salts each hot key of ``df`` into even buckets and replicates its ``lookup_df`` rows to each.

    A key's load is its number of output rows, so a key that is moderately frequent on both sides is also hot.
    Only hot keys are replicated. A bucket is never smaller than 1/100,000 of their total load, so at most 100,000 keys
    are salted and their hashes are safe to broadcast.

    Detecting hot keys takes an extra pass over ``df``, unless ``counts`` provides the keys with a ``count`` column
    that sums to at least each key's row count. Counts affect only load balancing, never the result.
    """
    key_hash = xxhash64(*keys)
    lookup_df = _disable_broadcast(lookup_df)
    load = col("load")
    if counts is None:
        hashes_df = df.select(key_hash.alias("_key"), lit(True).alias("own"))
        left_count = count_if("own")
    else:
        hashes_df = counts.select(
            key_hash.alias("_key"), lit(True).alias("own"), "count"
        )
        left_count = F.sum("count")
    if how in ("inner", "left"):
        right_hashes_df = lookup_df.select(
            key_hash.alias("_key"), lit(False).alias("own")
        )
        hashes_df = hashes_df.unionByName(right_hashes_df, allowMissingColumns=True)
    fanout = greatest(count_if(~col("own")), lit(1.0))
    loads_df = hashes_df.groupBy("_key").agg(
        left_count.alias("rows"), (left_count * fanout).alias("load")
    )
    high_load_df = materialize(loads_df.filter(load > _ROWS_PER_SALT))
    (total_high_load,) = high_load_df.agg(F.sum(load)).first()
    if total_high_load is None:
        return df.join(lookup_df, keys, how)
    bucket_load = max(_ROWS_PER_SALT, total_high_load / _MAX_HOT_KEYS)
    # Keep enough rows in each bucket that replicating the lookup rows is cheap relative to joining them.
    num_buckets = ceil(
        least(load / bucket_load, col("rows") / math.sqrt(_ROWS_PER_SALT))
    )
    hot_keys_df = high_load_df.select("_key", num_buckets.alias("_parts")).filter(
        "_parts > 1"
    )

    def with_bucket_count(side_df: DataFrame) -> DataFrame:
        return side_df.join(
            broadcast(hot_keys_df), key_hash == col("_key"), "left"
        ).fillna(1, "_parts")

    left_df = with_bucket_count(df).withColumn(
        "_salt", pmod(xxhash64(salt_by), col("_parts"))
    )
    right_df = with_bucket_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_parts") - 1))
    )
    return (
        left_df.drop("_key", "_parts")
        .join(right_df.drop("_key", "_parts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
