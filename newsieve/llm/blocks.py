"""Look up corpus-wide counts of words or fingerprints without exploding them into rows.

Texts are hash-partitioned into blocks of a few megabytes. Each block shuffles its distinct keys and partial counts, as
arrays, to hash buckets. A bucket sums the counts and returns to each block the counts that other blocks have for its
keys. Even a hot key takes only one array element per block, and nothing is broadcast or collected.

The bucket of a hot key receives input from every block. Large corpora therefore use tree aggregation: each block group
(``team``) is summed and then treated as a single block, and the results propagate back down the same tree. The input
per task does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from newsieve.llm.ragged import RaggedArray, distinct, lengths_to_offsets
from newsieve.scale.scratch import materialize

BLOCK_BYTES = 6 * 2**20
_BUCKET_KEYS = 2**20
_TEAM_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

KeyCounts = tuple[pa.Array, np.ndarray]


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Return well-distributed 32-bit hashes of integers or non-empty strings."""
    if pa.types.is_integer(keys.type):
        raw_hashes = keys.to_numpy().view(np.uint64)
    else:
        key_bytes = RaggedArray.of_bytes(keys)
        positions = np.arange(len(key_bytes.values)) - np.repeat(
            key_bytes.starts, key_bytes.lengths
        )
        mixed = (positions << 8 | key_bytes.values).view(np.uint64) * _HASH_MULTIPLIER
        raw_hashes = np.add.reduceat(mixed ^ mixed >> np.uint64(29), key_bytes.starts)
    return (raw_hashes * _HASH_MULTIPLIER >> np.uint64(32)).view(np.int64)


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


def sum_bucket_counts(tallies: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return one bucket's distinct keys, their total counts, and each input key's index into the distinct keys."""
    keys, key_indices = distinct(_flatten_lists(tallies["keys"]))
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_indices, _flatten_lists(tallies["counts"]).to_numpy())
    return keys, totals, key_indices


def _answer(tallies: pa.Table, of_other_teams: pa.Table | None) -> pa.Table:
    keys, totals, key_indices = sum_bucket_counts(tallies)
    if of_other_teams is not None:
        totals += counts_in_other_blocks(keys, of_other_teams)
    local_counts = RaggedArray.of_lists(tallies["counts"].combine_chunks())
    other_counts = totals[key_indices] - local_counts.values
    count_lists = (
        RaggedArray(other_counts, local_counts.offsets)
        .keep(other_counts > 0)
        .to_lists()
    )
    shared_keys = pa.ListArray.from_arrays(
        count_lists.offsets, keys.take(key_indices[other_counts > 0])
    )
    return pa.table(
        {
            "block": tallies["block"],
            "bucket": tallies["bucket"],
            "keys": shared_keys,
            "counts": count_lists,
        }
    )


def counts_in_other_blocks(keys: pa.Array, answers: pa.Table) -> np.ndarray:
    """Return the total count across all other blocks for each of a block's keys."""
    key_indices = pc.index_in(keys, _flatten_lists(answers["keys"]))
    return _flatten_lists(answers["counts"]).take(key_indices).fill_null(0).to_numpy()


def _group_by_block_group(tallies: DataFrame) -> GroupedData:
    return tallies.withColumn("team", floor(col("block") / _TEAM_SIZE)).groupBy(
        "team", "bucket"
    )


def _combine_block_counts(tallies: DataFrame, num_blocks: int) -> tuple[DataFrame, int]:
    """Merge each block group's counts into one block; return the materialized counts and the number of groups."""

    def sum_group_counts(group: pa.Table) -> pa.Table:
        keys, totals, _ = sum_bucket_counts(group)
        list_columns = [
            pa.ListArray.from_arrays([0, len(keys)], values)
            for values in (keys, pa.array(totals))
        ]
        return pa.table(
            [group["team"][:1], group["bucket"][:1], *list_columns],
            ["block", "bucket", "keys", "counts"],
        )

    return materialize(
        _group_by_block_group(tallies).applyInArrow(sum_group_counts, tallies.schema)
    ), -(-num_blocks // _TEAM_SIZE)


def _lookup_other_block_counts(tallies: DataFrame, num_blocks: int) -> DataFrame:
    """For each row of ``tallies``, return the keys that also occur in other blocks and their total counts there."""
    if num_blocks <= _TEAM_SIZE:
        return tallies.groupBy("bucket").applyInArrow(
            lambda bucket: _answer(bucket, None), tallies.schema
        )
    tallies = materialize(tallies)
    other_group_counts = _lookup_other_block_counts(
        *_combine_block_counts(tallies, num_blocks)
    ).groupBy("block", "bucket")
    return (
        _group_by_block_group(tallies)
        .cogroup(other_group_counts)
        .applyInArrow(_answer, tallies.schema)
    )


@dataclass(frozen=True)
class TextBlocks:
    """Rows assigned a ``block`` ID below ``count``, with the measured total ``size`` of their texts in bytes."""

    rows: DataFrame
    count: int
    size: int

    @staticmethod
    def deal(rows: DataFrame, *key_columns: Column | str) -> TextBlocks:
        """Assign rows with a ``text`` column to blocks by hashing ``key_columns``, so task retries are deterministic."""
        (total_bytes,) = rows.agg(
            coalesce(F.sum(octet_length("text") + 16), lit(0))
        ).first()
        num_blocks = max(
            -(-total_bytes // BLOCK_BYTES),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        return TextBlocks(
            rows.withColumn("block", pmod(xxhash64(*key_columns), lit(num_blocks))),
            num_blocks,
            total_bytes,
        )

    def tally(
        self,
        count_keys: Callable[[pa.Table], KeyCounts],
        key_type: str,
        bytes_per_key: int,
    ) -> DataFrame:
        """Count each block's distinct keys and return the partial counts as ``(block, bucket, keys, counts)``.

        ``bytes_per_key`` estimates the bytes of text per distinct key, and is used to choose the number of buckets.
        """
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(self.size // (bytes_per_key * _BUCKET_KEYS) + 1, parallelism)

        def count_and_bucket_keys(block: pa.Table) -> pa.Table:
            keys, counts = count_keys(block)
            bucket_ids = (_hash_keys(keys) % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            sizes = np.bincount(bucket_ids)
            count_lists = RaggedArray(
                counts[order].astype(np.int64), lengths_to_offsets(sizes[sizes > 0])
            ).to_lists()
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(count_lists)),
                    "bucket": np.flatnonzero(sizes),
                    "keys": pa.ListArray.from_arrays(
                        count_lists.offsets, keys.take(order)
                    ),
                    "counts": count_lists,
                }
            )

        schema = f"block long, bucket long, keys array<{key_type}>, counts array<long>"
        return self.rows.groupBy("block").applyInArrow(count_and_bucket_keys, schema)

    def by_bucket(self, tallies: DataFrame) -> GroupedData:
        """Group partial counts into bounded-size buckets, which :func:`sum_bucket_counts` reduces to corpus totals."""
        num_blocks = self.count
        while num_blocks > _TEAM_SIZE:
            tallies, num_blocks = _combine_block_counts(tallies, num_blocks)
        return tallies.groupBy("bucket")

    def revisit(
        self,
        tallies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        returns: str,
    ) -> DataFrame:
        """Apply ``func(block, answers)`` to every block; ``answers`` is the input to :func:`counts_in_other_blocks`."""
        answers = _lookup_other_block_counts(tallies, self.count).drop("bucket")
        return (
            self.rows.groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(func, returns)
        )
