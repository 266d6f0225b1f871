"""Near-duplicate detection using SimHash (Charikar 2002) with pigeonhole blocking (Manku, Jain and Das Sarma 2007).

Each fingerprint is split into ``max_distance + 3`` blocks. Two fingerprints within Hamming distance ``max_distance``
match on at least three blocks, so they share the bucket keyed by those blocks, where the exact distance is verified.
Fingerprints are deduplicated first, so any number of exact duplicates costs a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from newsieve.functions.arrays import let
from newsieve.llm.columns import (
    iter_kernel_slices,
    lower_ascii,
    temp_column_name,
    text_or_empty,
    window_starts,
    words,
)
from newsieve.llm.ragged import RaggedArray, batch_slices, concat_ranges
from newsieve.scale.components import connected_components, local_connected_components
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize, materialize_with_cleanup
from newsieve.scale.sizing import spread

# At the default distance, three blocks span 32 bits, so random collisions stay rare up to billions of documents.
_MATCHING_BLOCKS = 3
_STRIP_SIZE = 512
_PAIRS_PER_BATCH = 2**21
_BUCKET_KEYS = ["mask", "key"]


def _shingle_hashes(width: int) -> Column:
    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle(first_word: Column, i: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ", first_word, *(tokens[i + offset] for offset in range(1, width))
                )
            )

        hashes = transform(window_starts(tokens, width), hash_shingle)
        full_text_hash = array(xxhash64(concat_ws(" ", tokens)))
        return when(size(tokens).between(1, width - 1), full_text_hash).otherwise(
            hashes
        )

    return let(words(lower_ascii("text")), hash_shingles)


def _majority_bits(hashes: RaggedArray) -> np.ndarray:
    """Return the bits set in more than half of each row's hashes, counted using per-byte histograms."""
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    bin_offsets = 256 * hashes.owners
    majority_bytes = []
    for byte in hashes.values.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            bin_offsets + byte, minlength=256 * len(hashes)
        ).reshape(-1, 256)
        majority_bytes.append(
            np.packbits(2 * (histogram @ bit_table) > hashes.lengths[:, None], axis=1)
        )
    return np.hstack(majority_bytes).view(np.int64).ravel()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Replace ``text`` with its 64-bit SimHash ``fingerprint``, the bitwise majority of its XXH64 shingle hashes.

    ASCII letters are lowercased first. Text with fewer than ``shingle_words`` words is treated as a single shingle, and
    text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_kernel_slices(batch["text"])
        ):
            fingerprints = _majority_bits(RaggedArray.of_lists(chunk["text"]))
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    hashed_df = (
        spread(docs)
        .drop("fingerprint")
        .withColumn("text", _shingle_hashes(shingle_words))
    )
    return hashed_df.mapInArrow(
        fingerprint_batches, hashed_df.drop("text").schema.add("fingerprint", "long")
    )


def block_masks(max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    n_blocks = max_distance + _MATCHING_BLOCKS
    blocks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, _MATCHING_BLOCKS)
    ]


def _build_candidate_tiles(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Self-join fingerprints on their bucket keys, returning candidate tiles ``(rows, columns)``.

    Each bucket is hash-partitioned into strips of bounded size, and a tile is a pair of strips. Most buckets fit in
    a single strip.
    """
    masks = explode(
        array(*(lit(mask).cast("long") for mask in block_masks(max_distance)))
    )
    entries = fingerprints.withColumn("mask", masks).withColumn(
        "key", col("fingerprint").bitwiseAND(col("mask"))
    )
    collisions = entries.groupBy(*_BUCKET_KEYS).count().filter("count > 1")
    buckets = materialize(
        collisions.select(
            *_BUCKET_KEYS, ceil(col("count") / _STRIP_SIZE).alias("strips")
        )
    )
    members = skew_aware_join(entries, buckets, _BUCKET_KEYS, salt_by="fingerprint")
    strip_id = col("strip")
    max_strip_id = col("strips") - 1
    strips = members.groupBy(
        *_BUCKET_KEYS, "strips", pmod(xxhash64("fingerprint"), "strips").alias("strip")
    ).agg(collect_list("fingerprint").alias("members"))

    def build_join_side(name: str, low: Column, high: Column) -> DataFrame:
        return strips.select(
            *_BUCKET_KEYS,
            low.alias("low"),
            high.alias("high"),
            col("members").alias(name),
        )

    left_df = build_join_side(
        "rows", strip_id, explode(sequence(strip_id, max_strip_id))
    )
    right_df = build_join_side("columns", explode(sequence(lit(0), strip_id)), strip_id)
    return left_df.join(right_df.hint("merge"), [*_BUCKET_KEYS, "low", "high"]).select(
        "rows", "columns"
    )


def _build_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all near-duplicate pairs, at most one per tile member."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_counts = (
                RaggedArray.of_lists(batch["rows"]).lengths
                * RaggedArray.of_lists(batch["columns"]).lengths
            )
            for chunk in batch_slices(pair_counts, _PAIRS_PER_BATCH):
                left = RaggedArray.of_lists(batch["rows"][chunk])
                right = RaggedArray.of_lists(batch["columns"][chunk])
                fanout = right.lengths[left.owners]
                a = np.repeat(left.values, fanout)
                b = right.values[concat_ranges(right.starts[left.owners], fanout)]
                is_match = (
                    np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
                ) & (a != b)
                nodes, roots = local_connected_components(a[is_match], b[is_match])
                yield pa.record_batch(
                    {"a": roots[nodes != roots], "b": nodes[nodes != roots]}
                )

    return tiles.mapInArrow(verify_candidates, "a long, b long").distinct()


def _with_components(fingerprinted_df: DataFrame, max_distance: int) -> DataFrame:
    """Add the connected ``component`` id to a materialized DataFrame with ``fingerprint`` and ``row`` columns."""
    fingerprints = materialize(fingerprinted_df.select("fingerprint").distinct())
    edges = materialize(
        _build_edges(_build_candidate_tiles(fingerprints, max_distance), max_distance)
    )
    components = materialize(connected_components(edges.orderBy("a", "b"))).toDF(
        "fingerprint", "component"
    )
    labelled_df = skew_aware_join(
        fingerprinted_df, components, "fingerprint", "left", salt_by="row"
    )
    return materialize(
        labelled_df.withColumn("component", coalesce("component", "fingerprint"))
    )


def _row_hash() -> Column:
    return xxhash64("doc_id", text_or_empty())


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprinted_df = compute_fingerprints(
        docs.select("doc_id", "text", _row_hash().alias("row")), shingle_words
    )
    return _with_components(materialize(fingerprinted_df), max_distance)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for each input row of ``(doc_id, text)``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest ``doc_id``
    in the connected component. Null and empty texts have fingerprint 0, which is matched like any other. Text is never
    truncated, and duplicate rows are preserved. Rows with a null ``doc_id`` are clustered but never supply the
    ``component_id``. Other columns are ignored. Empty input returns no rows.
    """

    def compute() -> DataFrame:
        labelled_df = _cluster_documents(docs, shingle_words, max_distance)
        aggs = [
            F.min("doc_id").alias("component_id"),
            count("*").alias("component_size"),
        ]
        joined_df = skew_aware_join(
            labelled_df,
            materialize(labelled_df.groupBy("component").agg(*aggs)),
            "component",
            salt_by="row",
        )
        return joined_df.select(
            "doc_id", "fingerprint", "component_id", "component_size"
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by hashes of the text and other columns.
    """
    id_col = temp_column_name()
    hash_col = temp_column_name()
    rank_col = temp_column_name()
    doc_id_str = concat_ws("", col("doc_id").cast("string"))

    def select_canonical_keys() -> DataFrame:
        sort_key = struct(
            col("doc_id").isNull(),
            "doc_id",
            doc_id_str.alias(id_col),
            col("row").alias(hash_col),
        )
        canonical_df = (
            _cluster_documents(docs, shingle_words, max_distance)
            .groupBy("component")
            .agg(F.min(sort_key).alias("first"))
        )
        return canonical_df.select(f"first.{id_col}", f"first.{hash_col}")

    keys_df = materialize_with_cleanup(docs.sparkSession, select_canonical_keys).hint(
        "merge"
    )
    matched_df = docs.withColumns({id_col: doc_id_str, hash_col: _row_hash()}).join(
        keys_df, [id_col, hash_col], "left_semi"
    )
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    ranked_df = matched_df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(id_col, hash_col).orderBy(tiebreaker)),
    )
    return ranked_df.filter(col(rank_col) == 1).drop(id_col, hash_col, rank_col)
