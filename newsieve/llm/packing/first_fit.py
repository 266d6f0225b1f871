"""First-fit decreasing packing (Johnson 1974) within random groups of documents.

Token ids are shuffled once, to their group, and each sequence is completed in the task that packs it. Groups are
assigned by a seeded hash, so each is a representative sample of the corpus regardless of file order or duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    rpad,
    when,
    xxhash64,
)

from newsieve.llm.columns import sanitize_utf8, apply_kernel
from newsieve.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from newsieve.llm.tokens.encoders import load_encoder
from newsieve.sources.files import Location

_ID_BYTES = 4
_PLACEMENT_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class CapacityTournamentTree:
    """A tournament tree over the remaining capacity of each bin. Every node stores the maximum of its children."""

    def __init__(self, num_bins: int, capacity: int):
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough capacity and return that bin's index."""
        residuals, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (residuals[2 * node] < size)
        residuals[node] -= size
        bin_index = node - self._first_leaf
        while (node := node // 2) and residuals[node] != (
            child_max := max(residuals[2 * node], residuals[2 * node + 1])
        ):
            residuals[node] = child_max
        return bin_index


class ItemSlice(NamedTuple):
    """A slice of ``length`` token ids from an item, starting at offset ``skipped``."""

    item: int
    skipped: int
    length: int


def _total_length(parts: list[ItemSlice]) -> int:
    return sum(part.length for part in parts)


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[ItemSlice]]:
    """Pack items with sizes from 1 to ``capacity`` into bins without splitting. Ties are placed in input order."""
    tree = CapacityTournamentTree(len(sizes), capacity)
    bins = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if (bin_index := tree.place(sizes[item])) == len(bins):
            bins.append([])
        bins[bin_index].append(ItemSlice(item, 0, sizes[item]))
    return bins


def reduce_padding(
    bins: list[list[ItemSlice]], capacity: int, max_padding: float
) -> list[list[ItemSlice]]:
    """Split the emptiest bins' items across the largest gaps until the padding ratio is at most ``max_padding``.

    The bins are returned unchanged if they already meet the limit or their count cannot be reduced.
    """
    min_bins = sum(map(_total_length, bins)) / capacity
    num_excess = len(bins) - max(
        math.ceil(min_bins), math.floor(min_bins / (1 - max_padding))
    )
    if num_excess <= 0:
        return bins
    sorted_bins = sorted(bins, key=_total_length)
    pending = [part for parts in sorted_bins[:num_excess] for part in parts]
    target_bins = sorted_bins[num_excess:]
    for parts in target_bins:
        residual = capacity - _total_length(parts)
        while pending and residual:
            item, offset, length = pending.pop()
            parts.append(ItemSlice(item, offset, slice_length := min(length, residual)))
            residual -= slice_length
            if slice_length < length:
                pending.append(
                    ItemSlice(item, offset + slice_length, length - slice_length)
                )
    return target_bins


def _tokenize_into_chunks(
    docs: DataFrame, tokenizer: Location, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize, append ``end_id``, and return ``(doc_id, start, ids, doc_tokens)`` chunks that fit in a sequence."""

    def encode_batch(encoder, texts: pa.Array) -> dict[str, pa.Array]:
        tokens = encoder.encode(texts)
        ids = np.insert(tokens.values, tokens.ends, end_id).astype("<u4")
        doc_lengths = tokens.lengths + 1
        counts = -(-doc_lengths // capacity)
        lengths = np.minimum(
            np.repeat(doc_lengths, counts)
            - capacity * concat_ranges(np.zeros_like(counts), counts),
            capacity,
        )
        chunks = (
            RaggedArray(ids.view(np.uint8), _ID_BYTES * lengths_to_offsets(lengths))
            .to_binary()
            .cast(pa.binary())
        )
        return {
            "chunks": pa.ListArray.from_arrays(lengths_to_offsets(counts), chunks),
            "doc_tokens": doc_lengths,
        }

    schema = "chunks array<binary>, doc_tokens long"
    encoded = apply_kernel(
        docs, encode_batch, load_encoder(tokenizer), sanitize_utf8(), returns=schema
    )
    exploded = encoded.select(
        "doc_id", "doc_tokens", posexplode_outer("chunks").alias("chunk", "ids")
    )
    return exploded.select(
        "doc_id",
        (col("chunk").cast("long") * capacity).alias("start"),
        "ids",
        "doc_tokens",
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into one table, or several if heavily duplicated rows push the group past ``max_bytes``."""
    buffer, num_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_bytes := num_bytes + batch.nbytes) > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, num_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_group(
    chunks: pa.Table, capacity: int, max_padding: float
) -> dict[str, pa.Array | np.ndarray]:
    """Pack one group and return its pieces ordered by ``sequence_id``, which starts at 0."""
    chunks = chunks.sort_by(
        [(column, "ascending") for column in ("doc_id", "start", "ids")]
    )
    ids = chunks["ids"].to_pylist()
    bins = reduce_padding(
        first_fit_decreasing([len(chunk) // _ID_BYTES for chunk in ids], capacity),
        capacity,
        max_padding,
    )
    parts = [part for bin_ in bins for part in bin_]
    items, slice_starts, lengths = np.array(parts, np.int64).T
    sequences = RaggedArray(lengths, lengths_to_offsets(list(map(len, bins))))
    token_offsets = lengths_to_offsets(lengths)
    return {
        "doc_id": chunks["doc_id"].take(items).combine_chunks(),
        "start": chunks["start"].to_numpy()[items] + slice_starts,
        "length": lengths,
        "ids": pa.array(
            [
                ids[item][_ID_BYTES * start : _ID_BYTES * (start + length)]
                for item, start, length in parts
            ]
        ),
        "doc_tokens": chunks["doc_tokens"].to_numpy()[items],
        "sequence_id": sequences.owners,
        "offset": token_offsets[:-1]
        - token_offsets[sequences.starts][sequences.owners],
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: Location,
    capacity: int,
    end_id: int,
    max_padding: float = 0.005,
    group_bytes: int = 16 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack all tokens into sequences.

    Returns ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``. ``ids`` is little-endian uint32, and each
    sequence is contiguous from offset 0. Each group holds about ``group_bytes`` of text. A document is split only if it
    exceeds ``capacity`` or if first fit leaves its group with a padding ratio above ``max_padding``. The result does
    not depend on the file layout.

    A null or empty text becomes one piece containing only ``end_id``. Length ties are broken by ``doc_id``. Every row
    is packed, including duplicates and rows with a null id. Empty input returns no rows. Other columns are dropped.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "the capacity must be positive, and the share of padding from 0 to below 1"
        )
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    (total_bytes,) = texts.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 64)
    ).first()
    num_groups = (total_bytes or 0) // group_bytes + 1

    def pack_batches(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for table in _coalesce_batches(batches, 2 * _ID_BYTES * group_bytes):
            pieces = _pack_group(table, capacity, max_padding)
            local_ids = next_id + pieces["sequence_id"]
            next_id = local_ids[-1] + 1
            yield pa.record_batch(
                pieces | {"sequence_id": local_ids * num_groups + key[0].as_py()}
            )

    group_key = pmod(xxhash64(lit(seed), "doc_id", "start", "ids"), lit(num_groups))
    chunks = _tokenize_into_chunks(texts, tokenizer, capacity, end_id).withColumn(
        "group", group_key
    )
    return chunks.groupBy("group").applyInArrow(pack_batches, _PLACEMENT_SCHEMA)


def pad_sequences(sequences: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Pad the ``ids`` of assembled sequences to ``capacity`` and add the number of pad tokens as ``padding``.

    A sequence whose length is a power of two is not padded, since it can be batched with others of that length.
    """
    length = (octet_length("ids") / _ID_BYTES).cast("int")
    target_length = when(bit_count(length) == 1, length).otherwise(
        greatest(length, lit(capacity))
    )
    padded = rpad(
        "ids", target_length * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.withColumns({"ids": padded, "padding": target_length - length})
