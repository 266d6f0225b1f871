"""Best-fit packing (Ding et al. 2024) as a Spark job: tokenize, split, partition into groups, pack, and join back.

Packing operates on lengths only. Pieces are sorted by length and assigned to groups round-robin, so every group has
the length distribution of the full corpus and packs about as tightly as a global packing would.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    struct,
)

from newsieve.functions.arrays import collect_in_order
from newsieve.llm.columns import temp_column_name, sanitize_utf8, apply_kernel
from newsieve.llm.packing.bin_completion import pack_sizes
from newsieve.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from newsieve.llm.tokens.encoders import load_encoder
from newsieve.scale.ordering import add_row_numbers
from newsieve.scale.scratch import materialize
from newsieve.sources.files import Location

_ID_BYTES = 4
_TASKS_PER_CORE = 8


def split_into_pieces(
    docs: DataFrame, tokenizer: Location, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` is little-endian uint32. A null or empty text becomes
    one piece containing only ``end_id``. Every row produces its own pieces, including duplicates and rows with a null
    ``doc_id``. Other columns are dropped. Empty input returns no rows.
    """

    def encode_batch(encoder, texts: pa.Array) -> dict[str, pa.Array]:
        tokens = encoder.encode(texts)
        ids = RaggedArray(
            np.insert(tokens.values, tokens.ends, end_id).astype("<u4"),
            lengths_to_offsets(tokens.lengths + 1),
        )
        counts = -(-ids.lengths // capacity)
        starts = np.repeat(ids.starts, counts) + capacity * concat_ranges(
            np.zeros_like(counts), counts
        )
        pieces = RaggedArray(
            ids.values.view(np.uint8), _ID_BYTES * np.append(starts, len(ids.values))
        )
        return {
            "pieces": pa.ListArray.from_arrays(
                lengths_to_offsets(counts), pieces.to_binary().cast(pa.binary())
            )
        }

    texts = docs.select("doc_id", "text")
    encoded = apply_kernel(
        texts,
        encode_batch,
        load_encoder(tokenizer),
        sanitize_utf8(),
        returns="pieces array<binary>",
    )
    pieces = encoded.select("doc_id", posexplode_outer("pieces").alias("piece", "ids"))
    start = col("piece").cast("long") * capacity
    length = (octet_length("ids") / _ID_BYTES).cast("long")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def _num_search_tasks(spark: SparkSession, num_groups: int) -> int:
    """Return enough tasks that groups rarely share one, capped so that large jobs run many groups per task."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        2 * num_groups,
        max(
            shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_size: int = 16_384,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Every row is placed once, including duplicates, and each sequence is contiguous from offset 0. Each group's search
    stops after ``steps_per_piece`` steps per piece and keeps the best packing found. Length ties are broken by
    ``doc_id``. A null or out-of-range length raises ``ValueError``. Existing columns with the output names are
    overwritten. Empty input returns no rows.
    """
    row_id_col = temp_column_name()
    pieces_with_id = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    num_pieces, num_valid = pieces_with_id.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )
    num_groups = max(1, -(-num_pieces // group_size))

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        bins = pack_sizes(
            group["length"].to_pylist(), capacity, steps_per_piece * len(group)
        )
        slots = RaggedArray(
            np.fromiter(chain.from_iterable(bins), np.int64),
            lengths_to_offsets(list(map(len, bins))),
        )
        token_offsets = lengths_to_offsets(slots.values)
        length_order = np.argsort(slots.values, kind="stable")
        offsets = token_offsets[:-1] - token_offsets[slots.starts][slots.owners]
        sequence_ids = slots.owners * num_groups + key[0].as_py()
        return pa.table(
            {
                row_id_col: group[row_id_col],
                "sequence_id": sequence_ids[length_order],
                "offset": offsets[length_order],
            }
        )

    sort_cols = ["length", "doc_id", "piece", row_id_col]
    ranked = add_row_numbers(
        pieces_with_id.select(*sort_cols), [], list(map(col, sort_cols)), "rank"
    )
    assigned = ranked.select(
        row_id_col, "length", "rank", (col("rank") % num_groups).alias("group")
    )
    grouped = assigned.repartition(
        _num_search_tasks(pieces.sparkSession, num_groups), "group"
    ).groupBy("group")
    return pieces_with_id.join(
        grouped.applyInArrow(
            pack_group, f"{row_id_col} long, sequence_id long, offset long"
        ),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` into one row per ``sequence_id``, with ``doc_ids`` and ``offsets`` for the attention mask.

    A null ``doc_id`` keeps its position in ``doc_ids``. Empty input returns no rows, and other columns are dropped.
    """
    pieces = collect_in_order("offset", struct("doc_id", "offset", "ids"))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
