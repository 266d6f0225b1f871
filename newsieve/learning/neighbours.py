"""Exact nearest-neighbour search by cosine similarity, for a few query vectors (probes) against many items."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col

from newsieve.functions.weighting import SCORE_DECIMALS
from newsieve.operators.scoring import hit_order
from newsieve.scale.ordering import add_row_numbers, top_n_per_group
from newsieve.scale.scratch import materialize

_PROBES_PER_SCAN = 1000
_ITEMS_PER_MATMUL = 2000


def _scan(
    probes: DataFrame, items: DataFrame, basis: np.ndarray, limit: int
) -> DataFrame:
    """Return the top ``limit`` items per probe from every Arrow batch. The number of probes must be bounded."""

    def project_and_normalize(vectors: pa.ListArray) -> np.ndarray:
        projected = np.asarray(vectors.flatten(), float).reshape(-1, len(basis)) @ basis
        return projected / np.maximum(
            np.linalg.norm(projected, axis=1, keepdims=True), np.finfo(float).tiny
        )

    probe_table = probes.toArrow()
    chunk_size = _ITEMS_PER_MATMUL
    probe_ids = probe_table["probe"].combine_chunks()
    probe_vectors = project_and_normalize(probe_table["vector"].combine_chunks())

    def select_top_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            raw.slice(start, chunk_size)
            for raw in batches
            for start in range(0, len(raw), chunk_size)
        ):
            batch = chunk.sort_by("item")
            k = min(limit, len(chunk))
            cosines = probe_vectors @ project_and_normalize(batch["vector"]).T
            # Encode score and item order in one sort key, so tie-breaking does not depend on how items are batched.
            sort_keys = np.rint(cosines * 10**SCORE_DECIMALS) * len(
                batch
            ) + np.arange(len(batch))
            item_idx = np.argpartition(sort_keys, -k, axis=1)[:, -k:].ravel()
            probe_idx = np.repeat(np.arange(len(probe_ids)), k)
            columns = {
                "probe": probe_ids.take(probe_idx),
                "item": batch["item"].take(item_idx),
                "score": cosines[probe_idx, item_idx],
            }
            yield pa.record_batch(columns)

    schema = (
        probes.select("probe").schema.add(items.schema["item"]).add("score", "double")
    )
    return items.mapInArrow(select_top_items, schema)


def nearest(
    probes: DataFrame, items: DataFrame, basis: np.ndarray, limit: int
) -> DataFrame:
    """Return ``(probe, item, score, rank)`` for the ``(item, vector)`` rows nearest to each ``(probe, vector)`` row.

    Vectors are multiplied by ``basis`` first. The items are not shuffled, and are scanned once per block of probes.
    Each task scores a batch with one matrix product and emits only its top items, which avoids a cross join.
    """
    probes = materialize(probes)
    num_probes = probes.count()
    if num_probes <= _PROBES_PER_SCAN:
        candidates = _scan(probes, items, basis, limit)
    else:
        items, numbered_probes = materialize(items), materialize(
            add_row_numbers(probes, [], [asc("probe")], "number")
        )
        probe_blocks = (
            numbered_probes.filter(
                col("number").between(start, start + _PROBES_PER_SCAN - 1)
            )
            for start in range(1, num_probes + 1, _PROBES_PER_SCAN)
        )
        candidates = reduce(
            DataFrame.union,
            (materialize(_scan(block, items, basis, limit)) for block in probe_blocks),
        )
    return top_n_per_group(candidates, ["probe"], hit_order(tie="item"), limit)
