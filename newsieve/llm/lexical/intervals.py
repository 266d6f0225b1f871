"""Top-k retrieval within one shard, using best-first search over intervals of local document ids.

The sum of each term's maximum impact in an interval is an upper bound on the score of any document in it. A sparse
table (Bender and Farach-Colton 2000) answers each range-maximum query with two lookups. The intervals with the highest
bounds are split at their highest-impact document (the pivot), which is scored exactly, until no remaining interval can
beat the k-th result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from newsieve.llm.ragged import RaggedArray, lengths_to_offsets

LOCAL_ID_BITS = 16
_MAX_LOCAL_ID = 2**LOCAL_ID_BITS - 1
# Limits the number of intervals per batch multiplied by the number of query terms.
_CELLS_PER_BATCH = 2**18


class RangeMaxTable:
    """Sparse tables for range-maximum queries over rows of non-negative numbers, stored in one array. Rows must be
    sorted by descending length, so that each level stores only the rows that are long enough for it.
    """

    def __init__(self, rows: RaggedArray):
        levels, span = [np.append(rows.values, 0)], 1
        while num_values := rows.offsets[np.count_nonzero(rows.lengths >= 2 * span)]:
            level_size = num_values - 2 * span + 1
            levels.append(
                np.maximum(
                    levels[-1][:level_size], levels[-1][span : span + level_size]
                )
            )
            span *= 2
        self._cells = np.concatenate(levels)
        level_by_size = np.maximum(np.frexp(np.arange(2 * span))[1] - 1, 0)
        self._from_start = lengths_to_offsets(list(map(len, levels)))[level_by_size]
        self._from_end = self._from_start - (1 << level_by_size)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each ``values[start:end]``, or 0 if empty. Each range must lie within one row."""
        sizes = ends - starts
        left_max = self._cells[self._from_start[sizes] + starts]
        right_max = self._cells[self._from_end[sizes] + ends]
        return np.maximum(left_max, right_max) * (sizes > 0)


class TopKResult(NamedTuple):
    """Local ids (``places``) and ``scores`` of the top documents in rank order, and how many were ``scored``."""

    places: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Posting lists, longest first, holding ascending shard-local document ids (``places``) and their ``impacts``."""

    def __init__(self, places: RaggedArray, impacts: np.ndarray):
        self._offsets = places.offsets
        self._impacts = np.append(impacts, 0)
        self._keys = np.append(
            places.owners << LOCAL_ID_BITS | places.values, np.iinfo(np.int64).max
        )
        # Pack the inverted local id into the low bits, so a maximum also identifies the first document that attains it.
        self._peaks = RangeMaxTable(
            RaggedArray(
                impacts << LOCAL_ID_BITS | _MAX_LOCAL_ID - places.values, places.offsets
            )
        )

    def _bounded(
        self, low: np.ndarray, high: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Stack the upper bound, low, pivot and high of each interval, given its per-term posting ranges."""
        maxima = self._peaks.between(starts, ends)
        return np.stack(
            [
                (maxima >> LOCAL_ID_BITS).sum(axis=0),
                low,
                ~maxima.max(axis=0) & _MAX_LOCAL_ID,
                high,
            ]
        )

    def _split(
        self, list_ids: np.ndarray, intervals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact score of each interval's pivot, and the subintervals on either side of it."""
        _, low, pivot, high = intervals
        search_keys = (list_ids << LOCAL_ID_BITS)[:, None, None] + intervals[1:].T
        start, mid, end = np.moveaxis(np.searchsorted(self._keys, search_keys), 2, 0)
        has_term = self._keys[mid] == search_keys[:, :, 1]
        subintervals = [
            self._bounded(low, pivot, start, mid),
            self._bounded(pivot + 1, high, mid + has_term, end),
        ]
        return (self._impacts[mid] * has_term).sum(axis=0), np.hstack(subintervals)

    def best(self, list_ids: np.ndarray, k: int, min_score: int = 1) -> TopKResult:
        """Return the top ``k`` documents whose summed impact is at least ``min_score``; ties go to the lower id."""
        starts = self._offsets[list_ids, None]
        ends = self._offsets[list_ids + 1, None]
        frontier = self._bounded(
            np.array([0]), np.array([_MAX_LOCAL_ID + 1]), starts, ends
        )
        local_ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored = 0
        kth_id = _MAX_LOCAL_ID + 1
        while True:
            bounds, lows = frontier[:2]
            frontier = frontier[
                :, (bounds > min_score) | ((bounds == min_score) & (lows < kth_id))
            ]
            if not frontier.size:
                return TopKResult(local_ids, scores, num_scored)
            # Grow batches with the work done to amortize NumPy overhead, at up to twice the work of unbatched search.
            batch_size = min(
                max(num_scored, 8),
                _CELLS_PER_BATCH // len(list_ids) + 1,
                frontier.shape[1],
            )
            batch, frontier = np.hsplit(
                frontier[:, np.argpartition(-frontier[0], batch_size - 1)], [batch_size]
            )
            batch = batch[:, np.argsort(batch[1])]
            pivot_scores, subintervals = self._split(list_ids, batch)
            frontier = np.hstack([frontier, subintervals])
            num_scored = num_scored + batch_size
            qualifies = pivot_scores >= min_score
            local_ids = np.append(local_ids, batch[2, qualifies])
            scores = np.append(scores, pivot_scores[qualifies])
            top_k = np.lexsort((local_ids, -scores))[:k]
            local_ids = local_ids[top_k]
            scores = scores[top_k]
            if len(local_ids) == k:
                min_score, kth_id = scores[-1], local_ids[-1]
