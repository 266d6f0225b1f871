"""Sparse suffix sampling with minimizers (Roberts et al. 2004), guaranteed not to miss any repeat.

A window is any ``length`` consecutive bytes of a text. Its anchor is a position in its first half that depends only on
the window's content, so identical windows have their anchors at the same offset. Adjacent windows usually share an
anchor, and together they form that anchor's segment. The seed is the half window starting at the anchor, and it is
contained in every window of the segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from newsieve.llm.ragged import RaggedArray

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Process windows in chunks that fit in the CPU cache.
_PART_WINDOWS = 2**15


def seed_length(length: int) -> int:
    return (length + 1) // 2


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return an overlapping uint64 view of the eight bytes starting at each offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def _find_window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimizer: the candidate seed position with the smallest hash, leftmost on ties."""
    n_candidates = length - seed_length(length) + 1
    positions = np.arange(len(data) - length + n_candidates, dtype=np.uint64)
    minima = (
        _uint64_view(data)[: len(positions)] * _HASH_MULTIPLIER
        >> np.uint64(32)
        << np.uint64(32)
        | positions
    )
    span = 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima.astype(np.int32)


class AnchoredSegments(NamedTuple):
    """Segments of consecutive windows that share an anchor, stored as parallel arrays.

    In text ``rows[i]``, the windows starting in ``starts[i]:stops[i]`` share ``anchors[i]``. All positions are offsets
    into the flat byte buffer.
    """

    rows: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @staticmethod
    def of(texts: RaggedArray, length: int) -> AnchoredSegments:
        """Split texts into segments so that every window belongs to exactly one."""
        data = texts.values
        long_enough = texts.lengths >= length
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.starts] = is_boundary[
            texts.ends[long_enough] - length + 1
        ] = True
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        prev_anchor = -1
        for chunk_start in range(0, len(data) - length + 1, _PART_WINDOWS):
            chunk_anchors = _find_window_anchors(
                data[chunk_start : chunk_start + _PART_WINDOWS + length - 1], length
            )
            anchor_changed = (
                np.diff(chunk_anchors, prepend=np.int32(prev_anchor - chunk_start)) != 0
            )
            local_starts = np.flatnonzero(
                anchor_changed
                | is_boundary[chunk_start : chunk_start + len(chunk_anchors)]
            )
            starts.append(chunk_start + local_starts)
            anchors.append(chunk_start + chunk_anchors[local_starts].astype(np.int64))
            prev_anchor = chunk_start + int(chunk_anchors[-1])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets))
        )
        stops = np.append(starts, len(data) - length + 1)[1:]
        return AnchoredSegments(rows, anchors, starts, stops).keep(
            starts + length <= texts.ends[rows]
        )

    def keep(self, mask: np.ndarray) -> AnchoredSegments:
        return AnchoredSegments(*(column[mask] for column in self))

    def seed_prints(self, data: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit fingerprint of each seed."""
        hashes = np.zeros(len(self.anchors), np.uint64)
        last_offset = seed_length(length) - 8
        for offset in (*range(0, last_offset, 8), last_offset):
            hashes = (
                hashes
                ^ hashes >> np.uint64(31)
                ^ _uint64_view(data)[self.anchors + offset]
            ) * _HASH_MULTIPLIER
        return hashes.view(np.int64)
