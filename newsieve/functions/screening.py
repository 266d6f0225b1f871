"""A fast prefilter for near-duplicate title pairs, with no false negatives.

If the edit distance is under half the longer title's length, more than half of its characters are unchanged, so the
longest common subsequence (LCS) is at least that long. This is rarely true of unrelated titles. A bit-parallel
algorithm (Crochemore et al., 2001) computes the LCS length for thousands of pairs at once with a few integer
operations per character, which is far cheaper than Spark's ``levenshtein``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Fields = Mapping[str, np.ndarray]

_ALPHABET_SIZE = 128  # code points are reduced modulo this size; collisions can only overestimate the LCS
_WORDS, _WORD_BITS = 2, 63  # the top bit of each word is reserved for the carry
_MAX_TITLE_LENGTH = (
    _WORDS * _WORD_BITS
)  # a pair bypasses the LCS filter if both titles exceed this length
_MIN_PAIRS = 40  # below this many pairs, computing edit distances directly is faster than prefiltering


def lcs_upper_bounds(
    titles: Sequence[str], shorter_idx: np.ndarray, longer_idx: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the LCS length for each pair of indexes into ``titles``.

    ``titles`` must be sorted by length and ``longer_idx`` ascending, so the active pairs always form a trailing slice.
    """
    lengths = np.array([len(title) for title in titles])
    symbols = (
        np.array(titles).view(np.uint32).reshape(len(titles), -1) % _ALPHABET_SIZE
    ).astype(np.intp)
    title_idx, pos = np.nonzero(np.arange(_MAX_TITLE_LENGTH) < lengths[:, None])
    match_masks = np.zeros((_WORDS, len(titles) * _ALPHABET_SIZE), np.uint64)
    bits = (1 << pos % _WORD_BITS).astype(np.uint64)
    np.bitwise_or.at(
        match_masks,
        (pos // _WORD_BITS, title_idx * _ALPHABET_SIZE + symbols[title_idx, pos]),
        bits,
    )

    all_ones = (1 << _WORD_BITS) - 1
    unmatched = np.full((_WORDS, len(shorter_idx)), all_ones, np.uint64)
    offsets = shorter_idx * _ALPHABET_SIZE
    for pos, first_active in enumerate(
        np.searchsorted(lengths[longer_idx], np.arange(symbols.shape[1]), "right")
    ):
        mask_idx = offsets[first_active:] + symbols[longer_idx[first_active:], pos]
        carry = 0
        for word, word_masks in zip(unmatched[:, first_active:], match_masks):
            matched = word & word_masks[mask_idx]
            total = word + matched + carry
            word[:], carry = (total | word - matched) & all_ones, total >> _WORD_BITS
    return _MAX_TITLE_LENGTH - np.bitwise_count(unmatched).sum(axis=0, dtype=np.intp)


def find_candidate_pairs(
    members: str, eligible: Callable[[Fields, Fields], np.ndarray]
) -> Column:
    """Return the indexes ``(a, b)`` of candidate near-duplicate pairs in a small array of structs with a ``title``.

    ``eligible`` receives the other fields of both sides as arrays and returns a boolean mask of the pairs to consider.
    """

    def find_pairs(entries: pa.StructArray) -> list[tuple[int, int]]:
        titles = entries.field("title").to_pylist()
        order = np.argsort([len(title) for title in titles])
        lengths = np.array([len(titles[i]) for i in order])
        fields = {
            name: np.asarray(entries.field(name))[order]
            for name in entries.type.names
            if name != "title"
        }
        is_eligible = eligible(
            {name: values[:, None] for name, values in fields.items()}, fields
        )
        longer_idx, shorter_idx = np.nonzero(
            np.tril(is_eligible & (2 * lengths > lengths[:, None]), -1)
        )

        is_candidate = np.ones(len(longer_idx), bool)
        checkable = np.flatnonzero(lengths[shorter_idx] <= _MAX_TITLE_LENGTH)
        if len(checkable) >= _MIN_PAIRS:
            sorted_titles = [titles[i] for i in order[: longer_idx[checkable[-1]] + 1]]
            is_candidate[checkable] = (
                2
                * lcs_upper_bounds(
                    sorted_titles, shorter_idx[checkable], longer_idx[checkable]
                )
                > lengths[longer_idx[checkable]]
            )
        return list(
            zip(
                order[shorter_idx[is_candidate]].tolist(),
                order[longer_idx[is_candidate]].tolist(),
            )
        )

    @arrow_udf("array<struct<a: int, b: int>>")
    def find_pairs_batch(batch: pa.Array) -> pa.Array:
        result_type = pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32()}))
        return pa.array([find_pairs(entries.values) for entries in batch], result_type)

    return find_pairs_batch(members)
