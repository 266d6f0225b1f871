"""Tests comparing bin completion with exhaustive search, and the packing job with the tokenizer library."""

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsieve.llm import reports
from newsieve.llm.packing.bin_completion import (
    best_fit_decreasing,
    lower_bound,
    pack_sizes,
)
from newsieve.llm.packing.sequences import (
    _num_search_tasks,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from newsieve.llm.settings import WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import edge_case_rows
from tests.support import assert_rows

TOKENIZER_FILE = resolve_tokenizer_path(WORD_TOKENIZER)
PIECES_SCHEMA = "doc_id long, piece int, length long"
# Johnson's instance for bin capacity 100: best-fit decreasing uses 11 bins for every 9 in the optimal packing.
HARD_SIZES = [51, 27, 26, 23, 23] * 6


def optimal_bin_count(sizes, capacity):
    @cache
    def solve(remaining):
        """Return the minimum number of bins for these pieces and the load of the last bin."""
        candidates = []
        for i, size in enumerate(remaining):
            num_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (num_bins, load + size)
                if load + size <= capacity
                else (num_bins + 1, size)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(
    st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=12),
    st.sampled_from([30, 31]),
)
@settings(database=None, deadline=None, max_examples=400)
def test_search_finds_optimal_bin_count(sizes, capacity):
    bins = pack_sizes(sizes, capacity)
    assert sorted(size for bin_ in bins for size in bin_) == sorted(sizes)
    assert all(sum(bin_) <= capacity for bin_ in bins)
    assert (
        lower_bound(sizes, capacity) <= len(bins) == optimal_bin_count(sizes, capacity)
    )


@pytest.mark.parametrize("steps", [0, 1, 20, 300])
def test_step_limited_search_packs_all_items(steps):
    sizes = np.random.default_rng(0).integers(20, 50, 300).tolist()
    bins = pack_sizes(sizes, 100, steps)
    assert sorted(size for bin_ in bins for size in bin_) == sorted(sizes)
    assert max(map(sum, bins)) <= 100 and len(bins) <= len(
        best_fit_decreasing(sizes, 100)
    )


def test_grouped_packing_uses_fewer_bins_than_best_fit(stored):
    sizes = HARD_SIZES * 40
    packed_df = pack_pieces(
        stored([(doc_id, 0, size) for doc_id, size in enumerate(sizes)], PIECES_SCHEMA),
        100,
        group_size=300,
    )
    assert (
        count_gapless_sequences(packed_df.collect(), 100),
        len(best_fit_decreasing(sizes, 100)),
    ) == (360, 440)


def test_report_on_sample_corpus(spark, data_dir, sample_texts, word_library):
    packed_df = reports.packed_pieces(spark, data_dir)
    expected = list(expected_pieces(sample_texts, word_library, 2048))
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert count_gapless_sequences(packed_df.collect(), 2048) == lower_bound(
        [piece[3] for piece in expected], 2048
    )


def test_edge_case_rows_round_trip_through_sequences(documents, word_library):
    packed_df = pack_pieces(
        split_into_pieces(
            documents(edge_case_rows(), "pieces", "length", "offset"),
            TOKENIZER_FILE,
            64,
            0,
        ),
        64,
    )
    expected = list(expected_pieces(edge_case_rows(), word_library, 64))
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert sorted(unpacked, key=repr) == sorted(
        ((piece[0], piece[4]) for piece in expected), key=repr
    )


def test_empty_input(documents):
    assert (
        pack_pieces(
            split_into_pieces(documents([]), TOKENIZER_FILE, 64, 0), 64
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_pieces(stored):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(stored([(1, 0, 65), (2, 0, None), (3, 0, 64)], PIECES_SCHEMA), 64)


def test_task_count_is_capped_by_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "20000")
    assert [
        _num_search_tasks(spark, num_groups) for num_groups in (1, 20, 2_000_000)
    ] == [2, 40, 20_000]
