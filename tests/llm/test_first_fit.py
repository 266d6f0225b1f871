"""Tests for first-fit packing, checked against a naive linear scan and the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsieve.llm import reports
from newsieve.llm.packing.first_fit import (
    reduce_padding,
    first_fit_decreasing,
    pack_documents,
    pad_sequences,
)
from newsieve.llm.packing.sequences import assemble_sequences
from newsieve.llm.settings import WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import edge_case_rows, generate_text


def naive_first_fit(sizes, capacity):
    bins = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidates = (
            bin_
            for bin_ in bins
            if sum(sizes[other] for other in bin_) + sizes[item] <= capacity
        )
        if (target_bin := next(candidates, None)) is None:
            bins.append(target_bin := [])
        target_bin.append(item)
    return bins


def pack(docs_df, capacity, **options):
    return pack_documents(
        docs_df, resolve_tokenizer_path(WORD_TOKENIZER), capacity, 2, **options
    )


def check_sequence_lengths(pieces, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def assert_tokens_packed_once(pieces, rows, tokenizer):
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    packed = [(piece, np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces]
    assert all(piece.length == len(ids) for piece, ids in packed)
    actual = Counter(
        (p.doc_id, p.doc_tokens, *token)
        for p, ids in packed
        for token in enumerate(ids, p.start)
    )
    assert actual == expected


@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_matches_linear_scan(sizes):
    assert [
        [part.item for part in bin_] for bin_ in first_fit_decreasing(sizes, 20)
    ] == naive_first_fit(sizes, 20)


@given(st.lists(st.integers(1, 20), max_size=70))
def test_zero_padding_limit_minimizes_bins_and_preserves_tokens(sizes):
    bins = reduce_padding(first_fit_decreasing(sizes, 20), 20, 0)
    assert len(bins) == -(-sum(sizes) // 20) and all(
        sum(part.length for part in bin_) <= 20 for bin_ in bins
    )
    packed = [
        (item, pos)
        for bin_ in bins
        for item, start, length in bin_
        for pos in range(start, start + length)
    ]
    assert sorted(packed) == [
        (item, pos) for item, size in enumerate(sizes) for pos in range(size)
    ]


def test_report_matches_tokenizer_on_sample_corpus(
    spark, data_dir, sample_texts, word_library
):
    pieces = reports.first_fit_pieces(spark, data_dir).collect()
    ids = {
        doc_id: [*word_library.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in sample_texts
    }
    offsets = dict.fromkeys(ids, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (offsets[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4").tobytes()
        )
        offsets[doc_id] += length
    assert offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert len(check_sequence_lengths(pieces, 4096)) == -(
        -sum(offsets.values()) // 4096
    )


def test_packs_edge_case_rows_across_multiple_groups(documents, word_library):
    docs_df = documents(
        edge_case_rows(), "ids", "start", "group", "chunks", "doc_tokens", "sequence_id"
    )
    pieces = pack(docs_df, 128, group_bytes=20_000).collect()
    assert_tokens_packed_once(pieces, edge_case_rows(), word_library)
    check_sequence_lengths(pieces, 128)


def test_splits_documents_only_to_meet_padding_limit(documents, word_library):
    rows = [(doc_id, "cat " * 33) for doc_id in range(200)]
    unsplit, split = (
        pack(documents(rows), 64, max_padding=ratio).collect() for ratio in (0.5, 0.01)
    )
    assert check_sequence_lengths(unsplit, 64) == [34] * 200
    assert sum(check_sequence_lengths(split, 64)) >= 0.99 * 64 * len(
        check_sequence_lengths(split, 64)
    )
    assert_tokens_packed_once(split, rows, word_library)


def test_grouping_depends_on_seed_not_row_order_or_partitioning(documents):
    rows = [(doc_id, generate_text(doc_id, 1 + doc_id % 30)) for doc_id in range(300)]
    shuffled_df = documents(random.Random(0).sample(rows, len(rows))).repartition(7)
    expected, actual = (
        sorted(pack(df, 256, group_bytes=5000).collect())
        for df in (documents(rows), shuffled_df)
    )
    assert (
        expected
        == actual
        != sorted(pack(shuffled_df, 256, group_bytes=5000, seed=1).collect())
    )


def test_duplicate_rows_exceeding_group_size_are_packed_in_batches(
    documents, word_library, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = [(1, "the same row again")] * 2000
    pieces = pack(documents(rows), 16, group_bytes=1000).collect()
    assert_tokens_packed_once(pieces, rows, word_library)
    check_sequence_lengths(pieces, 16)


def test_handles_empty_input_and_rejects_invalid_capacity(documents):
    assert pack(documents([]), 16).collect() == []
    with pytest.raises(ValueError):
        pack(documents([]), 0)


@pytest.mark.parametrize("words, padding", [(3, 0), (4, 11), (15, 0)])
def test_pads_sequences_unless_length_is_power_of_two(documents, words, padding):
    [row] = pad_sequences(
        assemble_sequences(pack(documents([(1, "cat " * words)]), 16)),
        16,
        pad_id=70_000,
    ).collect()
    assert (
        np.frombuffer(row.ids, "<u4")[words:].tolist() == [2] + [70_000] * padding
        and row.padding == padding
    )
