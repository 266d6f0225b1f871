"""Tests that counts aggregated hierarchically over groups of blocks match a single global count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newsieve.llm import blocks
from newsieve.llm.blocks import TextBlocks, sum_bucket_counts, counts_in_other_blocks
from newsieve.llm.ragged import split_words
from newsieve.llm.suffixes.repeats import with_repeated_spans
from newsieve.scale.scratch import materialize
from tests.llm.corpora import generate_text
from tests.support import assert_rows

TEAM_SIZE = 3


@pytest.fixture(autouse=True)
def small_teams(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "_TEAM_SIZE", TEAM_SIZE)


def test_hot_key_is_aggregated_with_bounded_fan_in(documents):
    def count_words(block):
        words, word_ids = split_words(block["text"].combine_chunks())
        return words, np.bincount(word_ids.values)

    def lookup_totals(block, other_counts):
        words, counts = count_words(block)
        return pa.table(
            {
                "word": words.cast(pa.string()),
                "total": counts + counts_in_other_blocks(words, other_counts),
            }
        )

    def sum_counts(partial_counts):
        words, totals, _ = sum_bucket_counts(partial_counts)
        return pa.table(
            {
                "word": words,
                "total": totals,
                "senders": np.full(len(words), len(partial_counts)),
            }
        )

    rows = [(doc_id, f"everywhere {generate_text(doc_id, 20)}") for doc_id in range(80)]
    expected = Counter(word for _, text in rows for word in text.split()).items()
    text_blocks = TextBlocks.deal(documents(rows), "doc_id")
    assert text_blocks.count > TEAM_SIZE**2
    counts_df = materialize(text_blocks.tally(count_words, "string", bytes_per_key=16))
    assert_rows(
        text_blocks.revisit(
            counts_df, lookup_totals, "word string, total long"
        ).distinct(),
        expected,
    )
    totals_df = materialize(
        text_blocks.by_bucket(counts_df).applyInArrow(
            sum_counts, "word string, total long, senders long"
        )
    )
    assert_rows(totals_df.drop("senders"), expected)
    assert totals_df.filter(f"senders > {TEAM_SIZE}").isEmpty()


def test_detects_repeated_passage_across_block_groups(documents):
    passage = generate_text(0, 30)
    spans_df = with_repeated_spans(
        documents([(doc_id, passage) for doc_id in range(30)])
    ).select("doc_id", "spans")
    assert_rows(
        spans_df,
        [
            (doc_id, [(0, len(passage.encode()))] if doc_id else [])
            for doc_id in range(30)
        ],
    )
