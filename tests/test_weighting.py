"""Tests for edge cases in DPH scoring."""

import math

from newsieve.functions.weighting import dph

POSTING_SCHEMA = "tf long, doc_length long, corpus_frequency long, corpus_documents long, average_length double"


def _scores(stored, postings, score_col):
    return [
        row[0] for row in stored(postings, POSTING_SCHEMA).select(score_col).collect()
    ]


def test_dph_is_finite_for_single_term_document(stored):
    scores = _scores(
        stored, [(1, 1, 5, 100, 20.0), (40_000, 40_000, 50_000, 100, 500.0)], dph()
    )
    assert all(map(math.isfinite, scores))


def test_dph_is_negative_infinity_when_integer_ratio_is_zero(stored):
    more_occurrences_than_documents = [(1, 30, 101, 100, 20.0)]
    assert _scores(stored, more_occurrences_than_documents, dph(whole_ratio=True)) == [
        -math.inf
    ]
    assert math.isfinite(_scores(stored, more_occurrences_than_documents, dph())[0])
