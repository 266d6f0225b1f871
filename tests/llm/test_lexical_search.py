"""Tests for BM25 search, compared with brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsieve.llm import reports
from newsieve.llm.lexical.intervals import ImpactLists, RangeMaxTable
from newsieve.llm.lexical.search import Bm25, LexicalIndex, rank_documents
from newsieve.llm.ragged import RaggedArray, lengths_to_offsets
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import assert_rows

QUERIES_SCHEMA = "item_id long, text string"


def counted(text):
    return Counter(
        term.lower()
        for term in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())
    )


def brute_force(docs, queries, k, k1_tenths=20, b=50):
    doc_term_freqs = [
        (doc_id, term_freqs) for doc_id, text in docs if (term_freqs := counted(text))
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def bm25_score(term_freqs, query_terms):
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_terms
        idfs = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms & term_freqs
        }
        return sum(
            idf
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + k1_tenths * length_norm)
            )
            for term, idf in idfs.items()
        )

    for item_id, text in queries:
        query_terms = counted(text)
        scores = sorted(
            (-bm25_score(term_freqs, query_terms), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        )


def make_ragged(rows):
    return RaggedArray(
        np.array([value for row in rows for value in row], np.int64),
        lengths_to_offsets(list(map(len, rows))),
    )


def make_impact_lists(posting_lists):
    posting_lists = sorted(
        (sorted(postings.items()) for postings in posting_lists), key=len, reverse=True
    )
    doc_indices, impacts = (
        make_ragged([[pair[field] for pair in postings] for postings in posting_lists])
        for field in (0, 1)
    )
    return ImpactLists(doc_indices, impacts.values)


@given(st.lists(st.lists(st.integers(0, 99), max_size=20), min_size=1, max_size=4))
def test_range_max_matches_brute_force(rows):
    rows = make_ragged(sorted(rows, key=len, reverse=True))
    row_bounds = map(range, rows.starts, rows.ends + 1)
    spans = [
        span
        for bounds in row_bounds
        for span in combinations_with_replacement(bounds, 2)
    ]
    actual = RangeMaxTable(rows).between(*np.array(spans).T)
    assert actual.tolist() == [
        max(rows.values[start:end], default=0) for start, end in spans
    ]


@given(
    st.lists(
        st.dictionaries(st.integers(0, 40) | st.just(65_535), st.integers(0, 4)),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 12),
    st.integers(1, 6),
)
def test_shard_top_k_with_ties_and_min_score(posting_lists, k, min_score):
    doc_scores = sum(map(Counter, posting_lists), Counter())
    top_k = make_impact_lists(posting_lists).best(
        np.arange(len(posting_lists)), k, min_score
    )
    expected = sorted(
        (-score, doc_index)
        for doc_index, score in doc_scores.items()
        if score >= min_score
    )[:k]
    assert list(zip(-top_k.scores, top_k.places)) == expected


@pytest.mark.parametrize("spread", [1000, 1])
def test_top_k_prunes_most_documents_even_with_duplicates(spread):
    rng = np.random.default_rng(0)
    common_postings = dict(enumerate(rng.integers(1, spread + 1, 50_000).tolist()))
    rare_postings = dict.fromkeys(range(7, 50_000, 500), 5000)
    assert (
        make_impact_lists([common_postings, rare_postings])
        .best(np.arange(2), 10)
        .scored
        < 500
    )


def test_report_on_sample_corpus(spark, data_dir, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    assert_rows(
        reports.benchmark_matches(spark, data_dir), brute_force(sample_texts, items, 50)
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**24, 60_000], ids=["one block", "several blocks"]
)
def test_edge_cases_and_duplicates_across_shards(
    documents, stored, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("newsieve.llm.lexical.search._BROADCAST_BYTES", broadcast_bytes)
    rows = edge_case_rows() + [
        (doc_id, generate_text(doc_id if doc_id % 3 else 1, 80))
        for doc_id in range(400, 100, -1)
    ]
    queries_df = stored(
        [(*row, "theirs", "theirs") for row in edge_case_rows()],
        f"{QUERIES_SCHEMA}, query string, terms string",
    )
    ranked_df = rank_documents(
        documents(rows, "score", "shard", "item_id"), queries_df, 5, shard_bytes=8000
    )
    assert_rows(ranked_df, brute_force(rows, edge_case_rows(), 5))


def test_saved_index_supports_different_bm25_parameters(
    spark, documents, stored, tmp_path
):
    rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)]
    queries = [(1, generate_text(3, 9)), (2, "THE unknown")]
    LexicalIndex.build(documents(rows)).shards.write.parquet(f"{tmp_path}/index")
    ranked_df = LexicalIndex(spark.read.parquet(f"{tmp_path}/index")).search(
        stored(queries, QUERIES_SCHEMA), 7, Bm25(12, 75)
    )
    assert_rows(ranked_df, brute_force(rows, queries, 7, 12, 75))


def test_document_count_exceeding_shard_capacity(spark, stored):
    docs_df = spark.range(0, 140_000, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id % 69999 = 0, 'x', 'y') AS text"
    )
    ranked_df = rank_documents(docs_df, stored([(1, "x")], QUERIES_SCHEMA), 5).orderBy(
        "rank"
    )
    assert [row.doc_id for row in ranked_df.collect()] == [0, 69_999, 139_998]


@pytest.mark.parametrize(
    "rows, queries",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_empty_index_or_no_queries_returns_no_rows(documents, stored, rows, queries):
    assert (
        rank_documents(documents(rows), stored(queries, QUERIES_SCHEMA), 5).collect()
        == []
    )
