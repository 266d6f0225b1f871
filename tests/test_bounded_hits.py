"""Test how many rows are read when scoring the top hits of many queries with broadcast joins disabled."""

from newsieve import Analyzer, analyze_queries
from newsieve.operators.bounded_hits import BoundedHits
from newsieve.operators.corpus import Corpus
from newsieve.operators.search import Search
from tests.awkward_archive import SCHEMAS
from tests.support import article, assert_rows, measured_work


def test_postings_are_read_once_and_candidates_twice(spark, stored, as_if_large):
    words = [f"w{i}" for i in range(20)]
    articles = [
        article(i, f"title{i}", " ".join(words + ["w1"] * (i % 3))) for i in range(300)
    ]
    articles += [
        article(300, None, "w1"),
        article(301, "w2", id=None),
        article(302, "w3", id="a1"),
        article(303, None),
    ]
    query_texts = [*words, "w1 w2 w2", "w3 unknown", "unknown", "", None]
    queries_df = analyze_queries(
        stored(list(enumerate(query_texts)), "query_id long, query_text string"),
        Analyzer(),
    )
    corpus = Corpus.of_articles(stored(articles, SCHEMAS["articles"]), Analyzer())
    expected = (
        Search(corpus, queries_df)
        .scorer.hits()
        .select("query_id", "doc_id", "score")
        .collect()
    )
    hits = BoundedHits.of(corpus, queries_df)
    with measured_work(spark) as metrics:
        assert_rows(
            hits.above_floor(hits.at_depth(hits.queries, 10_000)).drop("title"),
            expected,
        )
    assert 0 < metrics.rows_read < hits.banded.count() + 2.5 * len(expected)
