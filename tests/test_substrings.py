"""Tests for per-row substring match counts and the search scoring based on them."""

import random

import pytest
from pyspark.sql.functions import col, inline

from newsieve import OBSERVED, Search
from newsieve.operators.substrings import substring_counts
from newsieve.plans.setup import load_file_queries
from newsieve.sources.tables import Archive
from tests.support import assert_rows


@pytest.mark.parametrize(
    "terms", [[], ["ab"], ["a", "aa", "aab", "ab", "aba", "abab", "b1", "bab", "c"]]
)
def test_substring_counts_match_brute_force(stored, terms):
    rng = random.Random(0)
    docs = [
        ["".join(rng.choices("aabb1", k=rng.randint(1, 9))) for _ in range(i % 6)]
        for i in range(200)
    ]
    df = stored(
        [(i, "".join(f"{word} " for word in doc)) for i, doc in enumerate(docs)],
        "no long, words string",
    )
    expected = [
        (i, term, sum(term in word for word in doc))
        for i, doc in enumerate(docs)
        for term in terms
    ]
    counts_df = df.select("no", inline(substring_counts(col("words"), terms)))
    assert_rows(counts_df, [row for row in expected if row[2]])


def test_file_queries_are_matched_and_scored_without_join_or_shuffle(spark, model):
    archive = Archive(spark, model.folder)
    search = Search.of_articles(
        archive.articles, load_file_queries(archive), archive.analyzer, OBSERVED
    )
    columns = "query_id", "doc_id", "matched_terms", "score"
    hits_df = search._quickest_scorer.hits().select(*columns)
    plan = hits_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert_rows(
        hits_df, [tuple(row) for row in search.scorer.hits().select(*columns).collect()]
    )
