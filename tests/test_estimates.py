"""Test that approximate reports stay within their documented error bounds of the brute-force results."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from newsieve import schemas
from newsieve.functions.text import Analyzer
from newsieve.operators.champions import approx_top_k_hits
from newsieve.operators.queries import analyze_queries
from newsieve.operators.search import Search
from newsieve.plans import corpus, ranking, requests
from tests.brute_force.corpus import token_counts
from tests.brute_force.model import Collection, group_by, rank_by_score
from tests.brute_force.text import distance
from tests.support import article


def test_approx_vocabulary_size(spark, model):
    groups = {
        ("source", source): rows
        for source, rows in group_by(
            model.articles, lambda a: a["source"] or ""
        ).items()
    }
    groups["all", ""] = model.articles
    rows = corpus.approx_vocabulary_size(spark, model.folder).collect()
    assert sorted((row.scope, row.source) for row in rows) == sorted(groups)
    for row in rows:
        reference = model.collection(groups[row.scope, row.source])
        assert (row.documents, row.occurrences) == (
            reference.size,
            reference.frequency.total(),
        )
        assert row.distinct_terms == pytest.approx(
            len(reference.postings), rel=0.05, abs=2
        )


def test_approx_frequent_tokens(spark, model):
    counts = token_counts(model)
    total = counts.total()
    rows = corpus.approx_frequent_tokens(spark, model.folder).collect()
    assert {token for token, count in counts.items() if count >= total / 1000} <= {
        row.token for row in rows
    }
    for token, estimate, dropped in rows:
        assert counts[token] >= total / 2000
        assert abs(estimate - counts[token]) <= total / 2000
        assert dropped == model.dropped(token)


def test_approx_hit_counts(spark, model):
    rows = requests.approx_hit_counts(spark, model.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(key_requests)) for key, key_requests in model.requests_by_key.items()
    )
    for key, _, estimate in rows:
        exact_count = len(model.corpus.hits(key.split()))
        assert (estimate == 0) == (exact_count == 0)
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_score_quantiles(spark, model):
    rows = ranking.approx_score_quantiles(spark, model.folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (q, p) for q, hits in model.hits.items() if hits for p in (50, 90, 99)
    ]
    for query_id, percentile, hit_count, score in rows:
        scores = sorted(score for _, score in model.hits[query_id])
        ranks = range(
            bisect_left(scores, score - 1e-12) + 1,
            bisect_right(scores, score + 1e-12) + 1,
        )
        assert hit_count == len(scores)
        assert any(
            abs(rank - hit_count * percentile / 100) <= hit_count / 200 + 1
            for rank in ranks
        )


def _check_and_count_misses(rows, exact_scores):
    """Validate one query's (rank, doc_id, score) rows and return how many fall outside its exact top 10."""
    rows = sorted(rows)
    assert [rank for rank, *_ in rows] == list(range(1, min(10, len(exact_scores)) + 1))
    assert [doc_id for _, doc_id, _ in rows] == [
        d for d, _ in rank_by_score({d: exact_scores[d] for _, d, _ in rows})
    ]
    assert all(
        score == pytest.approx(exact_scores[doc_id]) for _, doc_id, score in rows
    )
    return sum(
        round(score, 9) < round(rank_by_score(exact_scores)[len(rows) - 1][1], 9)
        for *_, score in rows
    )


def test_approx_top_hits_for_request_log(spark, model):
    hits_by_key = group_by(
        requests.approx_top_hits(spark, model.folder).collect(),
        lambda row: row.query_key,
    )
    assert set(hits_by_key) <= set(model.requests_by_key)
    for key in model.requests_by_key:
        assert (
            _check_and_count_misses(
                [row[1:] for row in hits_by_key[key]], model.corpus.hits(key.split())
            )
            <= 1
        )


@pytest.mark.parametrize("misses", [0, 1])
def test_approx_top_k_when_top_documents_are_not_in_champion_lists(stored, misses):
    rng = random.Random(3)
    words = ["oak", "elm", "ash", "fir", "yew"]
    texts = [
        f"{word} {word} pad{n} " + "bark " * (n % 9 + 2)
        for word in words
        for n in range(60)
    ]
    texts += [
        " ".join(rng.sample(words, 3)) + " bark" * rng.randint(12, 60)
        for _ in range(150)
    ]
    texts += ["moss " * 20] * 2000
    queries = dict(
        enumerate(
            [*combinations([*words, "bark"], 2), *combinations(words, 3), ("oak",)]
        )
    )
    analyzer = Analyzer()
    query_lines_df = stored(
        [(query_id, " ".join(terms)) for query_id, terms in queries.items()],
        schemas.QUERY_LINES,
    )
    articles_df = stored(
        [article(doc_id, text) for doc_id, text in enumerate(texts)], schemas.ARTICLES
    )
    search = Search.of_articles(
        articles_df, analyze_queries(query_lines_df, analyzer), analyzer
    )

    hits_by_query = group_by(
        approx_top_k_hits(search, 10, misses, champions=32).collect(),
        lambda row: row.query_id,
    )
    reference = Collection({doc_id: text.split() for doc_id, text in enumerate(texts)})
    for query_id, terms in queries.items():
        assert (
            _check_and_count_misses(
                [row[1:] for row in hits_by_query[query_id]], reference.hits(terms)
            )
            <= misses
        )


def _check_similar_titles(rows, articles):
    titles = {
        a["title"]: a["doc_id"]
        for a in sorted(articles, key=lambda a: -a["doc_id"])
        if a["title"]
    }
    titles = {doc_id: title for title, doc_id in titles.items()}
    reported_pairs = {(a, b) for a, b, _ in rows}
    assert len(reported_pairs) == len(rows)
    for a, b, reported_distance in rows:
        assert a < b and reported_distance < 0.5
        assert reported_distance == pytest.approx(distance(titles[a], titles[b]))
    candidate_pairs = [
        (a, b)
        for a, b in combinations(sorted(titles), 2)
        if 0.8 <= len(titles[a]) / len(titles[b]) <= 1.25
    ]
    similar_pairs = {
        (a, b) for a, b in candidate_pairs if distance(titles[a], titles[b]) < 0.2
    }
    assert len(similar_pairs & reported_pairs) >= 0.9 * len(similar_pairs)
    return similar_pairs


def test_approx_similar_titles(spark, model):
    _check_similar_titles(
        corpus.approx_similar_titles(spark, model.folder).collect(), model.articles
    )
