"""Tests for title distance and the redundancy filter, using rankings that force it to scan many candidates."""

import random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col

from newsieve import Analyzer, Search, analyze_queries, schemas
from newsieve.functions.distance import redundant, title_distance
from newsieve.operators.bounded_hits import BoundedHits
from tests.brute_force import text as plain
from tests.brute_force.model import Collection, rank_by_score, scored_text, walk
from tests.support import article, assert_rows


@pytest.fixture
def search_of(stored):
    def build_search(articles, *queries):
        analyzer = Analyzer()
        queries_df = analyze_queries(
            stored(list(enumerate(queries)), schemas.QUERY_LINES), analyzer
        )
        return Search.of_articles(
            stored(articles, schemas.ARTICLES), queries_df, analyzer
        )

    return build_search


@pytest.fixture
def pruned(monkeypatch):
    monkeypatch.setattr("newsieve.operators.search.looks_small", lambda _: False)


def _full_rankings(articles, queries):
    def extract_terms(text):
        return [
            plain.stem(token)
            for token in plain.tokens(text)
            if len(token) > 1 or token.isdigit()
        ]

    corpus = Collection({a["doc_id"]: extract_terms(scored_text(a)) for a in articles})
    return [
        rank_by_score(
            dict.fromkeys(corpus.terms, 0.0) | corpus.hits(extract_terms(query))
        )
        for query in queries
    ]


def _random_title(rng):
    return "".join(rng.choices(ascii_lowercase, k=24))


def test_distance_and_threshold_count_code_points(stored):
    rng = random.Random(2)
    pairs = [
        ["".join(rng.choices("abé🌿", k=rng.randint(0, 9))) for _ in "ab"]
        for _ in range(3000)
    ]
    rows = [(a, b, rng.choice([0, 10, 33, 50, 100])) for a, b in pairs]
    a, b = col("a"), col("b")
    pairs_df = stored(rows, "a string, b string, pct int")
    actual_df = pairs_df.select("*", title_distance(a, b), redundant(a, b, col("pct")))
    assert_rows(
        actual_df,
        [(*row, plain.distance(*row[:2]), plain.redundant(*row)) for row in rows],
    )


@pytest.mark.parametrize(
    ("titles", "kept"),
    [
        pytest.param(
            ["abcd", "abxy"], ["abcd", "abxy"], id="exactly one half is not redundant"
        ),
        pytest.param(
            ["aaaa", "aaabb", "abbb"],
            ["aaaa", "abbb"],
            id="a dropped title blocks nothing",
        ),
        pytest.param(
            ["", None, "same", "same", "SAME"],
            ["", "", "same", "SAME"],
            id="empty titles and case",
        ),
    ],
)
def test_greedy_deduplication_rules(search_of, titles, kept):
    results_df = search_of(
        [article(-i, title) for i, title in enumerate(titles)], "unheard"
    ).distinct_results()
    assert [row.title for row in results_df.orderBy("rank").collect()] == kept


def test_deduplicates_near_duplicate_groups_larger_than_a_page(search_of, pruned):
    rng = random.Random(4)
    base_titles = [_random_title(rng) for _ in range(3)]
    articles = [
        article(
            2000 * group_index + i,
            f"{base_title} {i}",
            "tide " + "mud " * (group_index + 3),
        )
        for group_index, base_title in enumerate(base_titles)
        for i in range(1100)
    ]
    articles += [
        article(10_000 + i, _random_title(rng), "tide " + "mud " * 30)
        for i in range(12)
    ]
    search = search_of(articles, "tide")
    titles = {a["doc_id"]: a["title"] for a in articles}
    expected_kept, expected_dropped = walk(
        _full_rankings(articles, ["tide"])[0], titles
    )

    assert len(expected_dropped) == 3 * 1099
    for results_df in (search.distinct_results(), search.distinct_hits()):
        assert_rows(
            results_df.select("doc_id", "score"), [row[1:] for row in expected_kept]
        )
    assert_rows(
        search.dropped_results().select("place", "doc_id", "kept_doc_id"),
        expected_dropped,
    )


def test_deduplicates_corpus_ending_in_thousands_of_identical_titles(search_of):
    rng = random.Random(6)
    articles = [
        article(i, _random_title(rng), "tide" if i < 3 else "mud") for i in range(8)
    ]
    articles += [
        article(100 + 3 * i, "Morning briefing", "mud flats") for i in range(5000)
    ]
    queries = ["tide", "unheard"]
    search = search_of(articles, *queries)
    titles = {a["doc_id"]: a["title"] for a in articles}

    expected = [
        (50, query_id, rank, doc_id, position)
        for query_id, ranking in enumerate(_full_rankings(articles, queries))
        for rank, (position, doc_id, _) in enumerate(walk(ranking, titles)[0], 1)
    ]
    assert len(expected) == 2 * 9
    assert_rows(search.results_by_threshold([50]), expected)


def test_non_matching_documents_rank_above_hits_with_negative_scores(search_of):
    articles = [article(i, "Dry land", "sand") for i in range(4)]
    articles += [article(4, "Spring tide", "tide " * 5000)]
    articles += [
        article(5 + i, "Harbour notes", "tide " + "mud " * 200) for i in range(100)
    ]
    ranking = _full_rankings(articles, ["tide"])[0][:10]

    assert [score for _, score in ranking].count(0) == 4 and ranking[-1][1] < 0
    expected = [
        (0, rank, doc_id, score, doc_id >= 4)
        for rank, (doc_id, score) in enumerate(ranking, 1)
    ]
    assert_rows(search_of(articles, "tide").top_documents(), expected)


def test_score_bounds_prune_most_hits_before_scoring_and_title_lookup(
    search_of, monkeypatch, pruned
):
    rng = random.Random(8)
    candidate_dfs = []
    original_candidates = BoundedHits.candidates
    monkeypatch.setattr(
        BoundedHits,
        "candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[-1],
    )

    def generate_body(i):
        return " ".join(
            [
                f"name{i % 200}",
                *rng.choices(
                    ["tide", "storm", "mud"], [4, 1, 60], k=rng.randint(5, 90)
                ),
            ]
        )

    articles = [article(i, _random_title(rng), generate_body(i)) for i in range(3000)]
    articles += [article(3000 + i, "Tables", "ebb " + "mud " * 20) for i in range(60)]
    queries = [
        "tide",
        "mud",
        "tide storm storm",
        "ebb tide",
        *(f"name{i} tide" for i in range(100)),
    ]
    corpus = Collection({a["doc_id"]: plain.tokens(scored_text(a)) for a in articles})
    rankings = [rank_by_score(corpus.hits(query.split())) for query in queries]
    titles = {a["doc_id"]: a["title"] for a in articles}

    expected = [
        (query_id, *row[1:])
        for query_id, ranking in enumerate(rankings)
        for row in walk(ranking, titles)[0]
    ]
    assert_rows(
        search_of(articles, *queries)
        .distinct_hits()
        .select("query_id", "doc_id", "score"),
        expected,
    )
    assert (
        len(candidate_dfs) > 1
        and sum(df.count() for df in candidate_dfs) < sum(map(len, rankings)) / 20
    )
