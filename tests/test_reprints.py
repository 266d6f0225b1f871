"""Check the exact edit-distance join and greedy deduplication against brute-force results on synthetic titles."""

import random
import tracemalloc
from itertools import combinations, product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from newsieve import Archive, schemas
from newsieve.cli import main
from newsieve.scale import greedy
from tests.awkward_archive import NEW_YEAR
from tests.brute_force.batch_jobs import collapse_reprints, screen_arrivals
from tests.brute_force.text import distance, edits, redundant
from tests.support import assert_rows, write_parquet

TEXTS_SCHEMA = "id long, text string"


def brute_force_near_duplicates(texts, threshold_pct):
    pairs = combinations(enumerate(texts), 2)
    return [
        (i, j, a, b, edits(a, b), distance(a, b))
        for (i, a), (j, b) in pairs
        if redundant(a, b, threshold_pct)
    ]


def apply_random_edits(rng, text, num_edits, alphabet):
    """Apply random edits, mostly of one type and often one per segment, to maximize the shift of unedited segments."""
    chars = list(text)
    default_edit = rng.choice([(0, 1), (1, 0), (1, 1)])
    spaced_positions = range(rng.randrange(5), len(chars), 5)
    positions = rng.sample(
        (
            spaced_positions
            if rng.random() < 0.6 and len(spaced_positions) >= num_edits
            else range(len(chars) + 1)
        ),
        num_edits,
    )
    for position in sorted(positions, reverse=True):
        num_deleted, num_inserted = (
            default_edit if rng.random() < 0.9 else (rng.randrange(2), 1)
        )
        chars[position : position + num_deleted] = rng.choices(alphabet, k=num_inserted)
    return "".join(chars)


@pytest.mark.parametrize("stretches", [1, 6])
def test_greedy_independent_set_handles_paths_and_random_graphs(
    stored, monkeypatch, stretches
):
    rng = random.Random(2)
    calls = []
    original_materialize = greedy.materialize_counting
    monkeypatch.setattr(
        greedy,
        "materialize_counting",
        lambda *args: calls.append(args) or original_materialize(*args),
    )
    edges = {(i, i + 1) for i in range(-300, 0)} | {
        tuple(sorted(rng.sample(range(1, 300), 2))) for _ in range(600)
    }
    expected_nodes = []
    for node in sorted({endpoint for edge in edges for endpoint in edge}):
        if not any((other, node) in edges for other in expected_nodes):
            expected_nodes.append(node)
    actual_df = greedy.greedy_independent_set(
        stored(list(edges), "a long, b long"), stretch_edges=1500 // stretches
    )
    assert_rows(actual_df, [(node,) for node in expected_nodes])
    assert (stretches > 1) < len(calls) <= stretches


def test_collapse_reprints_cli_writes_pairs_verdicts_and_deduplicated_articles(
    spark, models, tmp_path
):
    model = models("awkward")
    assert (
        main(
            [
                "collapse-reprints",
                "--articles",
                f"{model.folder}/articles.parquet",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    verdicts = list(collapse_reprints(model))
    assert_rows(spark.read.parquet(f"{tmp_path}/verdicts"), verdicts)
    kept_doc_ids = [
        doc_id for doc_id, kept_doc_id, *_ in verdicts if doc_id == kept_doc_id
    ]
    expected_df = Archive(spark, model.folder).articles.filter(
        col("doc_id").isin(kept_doc_ids)
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/articles"), expected_df.collect())
    titles = list(dict.fromkeys(article["title"] or "" for article in model.articles))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/pairs").drop("doc_a", "doc_b"),
        [row[2:] for row in brute_force_near_duplicates(titles, 20)],
    )


def test_screen_arrivals_matches_nearest_article_with_different_id(spark, tmp_path):
    rng, ids = random.Random(4), ["a", "b", "c", None]
    titles = [
        None,
        "",
        *(
            f"Harbour ferries run {suffix}"
            for suffix in ("again", "again!", "late", "today")
        ),
        "Storm",
    ]
    articles = [
        {"doc_id": i, "id": rng.choice(ids), "title": rng.choice(titles[:-1])}
        for i in range(14)
    ]
    common_fields = {"op": "upsert", "changed_at": NEW_YEAR, "arrived_at": NEW_YEAR}
    arrivals = enumerate(product(ids[:-1], [*titles, "Harbour ferries ran later"]))
    changes = [
        common_fields | {"change_id": i, "id": article_id, "title": title}
        for i, (article_id, title) in arrivals
    ]
    write_parquet(tmp_path / "articles", articles, schemas.ARTICLES)
    write_parquet(tmp_path / "changes", changes * 2, schemas.ARTICLE_CHANGES)
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("articles", "changes", "output")
    ]
    assert main(["screen-arrivals", *path_args]) == 0
    expected = screen_arrivals(
        SimpleNamespace(articles=articles, valid_changes=changes)
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/output"), expected)


def generate_near_duplicate_titles(count):
    """Return random titles from a small vocabulary, and a copy of each with its first character removed."""
    rng = random.Random(6)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 8)))
        for _ in range(60)
    ]
    titles = [" ".join(rng.sample(words, 10)) for _ in range(count)]
    return titles, [title[1:] for title in titles]
