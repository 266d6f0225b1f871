"""Test the read cost of incremental index updates, and that edge cases and legacy schemas match a full rebuild."""

import random

import pytest

from newsieve import Archive, StoredIndex
from newsieve.plans.batch_jobs import update_index
from newsieve.sources.store import Replace
from tests.awkward_archive import NEW_YEAR, write_archive
from tests.brute_force import batch_jobs as expected
from tests.brute_force.model import ReferenceModel
from tests.support import article, assert_rows, measured_work


def make_change(change_id, op, article_id, title=None):
    return {
        "change_id": change_id,
        "op": op,
        "id": article_id,
        "title": title,
        "changed_at": NEW_YEAR,
        "arrived_at": NEW_YEAR,
    }


def test_only_final_read_scans_postings_and_inserts_add_no_scans(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    monkeypatch.setattr("newsieve.sources.store._SCREENED_FROM", 0)
    rng = random.Random(7)
    common_text = " ".join(f"w{i}" for i in range(99))
    articles = [
        article(i, f"rare{i}", common_text, id=rng.randbytes(16).hex())
        for i in range(1000)
    ]
    changes = [
        make_change(i, "upsert", rng.randbytes(16).hex(), f"new{i}") for i in range(500)
    ]
    changes += [
        make_change(500, "delete", articles[0]["id"]),
        make_change(501, "upsert", articles[1]["id"], "w1 w1"),
    ]
    model = ReferenceModel(
        write_archive(tmp_path, {"articles": articles, "article_changes": changes})
    )
    with measured_work(spark) as metrics:
        assert_rows(update_index(spark, model.folder), expected.update_index(model))
    assert 0 < metrics.rows_read < 3 * 100 * len(articles)


@pytest.mark.parametrize("with_counts", [True, False])
def test_update_with_edge_case_rows_matches_full_rebuild(spark, tmp_path, with_counts):
    titles = ["kept same", "same same lost", None, "gone"]
    articles = [article(doc_id, title) for doc_id, title in enumerate(titles)]
    articles += [article(8, "copy", id="a0"), article(9, "nameless", id=None)]
    changes = [
        make_change(1, "upsert", "a1", "same same found"),
        make_change(2, "upsert", "a2", "kept"),
        make_change(3, "upsert", "a3"),
        make_change(4, "delete", "unknown"),
        make_change(5, "upsert", None, "nameless"),
    ]
    model = ReferenceModel(
        write_archive(tmp_path, {"articles": articles, "article_changes": changes * 2})
    )
    archive = Archive(spark, model.folder)
    merged = model.collection(model.merged, "id")
    index = StoredIndex.build_updatable(
        archive.articles, archive.analyzer, tmp_path / "index"
    )
    if not with_counts:
        index.store.commit(
            {"documents": Replace(index.store.read("documents").drop("counts"))}
        )
    index.apply_changes(archive.article_changes)
    corpus = index.corpus()
    assert_rows(
        corpus.postings.drop("positions"),
        [row[:4] for row in expected.update_index(model)],
    )
    assert_rows(
        corpus.statistics,
        [
            (term, n, len(merged.holding(term)), merged.size, merged.average)
            for term, n in merged.frequency.items()
        ],
    )
