"""Test batch job output files, crash recovery, reruns and handling of invalid input."""

import json
import random
import re
import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from newsieve import (
    Analyzer,
    Archive,
    ResumableSearch,
    StoredIndex,
    run_search,
    schemas,
)
from newsieve.cli import REPORTS, main
from newsieve.jobs.index import IncompleteIndexError
from newsieve.jobs.search import read_quarantine
from newsieve.plans import batch_jobs
from newsieve.sources.article_json import BadLineError
from newsieve.sources.files import SharedPath
from newsieve.sources.ranking_files import (
    IncompleteRankingsError,
    read_rankings,
    write_rankings,
)
from tests.awkward_archive import MISPLACED_BRACES, NEW_YEAR, write_archive
from tests.brute_force import batch_jobs as expected_jobs
from tests.brute_force.model import ReferenceModel
from tests.brute_force.ranking import distinct_top_results
from tests.support import article, assert_rows, measured_work, write_parquet

# Synthetic articles, plus two intentionally invalid lines.
ARTICLES = [
    article(1, "Ferry timetable changes", "The ferries leave earlier in winter."),
    article(3, "Ferry timetable changed", "Ferries, ferries and more ferries."),
    article(5, "Orchards\nin bloom", "A good year for apples and pears."),
]
BAD_LINES = {2: "", 4: '{"id": "cut off'}


@pytest.fixture
def files(tmp_path):
    lines = BAD_LINES | {
        a["doc_id"]: json.dumps({k: v for k, v in a.items() if k != "doc_id"})
        for a in ARTICLES
    }
    (tmp_path / "news").mkdir()
    (tmp_path / "news" / "1.jsonl").write_text(
        "".join(lines[line_no] + "\n" for line_no in (1, 2, 3))
    )
    (tmp_path / "news" / "2.jsonl").write_text(
        "".join(lines[line_no] + "\n" for line_no in (4, 5))
    )
    (tmp_path / "queries.txt").write_text("apples in bloom\n../up\napples/in/bloom\n")
    return tmp_path


@pytest.fixture
def awkward(spark, models):
    return Archive(spark, models("awkward").folder)


def _run_cli(command, base_dir):
    return main([arg.replace("@", f"{base_dir}/") for arg in command.split()])


def _parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_search_writes_ranking_files_before_success_marker(spark, files):
    start_ms = int(time.time() * 1000)
    assert (
        _run_cli(
            "search --queries @queries.txt --article-files @news --output @out", files
        )
        == 0
    )

    ranking_files = [
        f"result.{label}.documentranking"
        for label in ("apples_in_bloom", "___up", "apples_in_bloom.3")
    ]
    outputs = {
        path.name: path
        for path in (files / "out").iterdir()
        if not path.name.startswith(".")
    }
    assert set(outputs) == {*ranking_files, "SPARK.DONE", "quarantine"}
    expected_pattern = r"apples in bloom\n  1:5 \d\.\d{10,} Orchards in bloom\n  2:3 0\.0 Ferry timetable changed\n"
    assert re.fullmatch(expected_pattern, outputs[ranking_files[0]].read_text())
    assert start_ms <= int(outputs["SPARK.DONE"].read_text()) <= time.time() * 1000
    assert (
        max(outputs, key=lambda name: outputs[name].stat().st_mtime_ns) == "SPARK.DONE"
    )
    assert_rows(
        read_quarantine(spark, files / "out"),
        [(2, "blank", ""), (4, "malformed", BAD_LINES[4])],
    )


def test_rerun_overwrites_output_and_preserves_unrelated_files(spark, files):
    run_search(spark, files / "queries.txt", files / "news", files / "out")
    (files / "out" / "notes.txt").write_text("mine")
    (files / "none.jsonl").write_text("")
    assert run_search(
        spark, files / "queries.txt", files / "none.jsonl", files / "out"
    ).isEmpty()
    assert (files / "out" / "result.___up.documentranking").read_text() == "../up\n"
    assert (files / "out" / "notes.txt").read_text() == "mine"
    assert read_quarantine(spark, files / "out").isEmpty()


def test_rerun_with_fewer_queries_never_exposes_stale_rankings(
    spark, stored, tmp_path, monkeypatch
):
    def write_results(*query_texts):
        results = [
            (query_id, 1, 7, 0.5, f"one of {len(query_texts)}")
            for query_id in range(len(query_texts))
        ]
        schema = "query_id long, rank int, doc_id long, score double, title string"
        write_rankings(
            stored(list(enumerate(query_texts)), schemas.QUERY_LINES),
            stored(results, schema),
            output_dir,
        )

    def fail_on_staging_move(path, target):
        return (
            _simulate_crash()
            if "_staging" in str(path)
            else original_move_to(path, target)
        )

    output_dir = tmp_path / "out"
    original_move_to = SharedPath.move_to
    write_results("oak", "oak", "elm")
    (unrelated_file := output_dir / "result.theirs.documentranking").write_text(
        "theirs\n  1:1 1.0 Theirs\n"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SharedPath, "move_to", fail_on_staging_move)
        write_results("oak", "ash")
    assert not (output_dir / "SPARK.DONE").exists()
    with pytest.raises(IncompleteRankingsError):
        read_rankings(spark, output_dir)

    write_results("oak")
    assert_rows(
        read_rankings(spark, output_dir),
        [("result.oak.documentranking", "oak", 1, 7, 0.5, "one of 1")],
    )
    assert {path.name for path in output_dir.glob("result.*")} == {
        "result.oak.documentranking",
        unrelated_file.name,
    }


def test_strict_search_fails_on_misplaced_brace(spark, files):
    (files / "braces.jsonl").write_text("\n".join(MISPLACED_BRACES))
    with pytest.raises(BadLineError, match="line 1: malformed"):
        run_search(
            spark,
            files / "queries.txt",
            files / "braces.jsonl",
            files / "out",
            fail_on_bad_lines=True,
        )


def test_strict_search_fails_before_writing_output(spark, files, capsys):
    assert (
        _run_cli(
            "search --strict --queries @queries.txt --article-files @news --output @out",
            files,
        )
        == 1
    )
    assert "line 2: blank" in capsys.readouterr().err
    assert not (files / "out").exists()


def test_strict_validation_writes_report_and_prints_first_bad_line(
    spark, files, capsys
):
    assert (
        _run_cli(
            "validate --strict --article-files @news/2.jsonl @news/1.jsonl --output @report",
            files,
        )
        == 1
    )
    assert "line 2: blank" in capsys.readouterr().err
    assert_rows(
        spark.read.parquet(str(files / "report")),
        [(2, "blank", None), (4, "malformed", None)],
    )


def test_shards_are_balanced_and_contain_all_lines(spark, model, tmp_path):
    lines = [(row["line_no"], row["line"]) for row in model.table("article_lines")]
    manifest_df = batch_jobs.shard_corpus(spark, model.folder, str(tmp_path))
    assert_rows(
        manifest_df.drop("shard"), [(line_no, len(line)) for line_no, line in lines]
    )
    assert_rows(
        spark.read.schema(schemas.ARTICLE_LINES).parquet(str(tmp_path)).drop("shard"),
        lines,
    )
    shard_sizes = Counter(row.shard for row in manifest_df.collect())
    assert set(shard_sizes) <= set(range(24)) and all(
        abs(shard_sizes[shard] - len(lines) / 24) < 1 for shard in range(24)
    )


def test_resumed_search_job_matches_brute_force(spark, model):
    results_df = batch_jobs.resume_search_job(spark, model.folder)
    assert_rows(results_df.drop("attempt"), distinct_top_results(model))
    attempts = {(row.query_id, row.attempt) for row in results_df.collect()}
    assert len(attempts) == len(dict(attempts))
    assert set(dict(attempts).values()) == ({1, 2} if attempts else set())


def test_restart_keeps_committed_groups_and_ignores_partial_writes(
    awkward, models, tmp_path, monkeypatch
):
    job = ResumableSearch(
        awkward.articles, awkward.query_lines, awkward.analyzer, tmp_path, groups=2
    )
    commits = job.commits()
    next(commits)
    committed_mtimes = _parquet_mtimes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SharedPath, "move_to", _simulate_crash)
        next(commits)
    assert (
        len(_parquet_mtimes(tmp_path)) > len(committed_mtimes)
        and not (tmp_path / "SPARK.DONE").exists()
    )

    results_df = job.run()
    assert_rows(results_df.drop("attempt"), distinct_top_results(models("awkward")))
    assert (
        committed_mtimes.items() <= _parquet_mtimes(tmp_path).items()
        and (tmp_path / "SPARK.DONE").exists()
    )
    assert_rows(job.run(), results_df.collect())
    with pytest.raises(FileExistsError, match="other queries"):
        replace(job, query_lines=awkward.query_lines.filter("query_id > 2")).run()
    with pytest.raises(FileExistsError, match="other articles"):
        replace(job, articles=awkward.articles.filter("doc_id > 2")).run()
    with pytest.raises(FileExistsError, match="other stop words"):
        replace(job, analyzer=Analyzer()).run()


def _simulate_crash(*_):
    raise OSError("power cut")


def test_incomplete_index_is_rejected(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(SharedPath, "move_to", _simulate_crash)
    with pytest.raises(OSError, match="power cut"):
        StoredIndex.build(awkward.articles, awkward.analyzer, tmp_path)
    assert _parquet_mtimes(tmp_path)
    with pytest.raises(IncompleteIndexError):
        StoredIndex(spark, tmp_path)


def test_rebuilt_index_searches_only_new_corpus(spark, awkward, files):
    StoredIndex.build(awkward.articles, awkward.analyzer, files / "index")
    write_parquet(files / "articles.parquet", ARTICLES, schemas.ARTICLES)
    assert (
        _run_cli("build-index --articles @articles.parquet --index @index", files) == 0
    )
    write_parquet(files / "articles.parquet", [], schemas.ARTICLES)

    assert (
        _run_cli(
            "search-index --index @index --queries @queries.txt --output @hits", files
        )
        == 0
    )
    hits_df = spark.read.parquet(str(files / "hits")).drop("score")
    assert_rows(
        hits_df, [(query_id, 1, 5, "Orchards\nin bloom", 1) for query_id in (1, 3)]
    )
    assert (
        main(
            [
                "update-index",
                "--index",
                f"{files}/index",
                "--changes",
                awkward.path("article_changes"),
            ]
        )
        == 1
    )


def test_index_update_handles_partial_out_of_order_and_replayed_changes(
    spark, awkward, models, tmp_path, monkeypatch
):
    model = models("awkward")
    changes_df = awkward.article_changes
    index = StoredIndex.build_updatable(awkward.articles, awkward.analyzer, tmp_path)
    index.apply_changes(changes_df.filter("change_id > 70"))
    stats_before_crash = StoredIndex(spark, tmp_path).corpus().statistics.collect()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SharedPath, "move_to", _simulate_crash)
        StoredIndex(spark, tmp_path).apply_changes(changes_df)
    assert_rows(StoredIndex(spark, tmp_path).corpus().statistics, stats_before_crash)

    assert (
        main(
            [
                "update-index",
                "--index",
                str(tmp_path),
                "--changes",
                awkward.path("article_changes"),
            ]
        )
        == 0
    )
    mtimes_before_replay = _parquet_mtimes(tmp_path)
    StoredIndex(spark, tmp_path).apply_changes(changes_df)
    assert _parquet_mtimes(tmp_path) == mtimes_before_replay

    corpus = StoredIndex(spark, tmp_path).corpus()
    merged = model.collection(model.merged, "id")
    assert_rows(
        corpus.postings.drop("positions"),
        [row[:4] for row in expected_jobs.update_index(model)],
    )
    assert_rows(
        corpus.documents.drop("shown_title"),
        [(key, len(terms)) for key, terms in merged.terms.items()],
    )
    assert_rows(
        corpus.statistics,
        [
            (term, n, len(merged.holding(term)), merged.size, merged.average)
            for term, n in merged.frequency.items()
        ],
    )
    top_hits_df = (
        StoredIndex(spark, tmp_path)
        .search(awkward.query_lines)
        .filter(col("rank") == 1)
    )
    hit_counts = {
        query_id: len(merged.hits(terms)) for query_id, terms in model.queries.items()
    }
    assert_rows(
        top_hits_df.select("query_id", "total_hits"),
        [row for row in hit_counts.items() if row[1]],
    )


def test_cli_lists_and_runs_reports(spark, awkward, tmp_path, capsys):
    assert main(["list-reports"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(REPORTS)
    assert (
        main(
            [
                "report",
                "scored_text",
                "--data",
                awkward.folder,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == awkward.articles.count()


def test_update_above_broadcast_threshold_does_not_reshuffle_all_postings(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    monkeypatch.setattr("newsieve.sources.store._SCREENED_FROM", 0, raising=False)
    rng = random.Random(7)
    common_text = " ".join(f"w{i}" for i in range(40))
    articles = [
        article(i, f"rare{i}", common_text, id=rng.randbytes(16).hex())
        for i in range(2000)
    ]
    timestamps = {"changed_at": NEW_YEAR, "arrived_at": NEW_YEAR}
    changes = [
        timestamps
        | {
            "change_id": i,
            "op": "upsert" if i % 2 else "delete",
            "id": existing["id"],
            "title": f"w1 new{i}",
        }
        for i, existing in enumerate(articles[:300])
    ]
    model = ReferenceModel(
        write_archive(tmp_path, {"articles": articles, "article_changes": changes})
    )
    with measured_work(spark) as metrics:
        assert_rows(
            batch_jobs.update_index(spark, model.folder),
            expected_jobs.update_index(model),
        )
    num_postings = 41 * len(articles)
    assert num_postings <= metrics.rows_shuffled < 2 * num_postings
