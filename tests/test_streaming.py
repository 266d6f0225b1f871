"""Test that streaming jobs reach the same final state regardless of batching, arrival order and failures."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from string import ascii_lowercase

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc, rand

from newsieve import Analyzer, Archive, StoredIndex
from newsieve.cli import main
from newsieve.plans import streams
from newsieve.plans.setup import build_file_search
from newsieve.scale.scratch import materialize
from newsieve.sources.article_json import summarize_lines
from newsieve.sources.store import TableStore
from newsieve.streaming.articles import ArticleIngest, LatestArticles
from newsieve.streaming.feeds import Replay, read_text_stream, read_parquet_stream
from newsieve.streaming.job import LateRowsError
from newsieve.streaming.requests import RequestAnswers, TermDemand
from newsieve.streaming.sessions import SearchSessions
from newsieve.streaming.standing_queries import QueryAlerts, TopResults
from newsieve.streaming.ticker import HeadlineTicker, HeadlineDeduplicator
from tests.awkward_archive import NEW_YEAR, SCHEMAS
from tests.brute_force import streams as expected
from tests.support import assert_rows, measured_work, write_parquet

ORDER_INDEPENDENT_REPORTS = [
    "stream_term_statistics",
    "stream_latest_articles",
    "stream_top_results",
    "stream_answer_requests",
    "stream_search_sessions",
    "stream_term_demand",
]
ORDER_DEPENDENT_REPORTS = ["stream_query_alerts", "stream_headline_ticker"]


@pytest.fixture
def awkward(models):
    return models("awkward")


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_REPORTS + ORDER_DEPENDENT_REPORTS)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, name
):
    """Crash between the second batch's table commit and Spark's checkpoint commit, so the batch is replayed."""
    feeds, original_commit = [], TableStore.commit

    def get_or_create_feed(table, *order_by):
        if not feeds and name in ORDER_DEPENDENT_REPORTS:
            feeds.append(Replay(table, *order_by, batches=4))
        elif not feeds:
            # Random ordering also spreads duplicate deliveries of a row across batches.
            feeds.append(Replay(table, rand(1)))
        return feeds[0]

    def commit_then_crash(store, changes, **properties):
        original_commit(store, changes, **properties)
        if properties.get("batch") == 1:
            raise OSError("power cut")

    monkeypatch.setattr(streams, "Replay", get_or_create_feed)
    monkeypatch.setattr(TableStore, "commit", commit_then_crash)
    run_report = getattr(streams, name)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_report(spark, awkward.folder, str(tmp_path))
    assert_rows(
        run_report(spark, awkward.folder, str(tmp_path)),
        getattr(expected, name)(awkward),
    )


def test_ingest_resumes_with_files_added_while_stopped(spark, awkward, tmp_path):
    lines = awkward.table("article_lines")
    schema = SCHEMAS["article_lines"]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i, batch in enumerate((lines[55:], lines[:55])):
        write_parquet(landing_dir / f"{i}.parquet", batch, schema)
        job = ArticleIngest(spark, tmp_path / "job")
        job.catch_up(spark.readStream.schema(schema).parquet(str(landing_dir)))

    combined_df = job.articles().unionByName(job.quarantine(), allowMissingColumns=True)
    assert_rows(summarize_lines(combined_df), expected.stream_ingest_articles(awkward))
    rejected_rows = [
        (row["line_no"], row["line"])
        for row in lines
        if awkward.lines[row["line_no"]][0] != "ok"
    ]
    assert_rows(job.quarantine().select("line_no", "line"), rejected_rows)


def test_streams_run_from_cli(spark, awkward, tmp_path, capsys):
    for dir_name in ("lines", "changes"):
        (tmp_path / dir_name).mkdir()
    (tmp_path / "lines" / "monday.jsonl").write_text('{"id": "a"}\nnot an article\n')
    assert (
        main(
            [
                "stream",
                "ingest",
                "--landing",
                f"{tmp_path}/lines",
                "--output",
                f"{tmp_path}/ingest",
            ]
        )
        == 0
    )
    quarantine_df = ArticleIngest(spark, tmp_path / "ingest").quarantine()
    assert_rows(quarantine_df, [(None, "monday.jsonl", "malformed", "not an article")])

    write_parquet(
        tmp_path / "changes" / "all.parquet",
        awkward.table("article_changes"),
        SCHEMAS["article_changes"],
    )
    alerts_command = [
        "stream",
        "alerts",
        "--landing",
        f"{tmp_path}/changes",
        "--output",
        f"{tmp_path}/alerts",
    ]
    assert main(alerts_command) == 1 and "standing queries" in capsys.readouterr().err
    archive = Archive(spark, awkward.folder)
    input_args = [
        "--standing-queries",
        archive.path("query_lines"),
        "--stopwords",
        archive.path("stopwords"),
    ]
    assert main(alerts_command + input_args) == 0
    assert_rows(
        TableStore(spark, tmp_path / "alerts").read("alerts"),
        expected.stream_query_alerts(awkward),
    )


def test_long_running_job_processes_new_files_until_stopped(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = ArticleIngest(spark, tmp_path / "job")
    landing_dir.mkdir()
    (landing_dir / "1.jsonl").write_text('{"id": "early"}\n')
    job.catch_up(read_text_stream(spark, landing_dir))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.keep_up, read_text_stream(spark, landing_dir), "1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            (tmp_path / "2.jsonl").write_text('{"id": "late"}\n')
            (tmp_path / "2.jsonl").rename(landing_dir / "2.jsonl")
            deadline = time.monotonic() + 60
            while job.articles().count() < 2 and time.monotonic() < deadline:
                query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
    future.result()
    assert_rows(job.articles().select("id"), [("early",), ("late",)])


def test_latest_articles_keep_contents_and_quarantine_invalid_changes(
    spark, awkward, tmp_path
):
    job = LatestArticles(spark, tmp_path, redelivery_horizon="1 day")
    job.backfill(
        Replay(Archive(spark, awkward.folder).article_changes, "arrived_at", batches=2)
    )

    active_articles = [
        (c["id"], c["contents"])
        for c in awkward.winners.values()
        if c["op"] == "upsert"
    ]
    assert_rows(
        job.table("articles").filter("NOT deleted").select("id", "contents"),
        active_articles,
    )
    invalid_ids = {
        c["change_id"]
        for c in awkward.table("article_changes")
        if c not in awkward.valid_changes
    }
    assert_rows(
        job.table("quarantine").select("change_id"),
        [(change_id,) for change_id in invalid_ids],
    )


def test_late_requests_go_to_side_output(spark, awkward, tmp_path):
    archive = Archive(spark, awkward.folder)
    job = TermDemand(spark, tmp_path, archive.analyzer)
    job.backfill(Replay(archive.search_log, "arrived_at", batches=8))

    late_ids = [
        (request["request_id"],)
        for request in awkward.requests
        if not expected.on_time(request)
    ]
    assert_rows(job.set_aside().select("request_id"), late_ids)
    assert_rows(job.table("demand"), expected.stream_term_demand(awkward))


def test_headline_deduplication_is_exact_when_speculation_fails(stored):
    rng = random.Random(11)
    changes = [
        {
            "source": "Courier",
            "arrived_at": NEW_YEAR,
            "change_id": i,
            "title": rng.choice("abcde") * 6,
        }
        for i in range(60)
    ]
    headlines_df = stored(
        changes, "source string, arrived_at timestamp, change_id long, title string"
    )
    empty_state_df = stored([], "source string, items long, recent array<string>")

    emitted_df, state_df = HeadlineDeduplicator(
        memory=3, run_length=10, lead_in=1
    ).advance(headlines_df, empty_state_df)
    expected_rows = expected.ticker(changes, memory=3)
    assert_rows(emitted_df, expected_rows)
    assert_rows(
        state_df,
        [
            (
                "Courier",
                len(expected_rows),
                [title for *_, title in expected_rows[:-4:-1]],
            )
        ],
    )


@pytest.mark.parametrize("copies", [800, 50_000])
def test_near_duplicate_run_needs_one_repair_pass_regardless_of_length(
    stored, monkeypatch, copies
):
    rng, materialized = random.Random(17), []
    titles = ["".join(rng.choices(ascii_lowercase, k=20)) for _ in range(10)]
    titles += [f"Election night live, update {i}" for i in range(copies)] + titles[:2]
    rows = [("Courier", NEW_YEAR, i, title) for i, title in enumerate(titles)]
    headlines_df = stored(
        rows, "source string, arrived_at timestamp, change_id long, title string"
    )
    monkeypatch.setattr(
        "newsieve.streaming.ticker.materialize",
        lambda df: materialized.append(df) or materialize(df),
    )

    emitted_df, _ = HeadlineDeduplicator().advance(
        headlines_df, stored([], "source string, items long, recent array<string>")
    )
    # Emitting the live story evicts the first title from the ticker, and re-emitting that title evicts the second.
    expected_ids = [*range(11), copies + 10, copies + 11]
    assert_rows(
        emitted_df,
        [
            ("Courier", position, i, titles[i])
            for position, i in enumerate(expected_ids, 1)
        ],
    )
    assert len(materialized) == 2


def test_job_fails_when_input_exceeds_allowed_lateness(spark, awkward, tmp_path):
    changes_df = Archive(spark, awkward.folder).article_changes
    with pytest.raises(StreamingQueryException, match="after later ones"):
        HeadlineTicker(spark, tmp_path / "ticker").backfill(
            Replay(changes_df, desc("arrived_at"), batches=2)
        )
    with pytest.raises(LateRowsError, match="horizon"):
        LatestArticles(spark, tmp_path / "latest", "1 second").backfill(
            Replay(changes_df, desc("arrived_at"))
        )


def test_rankings_are_refilled_when_reserve_is_exhausted(spark, awkward, tmp_path):
    archive = Archive(spark, awkward.folder)
    search = build_file_search(archive, carry=())
    job = TopResults(
        spark,
        tmp_path,
        search.queries,
        archive.analyzer,
        search.corpus.statistics,
        limit=2,
        reserve=0,
    )
    job.backfill(Replay(archive.article_changes, "changed_at"))
    assert_rows(
        job.table("rankings"),
        [row for row in expected.stream_top_results(awkward) if row[1] <= 2],
    )


@pytest.mark.parametrize(
    "kind", [LatestArticles, QueryAlerts, TopResults, RequestAnswers, SearchSessions]
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, awkward, tmp_path, monkeypatch, kind
):
    """A low-volume day reads about as many rows after a day with 3,000 new articles or requests as before it.

    A late request from the first day also reads that day's rows in a few tables, but none from the days in between.
    """
    archive = Archive(spark, awkward.folder)
    rows_read = []
    original_commit = kind._commit
    search = build_file_search(archive, carry=())
    job = {
        LatestArticles: lambda: kind(spark, tmp_path),
        QueryAlerts: lambda: kind(spark, tmp_path, search.queries, archive.analyzer),
        TopResults: lambda: kind(
            spark,
            tmp_path,
            search.queries,
            archive.analyzer,
            search.corpus.statistics,
            5,
            5,
        ),
        RequestAnswers: lambda: kind(
            spark,
            tmp_path,
            StoredIndex.build(archive.articles, Analyzer(), tmp_path / "ix"),
        ),
        SearchSessions: lambda: kind(spark, tmp_path, archive.analyzer),
    }[kind]()

    def commit_with_metrics(*args):
        with measured_work(spark) as metrics:
            original_commit(*args)
        rows_read.append(metrics.rows_read)

    def make_event(i, ts):
        change = {
            "change_id": i,
            "op": "upsert",
            "changed_at": ts,
            "id": f"n{i}",
            "title": "Harbour ferries",
        }
        return change | {
            "request_id": i,
            "user_id": i % 1000,
            "requested_at": ts,
            "query_text": f"ferry x{i}",
        }

    monkeypatch.setattr(kind, "_commit", commit_with_metrics)
    schema = SCHEMAS[
        "search_log" if kind in (RequestAnswers, SearchSessions) else "article_changes"
    ]
    (landing_dir := tmp_path / "landing").mkdir()
    for day, num_events in enumerate([40, 40, 3000, 40, 40]):
        times = enumerate(
            (
                NEW_YEAR + timedelta(days=day + i / num_events / 2)
                for i in range(num_events)
            ),
            10_000 * day,
        )
        rows = [make_event(i, ts) | {"arrived_at": ts} for i, ts in times]
        if day == 4:
            rows[0]["requested_at"] = NEW_YEAR
        write_parquet(landing_dir / f"{day}.parquet", rows, schema)
        job.catch_up(
            spark.readStream.schema(schema).parquet(str(landing_dir)),
            state_partitions=1,
        )
    assert 40 <= rows_read[3] <= 1.2 * rows_read[1]
    assert rows_read[4] <= rows_read[3] + 6 * 40
    assert any((tmp_path / "_progress" / "state").rglob("*.changelog"))


def test_catch_up_fails_on_dropped_row_beyond_progress_retention(
    spark, tmp_path, configure
):
    configure("spark.sql.streaming.numRecentProgressUpdates", "3")
    (landing_dir := tmp_path / "landing").mkdir()
    for i, hour in enumerate([5, 6, 0, *range(7, 13)]):
        change = {"change_id": i, "arrived_at": NEW_YEAR + timedelta(hours=hour)}
        write_parquet(
            landing_dir / f"{i}.parquet", [change], SCHEMAS["article_changes"]
        )
        os.utime(landing_dir / f"{i}.parquet", (i, i))
    feed = read_parquet_stream(
        spark, landing_dir, SCHEMAS["article_changes"], batch_files=1
    )
    with pytest.raises(LateRowsError):
        LatestArticles(spark, tmp_path / "job", "1 second").catch_up(
            feed, state_partitions=1
        )
