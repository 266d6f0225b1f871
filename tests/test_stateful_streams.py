"""Tests for the interval join and burst detection: restarts, batch sizes, lagging streams and state eviction."""

import random
from collections import Counter
from datetime import timedelta
from itertools import chain, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from newsieve import Analyzer, Archive, StoredIndex, TableStore
from newsieve.cli import main
from newsieve.operators.corpus import Corpus
from newsieve.operators.queries import explode_query_terms
from newsieve.operators.query_log import find_low_hit_queries
from newsieve.operators.scoring import Scorer
from newsieve.sources.files import SharedPath
from newsieve.streaming import job as jobs
from newsieve.streaming.bursts import Burst, BurstRule, DemandBursts, TermHistory
from newsieve.streaming.feeds import Replay, read_parquet_stream, zip_replays
from newsieve.streaming.late_answers import InputStreams, LateAnswers
from tests.awkward_archive import NEW_YEAR, SCHEMAS
from tests.brute_force import streams as expected
from tests.support import article, assert_rows, measured_work, write_parquet


def at(hours, **timedelta_kwargs):
    return NEW_YEAR + timedelta(hours=hours, **timedelta_kwargs)


class LandingFolder:
    """A landing directory for one table's Parquet files, read as a stream."""

    def __init__(self, spark, parent_dir, table):
        self.folder = parent_dir / table
        self.schema = SCHEMAS[table]
        self.files = 0
        self.folder.mkdir()
        self.feed = read_parquet_stream(spark, self.folder, self.schema)

    def land(self, rows):
        self.files += 1
        write_parquet(self.folder / f"{self.files}.parquet", rows, self.schema)

    def ask(self, *requests):
        """Write a file of (arrival time, query text) requests, with IDs starting at 100 times the file number."""
        self.land(
            [
                (i, None, None, *request)
                for i, request in enumerate(requests, 100 * (self.files + 1))
            ]
        )

    def publish(self, *upserts):
        base_row = {"op": "upsert", "id": "story", "changed_at": NEW_YEAR}
        self.land(
            [
                base_row | {"change_id": i, "arrived_at": arrival, "title": title}
                for i, arrival, title in upserts
            ]
        )


@pytest.fixture(scope="module")
def awkward(models):
    return models("awkward")


@pytest.fixture(scope="module")
def index(spark, awkward, tmp_path_factory):
    archive = Archive(spark, awkward.folder)
    return StoredIndex.build(
        archive.articles, archive.analyzer, tmp_path_factory.mktemp("index")
    )


@pytest.fixture
def state_rows(monkeypatch):
    """Track each stateful operator's state row count after its latest batch, keyed by operator name."""
    row_counts = {}
    original_check = jobs._fail_on_dropped_rows

    def record_and_check(queries):
        operators = (
            op
            for query in queries
            for progress in query.recentProgress
            for op in progress.stateOperators
        )
        row_counts.update({op.operatorName: op.numRowsTotal for op in operators})
        original_check(queries)

    monkeypatch.setattr(jobs, "_fail_on_dropped_rows", record_and_check)
    return row_counts


def assert_recovers_from_crashes(monkeypatch, run_job):
    """Crash the second batch after the relay publishes it and again after its tables are committed, then rerun."""
    original_commit = TableStore.commit
    original_move_to = SharedPath.move_to

    def commit_then_crash(store, changes, **properties):
        original_commit(store, changes, **properties)
        if properties.get("batch") == 1:
            raise OSError("power cut")

    def publish_then_crash(source, target):
        original_move_to(source, target)
        if "/draft-" in str(source) and str(target).endswith("/1"):
            raise OSError("power cut")

    monkeypatch.setattr(TableStore, "commit", commit_then_crash)
    monkeypatch.setattr(SharedPath, "move_to", publish_then_crash)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_job()
    run_job()


def test_late_answers_recover_from_crashes_with_one_stream_ahead(
    spark, awkward, index, tmp_path, monkeypatch
):
    archive = Archive(spark, awkward.folder)
    replay_specs = (archive.search_log, 2), (archive.article_changes, 4)
    feeds = [
        Replay(df, "arrived_at", batches=num_batches)
        for df, num_batches in replay_specs
    ]
    assert_recovers_from_crashes(
        monkeypatch,
        lambda: LateAnswers(spark, tmp_path, index).backfill(zip_replays(*feeds)),
    )
    assert_rows(
        LateAnswers(spark, tmp_path, index).notices(),
        expected.stream_late_answers(awkward),
    )


def test_join_state_is_evicted_once_lagging_stream_catches_up(
    spark, index, tmp_path, state_rows
):
    log, changes = (
        LandingFolder(spark, tmp_path, table)
        for table in ("search_log", "article_changes")
    )
    job = LateAnswers(spark, tmp_path / "job", index)
    epsilon = timedelta(microseconds=1)

    def run_and_count_state_rows():
        job.catch_up(InputStreams(log.feed, changes.feed), state_partitions=1)
        return state_rows["symmetricHashJoin"]

    query_ts = at(5, minutes=59)
    arrivals = [
        query_ts - epsilon,
        query_ts,
        query_ts + timedelta(days=1),
        query_ts + timedelta(days=1) + epsilon,
        at(200),
    ]
    long_title = "comet " + " ".join(f"w{i}" for i in range(2000))
    changes.publish(
        *((i, arrival, "Comet lander") for i, arrival in enumerate(arrivals)),
        (9, at(6), long_title),
    )
    log.ask((at(0), "news"))
    run_and_count_state_rows()
    log.ask(*[(query_ts, "lander comet")] * 90, (at(300), "news"))
    changes.publish((10, at(300), None))
    term_rows = 2001 + 2 * 5
    pending_query_rows = 1
    heartbeat_rows = 4
    assert run_and_count_state_rows() == term_rows + pending_query_rows + heartbeat_rows
    log.ask((at(301), None))
    assert run_and_count_state_rows() == heartbeat_rows
    assert_rows(
        job.notices(),
        [
            (request_id, "comet lander", [1, 2], query_ts)
            for request_id in range(200, 290)
        ],
    )


def test_upsert_behind_search_log_keeps_state_only_for_pending_terms(
    spark, index, tmp_path, state_rows
):
    log, changes = (
        LandingFolder(spark, tmp_path, table)
        for table in ("search_log", "article_changes")
    )
    job = LateAnswers(spark, tmp_path / "job", index)
    long_title = " ".join(f"w{i}" for i in range(2000))
    log.ask((at(5), "w7"), (at(40), "news"))
    changes.publish((1, at(6), long_title))
    job.catch_up(InputStreams(log.feed, changes.feed), state_partitions=1)
    changes.publish((2, at(29), long_title))
    job.catch_up(InputStreams(log.feed, changes.feed), state_partitions=1)
    term_rows = 2
    pending_query_rows = 1
    heartbeat_rows = 4
    assert (
        state_rows["symmetricHashJoin"]
        <= term_rows + pending_query_rows + heartbeat_rows
    )
    assert_rows(job.notices(), [(100, "w7", [1, 2], at(6))])


def test_out_of_order_rows_are_joined_exactly_once(spark, index, tmp_path):
    log, changes = (
        LandingFolder(spark, tmp_path, table)
        for table in ("search_log", "article_changes")
    )
    job = LateAnswers(spark, tmp_path / "job", index)
    log.ask((at(5), "w1"), (at(300), "news"))
    changes.publish((1, at(6), "w1 w2 w3"), (2, at(300), None))
    job.catch_up(InputStreams(log.feed, changes.feed), state_partitions=1)
    log.ask((at(4), "w1"), (at(4), "w2 w3"))
    changes.publish((3, at(7), "w1"))
    job.catch_up(InputStreams(log.feed, changes.feed), state_partitions=1)
    assert_rows(
        job.notices(),
        [
            (100, "w1", [1, 3], at(6)),
            (200, "w1", [1, 3], at(6)),
            (201, "w2 w3", [1], at(6)),
        ],
    )


@pytest.mark.parametrize("large", [False, True])
def test_low_hit_queries_are_found_without_shuffling_all_hits(
    spark, stored, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(
        "newsieve.operators.query_log._FIRST_MEETINGS", 20_000, raising=False
    )
    rng = random.Random(7)
    common = [f"c{i}" for i in range(25)]
    rare = [f"r{i}" for i in range(15)]
    docs = [
        {*rng.sample(common, 22), *rng.sample(rare, 2 * (i % 3 == 0))}
        for i in range(3000)
    ]
    query_terms = dict(
        enumerate(
            [
                *combinations(common, 2),
                *combinations(rare, 2),
                ("c1", "r1", "r2"),
                ("c1", "x1"),
            ]
        )
    )
    articles_df = stored(
        [article(i, " ".join(words)) for i, words in enumerate(docs)],
        SCHEMAS["articles"],
    )
    queries_df = stored(list(query_terms.items()), "query_id long, terms array<string>")
    scorer = Scorer.of(
        Corpus.of_articles(articles_df, Analyzer()), explode_query_terms(queries_df)
    )
    low_hit_ids = [
        (i,)
        for i, terms in query_terms.items()
        if sum(words.issuperset(terms) for words in docs) < 10
    ]
    with measured_work(spark) as metrics:
        assert_rows(
            find_low_hit_queries(queries_df, scorer, 10).select("query_id"), low_hit_ids
        )
    assert 0 < metrics.rows_shuffled < 6 * sum(map(len, docs))


def test_late_answers_run_from_cli(spark, awkward, index, tmp_path, capsys):
    for table in ("search_log", "article_changes"):
        LandingFolder(spark, tmp_path, table).land(awkward.table(table))
    command = [
        "stream",
        "late-answers",
        "--landing",
        f"{tmp_path}/search_log",
        "--output",
        f"{tmp_path}/job",
    ]
    command += ["--from-index", str(index.store.folder)]
    assert main(command) == 1 and "changes land" in capsys.readouterr().err
    assert main([*command, "--change-landing", f"{tmp_path}/article_changes"]) == 0
    expected_pairs = [
        (row[0], change_id)
        for row in expected.stream_late_answers(awkward)
        for change_id in row[2]
    ]
    assert_rows(
        TableStore(spark, tmp_path / "job").read("answers").drop("answered_at"),
        expected_pairs,
    )


@given(st.integers(0, 10**6), st.integers(1, 40))
def test_burst_detection_is_independent_of_batch_size(seed, batch_size):
    counts = random.Random(seed).choices([0, 0, 1, 2, 3, 5, 9], k=120)
    history = TermHistory(BurstRule(), first_hour=0)
    bursts_by_start = {}
    for start in range(0, len(counts), batch_size):
        history.counts += Counter(
            dict(enumerate(counts[start : start + batch_size], start))
        )
        bursts_by_start |= {burst.start: burst for burst in history.bursts()}
        history.settle(start + batch_size - seed % 3)
    expected_bursts = [
        Burst(hour, hour + len(hourly), sum(hourly), max(hourly))
        for hour, hourly in expected.find_bursts(counts)
    ]
    assert (
        list(bursts_by_start.values()) == expected_bursts and len(history.counts) <= 26
    )


def test_bursts_recover_from_crashes(spark, awkward, tmp_path, monkeypatch):
    archive = Archive(spark, awkward.folder)
    feed = Replay(archive.search_log, "arrived_at", batches=4)
    assert_recovers_from_crashes(
        monkeypatch,
        lambda: DemandBursts(spark, tmp_path, archive.analyzer).backfill(feed),
    )
    assert_rows(
        DemandBursts(spark, tmp_path, archive.analyzer).bursts(),
        expected.stream_demand_bursts(awkward),
    )


def test_burst_closes_and_state_expires_for_idle_term(spark, tmp_path, state_rows):
    log = LandingFolder(spark, tmp_path, "search_log")
    job = DemandBursts(spark, tmp_path / "job", Analyzer())

    def run_batch(*request_groups):
        log.ask(*chain(*request_groups))
        job.catch_up(log.feed, state_partitions=1)
        return job.table("bursts").join(job.bursts().select("term", "ongoing"), "term")

    assert_rows(
        run_batch([(at(0), None)], [(at(30), "comet")] * 3),
        [("comet", at(30), 1, 3, 3, False, True)],
    )
    # Late requests within the watermark delay move the start of the burst earlier.
    assert_rows(
        run_batch([(at(29, minutes=30), "comet")] * 4),
        [("comet", at(29), 2, 7, 4, False, True)],
    )
    assert_rows(run_batch([(at(33), "")]), [("comet", at(29), 2, 7, 4, True, False)])
    assert state_rows["applyInPandasWithState"] == 2
    run_batch([(at(56), "")])
    assert state_rows["applyInPandasWithState"] == 1
    with pytest.raises(jobs.LateRowsError):
        run_batch([(at(31), "comet")])
