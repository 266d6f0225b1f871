"""Run the streaming jobs on an archive by replaying a table in micro-batches and returning the final state.

Each job writes its tables to ``output``, which must be a new directory, or to a scratch directory by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip

from newsieve.jobs.index import StoredIndex
from newsieve.plans.setup import load_file_queries, build_file_search
from newsieve.scale.scratch import scratch_folder
from newsieve.sources.article_json import summarize_lines
from newsieve.sources.tables import Archive
from newsieve.streaming.articles import ArticleIngest, LatestArticles, TermStatistics
from newsieve.streaming.bursts import DemandBursts
from newsieve.streaming.feeds import Replay, zip_replays
from newsieve.streaming.late_answers import LateAnswers
from newsieve.streaming.requests import RequestAnswers, TermDemand
from newsieve.streaming.sessions import SearchSessions
from newsieve.streaming.standing_queries import QueryAlerts, TopResults
from newsieve.streaming.ticker import HeadlineTicker

_CHANGE_HEADER_COLUMNS = ["change_id", "op", "changed_at", "arrived_at", "id", "title"]


def _block_texts() -> Column:
    """Prune ``contents`` to the two block fields needed for text analysis."""
    return arrays_zip("contents.subtype", "contents.content").alias("contents")


def _change_feed(archive: Archive, *columns: Column | str) -> Replay:
    return Replay(archive.article_changes.select(*columns), "arrived_at", "change_id")


def _request_feed(archive: Archive) -> Replay:
    return Replay(archive.search_log, "arrived_at", "request_id")


def stream_ingest_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming article lines into an article table and a quarantine table, and summarize both."""
    job = ArticleIngest(spark, output or scratch_folder(spark, "ingest"))
    job.backfill(Replay(Archive(spark, data_dir).article_lines, "line_no"))
    return summarize_lines(
        job.articles().unionByName(job.quarantine(), allowMissingColumns=True)
    )


def stream_term_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update term and corpus statistics incrementally as articles arrive, so scoring never has to recompute them."""
    archive = Archive(spark, data_dir)
    job = TermStatistics(
        spark, output or scratch_folder(spark, "statistics"), archive.analyzer
    )
    job.backfill(
        Replay(archive.articles.select("doc_id", "title", _block_texts()), "doc_id")
    )
    return job.statistics()


def stream_latest_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the change feed and maintain the latest state of every article, including deleted ones."""
    job = LatestArticles(spark, output or scratch_folder(spark, "latest"))
    job.backfill(_change_feed(Archive(spark, data_dir), "*"))
    return job.table("articles").select(
        "id", "change_id", "changed_at", "deleted", "title", "changes"
    )


def stream_query_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per standing query and article when an incoming version contains all the query's terms."""
    archive = Archive(spark, data_dir)
    job = QueryAlerts(
        spark,
        output or scratch_folder(spark, "alerts"),
        load_file_queries(archive),
        archive.analyzer,
    )
    job.backfill(_change_feed(archive, *_CHANGE_HEADER_COLUMNS, _block_texts()))
    return job.table("alerts")


def stream_top_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each standing query's top ten articles from the change feed, scored with the archive's statistics."""
    archive = Archive(spark, data_dir)
    search = build_file_search(archive, carry=())
    output = output or scratch_folder(spark, "top-results")
    job = TopResults(
        spark, output, search.queries, archive.analyzer, search.corpus.statistics
    )
    job.backfill(_change_feed(archive, *_CHANGE_HEADER_COLUMNS, _block_texts()))
    return job.table("rankings")


def stream_headline_ticker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a headline ticker per source, suppressing near-duplicates of its last ten headlines."""
    job = HeadlineTicker(spark, output or scratch_folder(spark, "ticker"))
    job.backfill(
        _change_feed(Archive(spark, data_dir), *_CHANGE_HEADER_COLUMNS, "source")
    )
    return job.table("headlines")


def stream_answer_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist an index, then use it to answer each incoming request with a hit count and the top ten documents."""
    archive = Archive(spark, data_dir)
    output = output or scratch_folder(spark, "answers")
    index = StoredIndex.build(archive.articles, archive.analyzer, f"{output}/index")
    job = RequestAnswers(spark, f"{output}/stream", index)
    job.backfill(_request_feed(archive))
    return job.table("answers")


def stream_term_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count requests and users per term and hour, excluding requests that arrive outside the allowed time range."""
    archive = Archive(spark, data_dir)
    job = TermDemand(spark, output or scratch_folder(spark, "demand"), archive.analyzer)
    job.backfill(_request_feed(archive))
    return job.table("demand")


def stream_search_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's requests and count query reformulations, a sign of poor initial results."""
    archive = Archive(spark, data_dir)
    job = SearchSessions(
        spark, output or scratch_folder(spark, "sessions"), archive.analyzer
    )
    job.backfill(_request_feed(archive))
    return job.table("sessions")


def stream_late_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each request with fewer than ten full matches, list the upserts that fully match it within a day."""
    archive = Archive(spark, data_dir)
    output = output or scratch_folder(spark, "late-answers")
    index = StoredIndex.build(archive.articles, archive.analyzer, f"{output}/index")
    job = LateAnswers(spark, f"{output}/stream", index)
    job.backfill(
        zip_replays(
            _request_feed(archive),
            _change_feed(archive, *_CHANGE_HEADER_COLUMNS, _block_texts()),
        )
    )
    return job.notices()


def stream_demand_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect hours in which a term's search volume spikes to at least twice the previous day's level."""
    archive = Archive(spark, data_dir)
    job = DemandBursts(
        spark, output or scratch_folder(spark, "bursts"), archive.analyzer
    )
    job.backfill(_request_feed(archive))
    return job.bursts()
