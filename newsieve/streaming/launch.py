"""Registry of streaming jobs, and a launcher that configures them from paths."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from newsieve import schemas
from newsieve.functions.text import Analyzer
from newsieve.jobs.index import StoredIndex
from newsieve.operators.queries import analyze_queries
from newsieve.sources.files import Location
from newsieve.sources.lines import read_analyzer, read_query_lines
from newsieve.streaming.articles import ArticleIngest, LatestArticles, TermStatistics
from newsieve.streaming.bursts import DemandBursts
from newsieve.streaming.feeds import read_text_stream, read_parquet_stream
from newsieve.streaming.late_answers import InputStreams, LateAnswers
from newsieve.streaming.requests import RequestAnswers, TermDemand
from newsieve.streaming.sessions import SearchSessions
from newsieve.streaming.standing_queries import QueryAlerts, TopResults
from newsieve.streaming.ticker import HeadlineTicker

# Job name -> (job class, schema of its Parquet source or None for a text source, required side inputs).
STREAM_JOBS = {
    "ingest": (ArticleIngest, None, []),
    "term-statistics": (TermStatistics, schemas.ARTICLES, ["analyzer"]),
    "latest-articles": (
        LatestArticles,
        schemas.ARTICLE_CHANGES,
        ["redelivery_horizon"],
    ),
    "alerts": (QueryAlerts, schemas.ARTICLE_CHANGES, ["queries", "analyzer"]),
    "top-results": (
        TopResults,
        schemas.ARTICLE_CHANGES,
        ["queries", "analyzer", "statistics"],
    ),
    "ticker": (HeadlineTicker, schemas.ARTICLE_CHANGES, ["redelivery_horizon"]),
    "answers": (RequestAnswers, schemas.SEARCH_LOG, ["index", "redelivery_horizon"]),
    "demand": (TermDemand, schemas.SEARCH_LOG, ["analyzer", "redelivery_horizon"]),
    "sessions": (
        SearchSessions,
        schemas.SEARCH_LOG,
        ["analyzer", "redelivery_horizon"],
    ),
    "bursts": (DemandBursts, schemas.SEARCH_LOG, ["analyzer", "redelivery_horizon"]),
    "late-answers": (LateAnswers, schemas.SEARCH_LOG, ["index", "redelivery_horizon"]),
}


class MissingInputError(ValueError):
    """Raised when a job requires a side input whose path was not provided."""


@dataclass(frozen=True)
class SideInputs:
    """Lazily loaded side inputs for a job. If an index is given, its stop words take precedence."""

    spark: SparkSession
    stopwords: Location | None = None
    query_file: Location | None = None
    index_folder: Location | None = None
    redelivery_horizon: str | None = None
    change_landing: Location | None = None

    @property
    def changes(self) -> DataFrame:
        if self.change_landing is None:
            raise MissingInputError("this job needs a folder in which changes land")
        return read_parquet_stream(
            self.spark, self.change_landing, schemas.ARTICLE_CHANGES
        )

    @cached_property
    def index(self) -> StoredIndex:
        if self.index_folder is None:
            raise MissingInputError("this job needs a stored index")
        return StoredIndex(self.spark, self.index_folder)

    @cached_property
    def analyzer(self) -> Analyzer:
        return (
            self.index.analyzer
            if self.index_folder
            else read_analyzer(self.spark, self.stopwords)
        )

    @property
    def queries(self) -> DataFrame:
        if self.query_file is None:
            raise MissingInputError("this job needs a file of standing queries")
        return analyze_queries(
            read_query_lines(self.spark, self.query_file), self.analyzer
        )

    @property
    def statistics(self) -> DataFrame:
        return self.index.corpus().statistics


def run_stream_job(
    name: str,
    landing: Location,
    output: Location,
    inputs: SideInputs,
    interval: str | None = None,
) -> None:
    """Run a job on the files in ``landing`` until it has caught up, or indefinitely if given a trigger ``interval``."""
    spark, (job_class, schema, input_names) = inputs.spark, STREAM_JOBS[name]
    job = job_class(
        spark,
        output,
        **{input_name: getattr(inputs, input_name) for input_name in input_names},
    )
    feed = (
        read_parquet_stream(spark, landing, schema)
        if schema
        else read_text_stream(spark, landing)
    )
    if isinstance(job, LateAnswers):
        feed = InputStreams(feed, inputs.changes)
    if interval is None:
        job.catch_up(feed)
    else:
        job.keep_up(feed, interval)
