"""Streaming jobs that keep the corpus and its statistics up to date."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from newsieve.functions.articles import scored_text
from newsieve.functions.text import Analyzer
from newsieve.operators.changes import DELETE, is_valid_change
from newsieve.operators.corpus import (
    WHOLE_CORPUS,
    count_terms,
    term_statistics,
    term_and_corpus_totals,
)
from newsieve.schemas import ARTICLE_COLUMNS, PARSED_LINES
from newsieve.sources.article_json import is_accepted, parse_articles
from newsieve.sources.files import Location
from newsieve.sources.store import Append, Change, TableStore, Upsert
from newsieve.streaming.feeds import deduplicate_stream
from newsieve.streaming.job import StreamJob, TableStreamJob


class ArticleIngest(StreamJob):
    """Parses incoming lines into an article table and quarantines rejected lines with their raw text.

    Each row keeps the ``line_no`` or ``file`` from the source stream. The two tables are partitions of one file
    sink, so each line is parsed once and both tables are updated in the same commit.
    """

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        destination = when(is_accepted(), "articles").otherwise("quarantine")
        parsed_df = parse_articles(stream_df).withColumns(
            {"line": when(~is_accepted(), col("line")), "table": destination}
        )
        writer = parsed_df.writeStream.partitionBy("table").trigger(**trigger)
        return [
            writer.start(
                f"{self.folder}/tables",
                "parquet",
                checkpointLocation=f"{self.folder}/_progress",
            )
        ]

    def _table(self, name: str) -> DataFrame:
        sink_df = self.spark.read.schema(
            f"{PARSED_LINES.toDDL()}, table string"
        ).parquet(f"{self.folder}/tables")
        return sink_df.filter(col("table") == name)

    def articles(self) -> DataFrame:
        return self._table("articles").select(
            "line_no", "file", "status", *ARTICLE_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        return self._table("quarantine").select("line_no", "file", "status", "line")


class TermStatistics(TableStreamJob):
    """Maintains the term statistics used for scoring as articles arrive. Each batch upserts only the affected terms."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: Location, analyzer: Analyzer):
        super().__init__(spark, folder)
        self.analyzer = analyzer

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return term_and_corpus_totals(
            count_terms(stream_df.select(scored_text().alias("text")), self.analyzer)
        )

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        return {"terms": Upsert(batch, batch.select("term"))}

    def statistics(self) -> DataFrame:
        """Return ``corpus_frequency`` and ``documents`` per term, with ``corpus_documents`` and ``average_length``."""
        terms_df = self.table("terms")
        is_corpus_total = col("term") == WHOLE_CORPUS
        totals_df = (
            terms_df.filter(is_corpus_total)
            .select("documents", "corpus_frequency")
            .toDF("corpus_documents", "total_length")
        )
        return term_statistics(terms_df.filter(~is_corpus_total), totals_df)


class LatestArticles(TableStreamJob):
    """Applies the change feed to the ``articles`` and ``quarantine`` tables.

    ``articles`` holds the latest change for each id, a ``deleted`` flag, and the id's count of valid ``changes``.
    Deletes are soft, so that a late-arriving older version cannot restore a deleted article. The latest changes
    are kept in operator state, so a batch reads no table and writes only the affected ids.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        redelivery_horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self.redelivery_horizon = redelivery_horizon

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changes_df = deduplicate_stream(stream_df, "change_id", self.redelivery_horizon)
        # Each invalid change forms its own group, so it is emitted exactly once.
        grouped = changes_df.groupBy("id", when(~is_valid_change(), col("change_id")))
        latest_change = max_by(
            struct(*stream_df.columns), struct("changed_at", "change_id")
        )
        return grouped.agg(
            latest_change.alias("winner"), count("*").alias("changes")
        ).select("winner.*", "changes")

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        is_deleted = col("op") == DELETE
        null_if_deleted = {
            column: when(~is_deleted, col(column))
            for column in ARTICLE_COLUMNS
            if column != "id"
        }
        latest_df = batch.filter(is_valid_change()).withColumns(
            {**null_if_deleted, "deleted": is_deleted}
        )
        invalid_df = batch.filter(~is_valid_change()).drop("changes")
        return {
            "articles": Upsert(latest_df, latest_df.select("id")),
            "quarantine": Append(invalid_df),
        }
