"""Streaming jobs over the request log: answering search requests and aggregating demand per term."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from newsieve.functions.arrays import collect_in_order
from newsieve.functions.text import Analyzer
from newsieve.functions.time import MICROS_PER_HOUR, utc_hour_start
from newsieve.jobs.index import StoredIndex
from newsieve.operators.query_log import keys_to_queries, query_key
from newsieve.operators.search import RESULTS_PER_QUERY
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize
from newsieve.schemas import SEARCH_LOG
from newsieve.sources.files import Location
from newsieve.sources.store import Append, Change, Replace, TableStore, Upsert
from newsieve.streaming.feeds import deduplicate_stream
from newsieve.streaming.job import TableStreamJob


class RequestAnswers(TableStreamJob):
    """Appends each request's hit count and top documents from a static index to ``answers``.

    Requests with the same terms have the same results, so each set of terms is scored at most once per batch. The
    ``cache`` table keeps only the results requested more than once in the latest batch, so its size stays bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        index: StoredIndex,
        limit: int = RESULTS_PER_QUERY,
        redelivery_horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self.index = index
        self.limit = limit
        self.redelivery_horizon = redelivery_horizon

    def prepare(self, feed: DataFrame) -> DataFrame:
        requests = deduplicate_stream(feed, "request_id", self.redelivery_horizon)
        return requests.select(
            "request_id", query_key(self.index.analyzer).alias("query_key")
        )

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        key_counts = materialize(
            batch.filter(col("query_key") != "").groupBy("query_key").count()
        )
        keys = key_counts.select("query_key")
        repeated_keys = key_counts.filter("count > 1")
        scored = self._answer(
            keys_to_queries(
                keys.join(store.read_like("cache", keys), "query_key", "left_anti")
            )
        )
        results = materialize(
            scored.unionByName(
                store.read_like("cache", scored).join(keys, "query_key", "left_semi")
            )
        )
        joined = skew_aware_join(
            batch, results, "query_key", "left", salt_by="request_id"
        ).fillna(0, "hits")
        doc_ids = coalesce(
            "doc_ids", array().cast(scored.schema["doc_ids"].dataType)
        ).alias("doc_ids")
        answers = joined.select("request_id", "hits", doc_ids, "best_score")
        return {
            "cache": Replace(results.join(repeated_keys, "query_key", "left_semi")),
            "answers": Append(answers),
        }

    def _answer(self, queries: DataFrame) -> DataFrame:
        top_hits = self.index.scorer(queries).top_hits_with_total(self.limit)
        answers = top_hits.groupBy("query_id", col("total_hits").alias("hits")).agg(
            collect_in_order("rank", self.index.key).alias("doc_ids"),
            min_by("score", "rank").alias("best_score"),
        )
        return answers.join(queries, "query_id").select(
            "query_key", "hits", "doc_ids", "best_score"
        )


def _is_on_time() -> Column:
    delay = unix_micros("arrived_at") - unix_micros("requested_at")
    return coalesce(F.abs(delay) <= MICROS_PER_HOUR, lit(False))


class TermDemand(TableStreamJob):
    """Maintains the request count and exact distinct user count per hour and term in ``demand``.

    Requests whose event time is null or more than an hour from their arrival time are routed to a side output
    instead; see :meth:`set_aside`.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        analyzer: Analyzer,
        redelivery_horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self.analyzer = analyzer
        self.redelivery_horizon = redelivery_horizon

    def prepare(self, feed: DataFrame) -> DataFrame:
        terms = feed.filter(_is_on_time()).select(
            utc_hour_start("requested_at").alias("hour_start"),
            explode(self.analyzer.terms("query_text")).alias("term"),
            "request_id",
            "user_id",
        )
        # Streaming does not support distinct counts, so unpivot request and user IDs into rows and deduplicate them.
        unpivoted = terms.unpivot(
            ["hour_start", "term"], ["request_id", "user_id"], "role", "party"
        ).dropna()
        if self.redelivery_horizon:
            # On-time requests are at most two hours out of order, and truncating to the hour adds at most one more.
            unpivoted = unpivoted.withWatermark(
                "hour_start", f"{self.redelivery_horizon} 4 hours"
            )
        deduplicated = unpivoted.dropDuplicates()
        is_user = col("role") == "user_id"
        return deduplicated.groupBy("hour_start", "term").agg(
            count_if(~is_user).alias("requests"), count_if(is_user).alias("users")
        )

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        return {"demand": Upsert(batch, batch.select("hour_start", "term"))}

    def start(self, feed: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        rejected = deduplicate_stream(
            feed.filter(~_is_on_time()), "request_id", self.redelivery_horizon
        )
        writer = rejected.writeStream.trigger(**trigger)
        side_query = writer.start(
            f"{self.folder}/set_aside",
            "parquet",
            checkpointLocation=f"{self.folder}/_side_progress",
        )
        return [side_query, *super().start(feed, **trigger)]

    def set_aside(self) -> DataFrame:
        """Read the deduplicated requests that were excluded from the counts."""
        return self.spark.read.schema(SEARCH_LOG).parquet(f"{self.folder}/set_aside")
