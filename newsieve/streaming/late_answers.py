"""Match low-hit search requests to articles that arrive later, using a stream-stream interval join.

Both sides are held in watermarked state, keyed by term and evicted once the slower stream's watermark passes them. To
keep the state small, requests with the same batch, hour and terms are grouped into one ``watch`` row, whose join key
(``anchor``) is their rarest term. An article is one narrow row per term, or, if the request log's watermark has already
passed it, one row per term that a watch is waiting on. Rows carry a small bit signature of their other terms as a
prefilter, and candidate matches are then verified exactly against the relay's staged batches.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    split,
    timestamp_micros,
    unix_micros,
    when,
)

from newsieve.functions.articles import scored_text
from newsieve.functions.marks import count_shared_bits, term_signature
from newsieve.functions.text import split_words
from newsieve.functions.time import utc_hour_start
from newsieve.jobs.index import StoredIndex
from newsieve.operators.changes import is_upsert
from newsieve.operators.query_log import keys_to_queries, find_low_hit_queries
from newsieve.operators.search import RESULTS_PER_QUERY
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize
from newsieve.sources.files import Location
from newsieve.sources.store import Append, Change, TableStore
from newsieve.streaming.job import SKIP_EMPTY_BATCHES_CONF, TableStreamJob
from newsieve.streaming.relay import DEFAULT_HORIZON, Relay, RelayedJob

# Sentinel watermark, in microseconds, for a stream that has not produced any rows yet.
_MIN_TIMESTAMP_MICROS = -(2**62)


class InputStreams(NamedTuple):
    """The request log and the change feed as streaming DataFrames."""

    requests: DataFrame
    changes: DataFrame


class _BatchTimestamps(NamedTuple):
    """Watermarks and arrival times for one micro-batch, in microseconds.

    ``asked`` and ``changed`` are the request and change watermarks after the batch; the ``*_before`` fields hold their
    values before it. ``first_request`` is the earliest request in the batch. ``last_request`` and ``last_change`` are
    the latest arrivals so far, and ``begun`` lists the streams that have produced rows.
    """

    asked: int
    changed: int
    asked_before: int
    changed_before: int
    first_request: int | None
    last_request: int | None
    last_change: int | None
    begun: list[str]


def _filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.filter(col("kind") == kind)


def _build_heartbeat_rows(
    spark: SparkSession, timestamps: _BatchTimestamps
) -> DataFrame:
    """Build a watch and an upsert that never match anything, each at its stream's latest arrival time.

    Spark loses these times when a job stops. Without heartbeats it would retain all state while either stream is idle.
    """
    latest = {"watch": timestamps.last_request, "upsert": timestamps.last_change}
    time_cols = (
        timestamp_micros(lit(micros).cast("long")).alias(kind)
        for kind, micros in latest.items()
    )
    heartbeats = (
        spark.range(1, numPartitions=1)
        .select(*time_cols)
        .unpivot([], list(latest), "kind", "arrived_at")
    )
    sentinel = concat(lit("#"), "kind")
    return heartbeats.filter(col("kind").isin(timestamps.begun)).withColumns(
        {"query_key": sentinel, "anchor": sentinel}
    )


def _upsert_join_terms() -> Column:
    """Return an upsert's join keys: the terms listed in ``anchor``, or all of its terms if ``anchor`` is null."""
    return split_words(coalesce("anchor", "query_key"))


def _join_time_bound(max_wait: timedelta) -> timedelta:
    """Pad ``max_wait`` by the hour of requests a watch covers, plus an hour for DST shifts in the session time zone."""
    return max_wait + timedelta(hours=2)


class _JoinInputRelay(Relay):
    """Stages the join input: each ``upsert`` with its terms, each pending ``request``, and a ``watch`` per request group.

    Two more row kinds carry state to the next batch. A ``verdict`` caches the index lookup for a query key that was
    requested more than once. A ``want`` records that watches on an anchor term are waiting for the upserts of a time
    period, whose index is stored in ``id``.
    """

    schema = "kind string, batch long, id long, arrived_at timestamp, query_key string, anchor string"

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        index: StoredIndex,
        min_hits: int,
        max_wait: timedelta,
        horizon: str,
    ):
        super().__init__(spark, folder)
        self.index = index
        self.enough = min_hits
        self.period = _join_time_bound(max_wait) // timedelta(microseconds=1)
        self.horizon = horizon

    def prepare(self, feed: InputStreams) -> DataFrame:
        def to_events(df: DataFrame, kind: str, id_col: str, text: Column) -> DataFrame:
            projected = df.select(
                lit(kind).alias("kind"),
                col(id_col).alias("id"),
                "arrived_at",
                text.alias("text"),
            )
            return projected.withWatermark("arrived_at", self.horizon)

        requests, changes = feed
        request_events = to_events(requests, "request", "request_id", col("query_text"))
        # Keep other changes as upserts without terms, so they advance the watermark but never match a request.
        change_events = to_events(
            changes, "upsert", "change_id", when(is_upsert(), scored_text())
        )
        events = request_events.union(change_events).withColumn(
            "terms", sort_array(self.index.analyzer.terms("text"))
        )
        terms = when(col("kind") == "upsert", array_distinct("terms")).otherwise(
            col("terms")
        )
        keyed = events.select(
            "kind", "id", "arrived_at", array_join(terms, " ").alias("query_key")
        )
        return keyed.dropDuplicates(["kind", "id", "arrived_at"])

    def digest(self, batch: DataFrame, batch_id: int) -> DataFrame:
        previous = self.digests(max(batch_id - 1, 0), batch_id - 1)
        with_terms = batch.filter(col("query_key") != "")
        requests = _filter_by_kind(with_terms, "request")
        anchors = self._verdicts(
            requests.groupBy("query_key").count(), _filter_by_kind(previous, "verdict")
        )
        pending = skew_aware_join(
            requests,
            anchors.select("query_key", "anchor").dropna(),
            "query_key",
            salt_by="id",
        )
        watches = pending.select(
            utc_hour_start("arrived_at").alias("arrived_at"), "query_key", "anchor"
        ).distinct()
        watches = materialize(watches)
        timestamps = self._times(batch, previous)
        watched_terms = self._wants(watches, _filter_by_kind(previous, "want"))
        parts = [
            self._filed(
                _filter_by_kind(with_terms, "upsert"), watched_terms, timestamps
            ),
            pending,
            watches.withColumn("kind", lit("watch")),
            watched_terms.filter(
                col("id") >= timestamps.changed // self.period
            ).withColumn("kind", lit("want")),
            anchors.filter("count > 1").withColumn("kind", lit("verdict")),
            _build_heartbeat_rows(batch.sparkSession, timestamps),
        ]
        if (
            timestamps.first_request is not None
            and timestamps.first_request < timestamps.asked_before
        ):
            parts.append(self._filed_in_full(timestamps.first_request, batch_id - 1))
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), parts
        )
        return combined.withColumn("batch", lit(batch_id))

    def _times(self, batch: DataFrame, previous: DataFrame) -> _BatchTimestamps:
        arrival = unix_micros("arrived_at")
        is_previous = col("batch").isNotNull()
        horizon = unix_micros(
            timestamp_micros(lit(0)) + lit(self.horizon).cast("interval")
        )
        is_request = col("kind").isin("request", "watch")
        is_change = col("kind") == "upsert"
        watermarks = (
            coalesce(
                F.max(when(condition, arrival - horizon)), lit(_MIN_TIMESTAMP_MICROS)
            )
            for condition in (
                is_request,
                is_change,
                is_request & is_previous,
                is_change & is_previous,
            )
        )
        latest = (
            F.max(when(condition, arrival)) for condition in (is_request, is_change)
        )
        started_streams = collect_set(
            when(is_request, "watch").when(is_change, "upsert")
        )
        events = batch.unionByName(previous, allowMissingColumns=True)
        return _BatchTimestamps(
            *events.agg(
                *watermarks,
                F.min(when(is_request & ~is_previous, arrival)),
                *latest,
                started_streams,
            ).first()
        )

    def _period_number(self) -> Column:
        arrival = unix_micros("arrived_at")
        return call_function(
            "div", arrival - pmod(arrival, lit(self.period)), lit(self.period)
        )

    def _wants(self, watches: DataFrame, previous: DataFrame) -> DataFrame:
        """Materialize the watched ``(anchor, id)`` pairs. Each watch covers its own period and the next."""
        periods = explode(array(self._period_number(), self._period_number() + 1))
        return materialize(
            previous.select("anchor", "id")
            .union(watches.select("anchor", periods))
            .distinct()
        )

    def _filed(
        self, upserts: DataFrame, watched_terms: DataFrame, timestamps: _BatchTimestamps
    ) -> DataFrame:
        """Set ``anchor`` to an upsert's watched terms if all relevant ``want`` rows have arrived and none has expired."""
        can_prune = unix_micros("arrived_at").between(
            timestamps.changed_before, timestamps.asked - 1
        )
        terms = upserts.filter(can_prune).withColumn("period", self._period_number())
        terms = terms.select(
            "id", "period", explode(split("query_key", " ")).alias("term")
        )
        matched = skew_aware_join(
            terms,
            watched_terms.toDF("term", "period"),
            ["term", "period"],
            "left_semi",
            salt_by="id",
        )
        with_anchors = upserts.join(
            matched.groupBy("id").agg(collect_set("term").alias("anchor")), "id", "left"
        )
        return with_anchors.withColumn(
            "anchor", when(can_prune, concat_ws(" ", "anchor"))
        )

    def _filed_in_full(self, since_micros: int, last_batch_id: int) -> DataFrame:
        """Backfill the pruned join terms of earlier upserts, for a request that arrived behind the watermark."""
        upserts = _filter_by_kind(self.digests(0, last_batch_id), "upsert").filter(
            unix_micros("arrived_at") >= since_micros
        )
        pruned_terms = array_except(
            split("query_key", " "), flatten(collect_list(_upsert_join_terms()))
        )
        backfill = upserts.groupBy("kind", "id", "arrived_at", "query_key").agg(
            concat_ws(" ", pruned_terms).alias("anchor")
        )
        return backfill.filter(col("anchor") != "")

    def _verdicts(self, keys: DataFrame, cached: DataFrame) -> DataFrame:
        """Materialize each query key with its ``anchor`` term, which is null if the index already has enough hits."""
        queries = keys_to_queries(
            keys.join(cached.select("query_key", "anchor", "kind"), "query_key", "left")
        )
        uncached = queries.filter(col("kind").isNull())
        low_hit = find_low_hit_queries(
            uncached, self.index.scorer(uncached), self.enough
        )
        anchor = coalesce("anchor", "rarest_term").alias("anchor")
        return materialize(
            queries.join(low_hit, "query_id", "left").select(
                "query_key", anchor, "count"
            )
        )


class _RequestUpsertJoinJob(TableStreamJob):
    settings = SKIP_EMPTY_BATCHES_CONF

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        relay: _JoinInputRelay,
        max_wait: timedelta,
    ):
        super().__init__(spark, folder)
        self.intake = relay
        self.wait = max_wait

    def prepare(self, feed: DataFrame) -> DataFrame:
        terms = split("query_key", " ")
        horizon = self.intake.horizon
        watches = _filter_by_kind(feed, "watch").withWatermark(
            "arrived_at", f"{horizon} 1 hour"
        )
        watches = watches.select(
            "batch",
            "arrived_at",
            "query_key",
            "anchor",
            *term_signature(terms, "asked"),
        )
        upserts = _filter_by_kind(feed, "upsert").withWatermark("arrived_at", horizon)
        upserts = upserts.select(
            "batch",
            "arrived_at",
            "id",
            _upsert_join_terms().alias("filed"),
            *term_signature(terms, "held"),
        )
        upserts = (
            upserts.withColumn("term", explode("filed")).drop("filed").alias("upsert")
        )
        start = col("watch.arrived_at")
        end = col("watch.arrived_at") + lit(_join_time_bound(self.wait))
        join_conditions = [
            col("anchor") == col("term"),
            col("upsert.arrived_at").between(start, end),
            count_shared_bits("asked", "held") == count_shared_bits("asked", "asked"),
        ]
        return (
            watches.alias("watch")
            .join(upserts, join_conditions)
            .selectExpr(
                "watch.batch",
                "unix_micros(watch.arrived_at) AS hour",
                "query_key",
                "id",
                "upsert.batch AS upsert_batch",
            )
        )

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        bound_exprs = (
            agg_fn(col_name)
            for col_name in ("batch", "upsert_batch")
            for agg_fn in (F.min, F.max)
        )
        batch_bounds = batch.agg(*bound_exprs).fillna(0).first()
        upserts = _filter_by_kind(self.intake.digests(*batch_bounds[2:]), "upsert")
        upserts = upserts.selectExpr(
            "id",
            "batch AS upsert_batch",
            "arrived_at AS answered_at",
            "query_key AS held",
        )
        missing_terms = array_except(split("query_key", " "), split("held", " "))
        matches = skew_aware_join(
            batch, upserts, ["id", "upsert_batch"], salt_by="query_key"
        ).filter(size(missing_terms) == 0)
        matches = materialize(
            matches.select(
                "batch",
                "hour",
                "query_key",
                col("id").alias("change_id"),
                "answered_at",
            )
        )

        pending = _filter_by_kind(
            self.intake.digests(*batch_bounds[:2]), "request"
        ).withColumnRenamed("id", "request_id")
        pending = pending.withColumn("hour", unix_micros(utc_hour_start("arrived_at")))
        pairs = skew_aware_join(
            pending, matches, ["batch", "hour", "query_key"], salt_by="request_id"
        )
        delay = unix_micros("answered_at") - unix_micros("arrived_at")
        within_wait = pairs.filter(
            delay.between(0, self.wait // timedelta(microseconds=1))
        )
        return {
            "answers": Append(
                within_wait.select("request_id", "change_id", "answered_at")
            )
        }


class LateAnswers(RelayedJob):
    """Reads :class:`InputStreams` and appends each match of a pending request and an upsert to ``answers`` exactly once.

    A request with terms is pending if fewer than ``min_hits`` indexed documents contain all of them. A valid upsert
    matches if its scored text contains all of them and it arrives with the request or up to ``max_wait`` later. Either
    stream may run ahead of the other by any amount, but the job fails if one is out of order by more than the horizon.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        index: StoredIndex,
        min_hits: int = RESULTS_PER_QUERY,
        max_wait: timedelta = timedelta(hours=24),
        redelivery_horizon: str | None = None,
    ):
        relay = _JoinInputRelay(
            spark,
            f"{folder}/intake",
            index,
            min_hits,
            max_wait,
            redelivery_horizon or DEFAULT_HORIZON,
        )
        super().__init__(relay, _RequestUpsertJoinJob(spark, folder, relay, max_wait))

    def notices(self) -> DataFrame:
        """Return every low-hit request with its matching ``change_ids`` and the arrival time of the first match."""
        pending = _filter_by_kind(self.relay.digests(), "request").select(
            col("id").alias("request_id"), "query_key"
        )
        grouped = self.table("answers").groupBy("request_id")
        answers = grouped.agg(
            collect_list("change_id").alias("change_ids"),
            F.min("answered_at").alias("answered_at"),
        )
        change_ids = coalesce(sort_array("change_ids"), array())
        return pending.join(answers, "request_id", "left").withColumn(
            "change_ids", change_ids
        )
