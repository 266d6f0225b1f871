"""Streaming jobs that match standing queries against the change feed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    current_timestamp,
    explode_outer,
    isnull,
    length,
    max_by,
    size,
    struct,
    transform,
    when,
)

from newsieve.functions.text import Analyzer
from newsieve.functions.weighting import dph
from newsieve.operators.changes import UPSERT, extract_change_texts, is_upsert
from newsieve.operators.corpus import count_terms, explode_postings
from newsieve.operators.queries import collect_terms_if_small, explode_query_terms
from newsieve.operators.scoring import Scorer, hit_order
from newsieve.operators.search import RESULTS_PER_QUERY
from newsieve.scale.joins import broadcast_if_small, skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize, materialize_counting
from newsieve.sources.files import Location
from newsieve.sources.store import Append, Change, Replace, TableStore, Upsert
from newsieve.streaming.job import TableStreamJob


class _StandingQueryJob(TableStreamJob):
    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        queries: DataFrame,
        analyzer: Analyzer,
    ):
        super().__init__(spark, folder)
        self.queries = queries
        self.analyzer = analyzer
        self._vocabulary = collect_terms_if_small(queries)

    def _counted(self, changes: DataFrame) -> DataFrame:
        return count_terms(
            extract_change_texts(changes), self.analyzer, self._vocabulary
        )


class QueryAlerts(_StandingQueryJob):
    """Appends one row per query and article to ``alerts``, for the first version to arrive with all the query's terms.

    Alerts are deduplicated in operator state, so batches do not need to read any table.
    """

    output_mode = "update"

    @cached_property
    def _by_term(self) -> DataFrame:
        """The queries keyed by their longest term, which is likely to be the most selective."""
        longest = array_max(
            transform("terms", lambda term: struct(length(term), term.alias("term")))
        )
        return materialize(
            self.queries.select("query_id", "terms", longest["term"].alias("term"))
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        versions = self._counted(feed.filter(is_upsert())).withColumn(
            "held", col("counts.term")
        )
        candidates = versions.withColumn("term", explode_outer("held")).join(
            broadcast_if_small(self._by_term), "term"
        )
        matches = candidates.filter(
            size(array_except("terms", "held")) == 0
        ).withColumn("batch", current_timestamp())
        return matches.groupBy("query_id", "id").agg(
            F.min(struct("arrived_at", "change_id", "title")).alias("first"),
            (F.min("batch") == F.max("batch")).alias("new"),
        )

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        alerts = batch.filter("new").select(
            "query_id", "id", "first.change_id", "first.arrived_at", "first.title"
        )
        return {"alerts": Append(alerts)}


def _rank_confirmed_hits(candidates: DataFrame, depth: int) -> DataFrame:
    """Return each query's top hits with their ``rank``, as far as the ranking is known to be complete.

    A row with a null ``id`` is a truncation marker. Hits ranked below it may be missing, so the list ends there.
    """
    ranked = top_n_per_group(
        candidates, ["query_id"], hit_order(tie="change_id"), depth + 1
    )
    marked = ranked.withColumn("id", when(col("rank") <= depth, col("id")))
    cutoff_rank = F.min(when(isnull("id"), col("rank"))).over(
        Window.partitionBy("query_id")
    )
    return (
        marked.withColumn("cut", cutoff_rank)
        .filter(isnull("cut") | (col("rank") <= col("cut")))
        .drop("cut")
    )


class TopResults(_StandingQueryJob):
    """Maintains the top-scoring live articles from the change feed for each query in ``rankings``.

    Scores use a snapshot of ``statistics`` taken with the first batch, and each article's latest version is kept in
    operator state. Each query buffers ``reserve`` extra hits, so the next best can be promoted when a result is deleted
    or updated. A query's stored hits are rescanned only when this buffer is exhausted.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        queries: DataFrame,
        analyzer: Analyzer,
        statistics: DataFrame,
        limit: int = RESULTS_PER_QUERY,
        reserve: int = 200,
    ):
        super().__init__(spark, folder, queries, analyzer)
        self.statistics = statistics
        self.limit = limit
        self.reserve = reserve

    def prepare(self, feed: DataFrame) -> DataFrame:
        latest = max_by(
            struct("change_id", "op", "doc_length", "counts"),
            struct("changed_at", "change_id"),
        )
        return (
            self._counted(feed)
            .groupBy("id")
            .agg(latest.alias("winner"))
            .select("id", "winner.*")
        )

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        if "terms" not in store:
            terms = skew_aware_join(
                explode_query_terms(self.queries),
                materialize(self.statistics),
                "term",
                "left",
                salt_by="query_id",
            )
            store.commit({"terms": Replace(terms)})
        changed_ids = batch.select("id")
        postings = explode_postings(batch.filter(col("op") == UPSERT))
        known_term_weight = when(col("corpus_frequency") > 0, dph())
        scorer = Scorer(
            postings, store.read("terms"), known_term_weight, document="change_id"
        )
        hits = materialize(
            scorer.hits(carry=["id"]).select("query_id", "id", "change_id", "score")
        )

        def merge_batch_hits(table: str) -> DataFrame:
            return hits.unionByName(
                store.read_like(table, hits).join(changed_ids, "id", "left_anti")
            )

        within_limit = col("rank") <= self.limit
        depth = self.limit + self.reserve
        is_exhausted = within_limit & isnull("id")
        top_hits, (exhausted_count,) = materialize_counting(
            _rank_confirmed_hits(merge_batch_hits("leaders"), depth), is_exhausted
        )
        if exhausted_count:
            refill_queries = top_hits.filter(is_exhausted).select("query_id")
            refill_hits = skew_aware_join(
                merge_batch_hits("hits"),
                refill_queries,
                "query_id",
                "left_semi",
                salt_by="id",
            )
            retained_hits = top_hits.join(refill_queries, "query_id", "left_anti")
            top_hits = materialize(
                retained_hits.unionByName(_rank_confirmed_hits(refill_hits, depth))
            )
        return {
            "hits": Upsert(hits, changed_ids),
            "leaders": Replace(top_hits.drop("rank")),
            "rankings": Replace(
                top_hits.filter(within_limit).select(
                    "query_id", "rank", "id", "change_id", "score"
                )
            ),
        }
