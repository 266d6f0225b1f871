"""Run a table of queries against a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col

from newsieve.functions.distance import (
    REDUNDANCY_THRESHOLD_PCT,
    redundant,
    title_distance,
)
from newsieve.functions.text import Analyzer
from newsieve.operators.bounded_hits import BoundedHits
from newsieve.operators.corpus import Corpus
from newsieve.operators.full_order import AnyScorer, top_documents
from newsieve.operators.profiles import STANDARD, Profile
from newsieve.operators.queries import collect_queries_if_small, explode_query_terms
from newsieve.operators.redundancy import (
    WALK_KEY,
    RedundancyFilter,
    Stage,
    explode_kept_results,
    init_walks,
)
from newsieve.operators.row_scoring import RowScorer
from newsieve.operators.scoring import Scorer, hit_order
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import add_row_numbers
from newsieve.scale.scratch import run_concurrently, materialize
from newsieve.scale.sizing import looks_small

RESULTS_PER_QUERY = 10


def _union_walks(stages: list[Stage]) -> DataFrame:
    return reduce(DataFrame.unionByName, (stage.walks for stage in stages))


@dataclass(frozen=True)
class Search:
    """Ranks a corpus for a materialized query table. A score is the mean of ``model`` (DPH by default) over the
    query's terms.

    The corpus is analysed once and reused for every ranking from the same instance. ``profile`` is the profile that
    built the corpus, if any.
    """

    corpus: Corpus
    queries: DataFrame
    model: Column | None = None
    profile: Profile | None = None

    @classmethod
    def of_articles(
        cls,
        articles: DataFrame,
        queries: DataFrame,
        analyzer: Analyzer,
        profile: Profile = STANDARD,
        carry: Sequence[str] = ("id", "title"),
    ) -> Search:
        """Build a search, analysing only what the queries need. To show titles, ``carry`` ``id`` and ``title``."""
        documents = materialize(
            profile.measure(articles, queries, analyzer, "doc_id", *carry)
        )
        return cls.of_measured(documents, queries, profile)

    @classmethod
    def of_measured(
        cls, documents: DataFrame, queries: DataFrame, profile: Profile
    ) -> Search:
        """Build a search from the materialized output of ``profile.measure`` for the same queries."""
        return cls(
            profile.corpus(documents, queries), queries, profile.model(), profile
        )

    @cached_property
    def scorer(self) -> Scorer:
        return Scorer.of(self.corpus, explode_query_terms(self.queries), self.model)

    @cached_property
    def _quickest_scorer(self) -> AnyScorer:
        """The fastest scorer to use when only scores are needed, with no extra aggregates over the matches."""
        profile = self.profile or (STANDARD if self.corpus.row_wise else None)
        local_queries = (
            collect_queries_if_small(self.queries)
            if profile is not None and self.model is profile.model()
            else None
        )
        return (
            self.scorer
            if local_queries is None
            else profile.row_scorer(self.corpus, local_queries)
        )

    def ranked_hits(self) -> DataFrame:
        """Return all hits for every query, with ``matched_terms``, ``score`` and ``rank``."""
        hits = self._quickest_scorer.hits().select(
            "query_id", "doc_id", "matched_terms", "score"
        )
        return add_row_numbers(materialize(hits), ["query_id"], hit_order(), "rank")

    def top_documents(self, limit: int = RESULTS_PER_QUERY) -> DataFrame:
        """Return the top documents per query without deduplication, padded with non-matching documents at score 0."""
        return top_documents(
            self._quickest_scorer, self.queries, self.corpus.documents, limit
        )

    def distinct_results(
        self,
        limit: int = RESULTS_PER_QUERY,
        threshold_pct: int = REDUNDANCY_THRESHOLD_PCT,
    ) -> DataFrame:
        """Return the final results: the top documents per query, minus near-duplicates of a higher result's title.

        Queries with too few hits are padded with non-matching documents at score 0. The columns are ``query_id``,
        ``rank``, ``doc_id``, ``score`` and ``title``.
        """
        _, stages = self._walk_full_order(limit, threshold_pct)
        return explode_kept_results(_union_walks(stages)).drop("threshold_pct")

    def distinct_hits(
        self,
        limit: int = RESULTS_PER_QUERY,
        threshold_pct: int = REDUNDANCY_THRESHOLD_PCT,
    ) -> DataFrame:
        """Like :meth:`distinct_results`, but without padding.

        Plain DPH is pruned by score bounds, unless the corpus is small enough that scoring every hit is faster.
        """
        if (
            self.corpus.row_wise
            and self.model is None
            and not looks_small(self.corpus.documents)
        ):
            hits = BoundedHits.of(self.corpus, self.queries)
            completed_walks = RedundancyFilter(self.corpus.titles, limit).walk_bounded(
                hits, threshold_pct
            )
        else:
            redundancy_filter, scorer = self._filter(limit)
            completed_walks = redundancy_filter.walk(
                init_walks(self.queries, threshold_pct),
                scorer,
                lambda subset_scorer, _: subset_scorer.hits(),
            )
        return explode_kept_results(completed_walks).drop("threshold_pct")

    def dropped_results(
        self,
        limit: int = RESULTS_PER_QUERY,
        threshold_pct: int = REDUNDANCY_THRESHOLD_PCT,
    ) -> DataFrame:
        """Return the documents that :meth:`distinct_results` dropped, each with its unfiltered rank (``place``), the
        highest-ranked result that it duplicates, and the ``distance`` between their titles.
        """
        redundancy_filter, stages = self._walk_full_order(limit, threshold_pct)
        candidates = self.corpus.with_titles(redundancy_filter.trace(stages))
        joined = skew_aware_join(
            candidates, _union_walks(stages), WALK_KEY, salt_by="doc_id"
        )
        similar_results = F.filter(
            "kept", lambda entry: redundant(col("title"), entry["title"], threshold_pct)
        )
        dropped = joined.filter(
            ~array_contains("kept.doc_id", col("doc_id"))
        ).withColumn("by", similar_results[0])
        distance = title_distance(col("title"), col("by.title"))
        return dropped.select(
            "query_id",
            "doc_id",
            "place",
            col("by.doc_id").alias("kept_doc_id"),
            distance.alias("distance"),
        )

    def results_by_threshold(
        self, thresholds_pct: Sequence[int], limit: int = RESULTS_PER_QUERY
    ) -> DataFrame:
        """Compute :meth:`distinct_results` for several thresholds at once, with the unfiltered rank as ``place``."""
        redundancy_filter, stages = self._walk_full_order(limit, *thresholds_pct)
        results = explode_kept_results(_union_walks(stages)).join(
            redundancy_filter.trace(stages), [*WALK_KEY, "doc_id"]
        )
        return results.select("threshold_pct", "query_id", "rank", "doc_id", "place")

    def _filter(self, limit: int) -> tuple[RedundancyFilter, AnyScorer]:
        spark = self.queries.sparkSession
        titled_documents, scorer = run_concurrently(
            spark, lambda: self.corpus.titled, lambda: self._quickest_scorer
        )
        if isinstance(scorer, RowScorer):
            scorer = replace(scorer, documents=titled_documents)
        return RedundancyFilter(self.corpus.titles, limit), scorer

    def _walk_full_order(
        self, limit: int, *thresholds_pct: int
    ) -> tuple[RedundancyFilter, list[Stage]]:
        redundancy_filter, scorer = self._filter(limit)
        walks = init_walks(self.queries, *thresholds_pct)
        return redundancy_filter, redundancy_filter.walk_full_order(
            walks, scorer, self.corpus.documents
        )
