"""Score queries against a corpus by joining postings to query terms and summing per query and document."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from newsieve.functions.weighting import dph, score_level
from newsieve.operators.corpus import Corpus
from newsieve.scale.joins import skew_aware_join, salted_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import fits_broadcast, repartition_for_compute


def hit_order(score_col: str = "score", tie: str = "doc_id") -> list[Column]:
    """Return the sort order for hits: score descending (to nine decimal places), then the ``tie`` column descending."""
    return [score_level(score_col).desc(), col(tie).desc()]


@dataclass(frozen=True)
class Scorer:
    """Scores postings against weighted query terms, which are materialized with their corpus statistics.

    A document is a hit for a query if it contains at least one query term. Its score is the weighted sum of ``model``
    over the matching terms; missing terms contribute nothing.
    """

    postings: DataFrame
    terms: DataFrame
    model: Column
    scope: tuple[str, ...] = ()
    document: str = "doc_id"

    @classmethod
    def of(
        cls,
        corpus: Corpus,
        query_terms: DataFrame,
        model: Column | None = None,
        document: str = "doc_id",
    ) -> Scorer:
        """Build a scorer from ``query_terms``: ``(query_id, term, weight)`` rows derived from a materialized table."""
        if fits_broadcast(query_terms):
            terms = corpus.statistics.join(broadcast(query_terms), "term")
        else:
            terms = skew_aware_join(
                query_terms, materialize(corpus.statistics), "term", salt_by="query_id"
            )
        return cls(
            corpus.postings,
            materialize(terms),
            dph() if model is None else model,
            corpus.scope,
            document,
        )

    def only(self, queries: DataFrame) -> Scorer:
        """Return a copy of this scorer restricted to the ``query_id`` values in ``queries``."""
        return replace(
            self, terms=materialize(self.terms.join(queries, "query_id", "left_semi"))
        )

    def covering(self, queries: DataFrame) -> Scorer:
        """Return the cheapest scorer that covers at least the given queries."""
        return self.only(queries)

    def among(self, condition: Column) -> Scorer:
        """Return a copy of this scorer restricted to the documents that satisfy ``condition``."""
        return replace(self, postings=self.postings.filter(condition))

    def matches(self, by_document: bool = False) -> DataFrame:
        """Join postings to query terms, returning one row per query, term and document with both sides' columns.

        Queries share terms, so the join fans out. ``by_document`` repartitions the postings by document before the
        fan-out, so a later aggregation per query and document needs no additional shuffle.
        """
        join_keys = [*self.scope, "term"]
        if not fits_broadcast(self.terms):
            return salted_join(
                self.postings, self.terms, join_keys, "inner", salt_by=self.document
            )
        postings = self.postings
        if by_document:
            postings = repartition_for_compute(
                postings.join(broadcast(self.terms), join_keys, "left_semi"),
                self.document,
            )
        return postings.join(broadcast(self.terms), join_keys)

    def hits(
        self,
        carry: Sequence[str] = (),
        measures: Mapping[str, Column] | None = None,
        padding: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per query and hit, with ``matched_terms`` and ``score``.

        ``carry`` lists query or document columns to pass through, and ``measures`` adds aggregates over the matches.
        The (query, document) pairs in ``padding`` are always included, with a score of 0 if they are not hits.
        """
        term_scores = self.matches(by_document=padding is None).withColumn(
            "_share", col("weight") * self.model
        )
        if padding is not None:
            term_scores = term_scores.unionByName(padding, allowMissingColumns=True)
        return term_scores.groupBy(*self.scope, "query_id", self.document, *carry).agg(
            count("tf").cast("int").alias("matched_terms"),
            coalesce(F.sum("_share"), lit(0.0)).alias("score"),
            *(measure.alias(name) for name, measure in (measures or {}).items()),
        )

    def top_hits(
        self,
        limit: int,
        carry: Sequence[str] = (),
        measures: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the top ``limit`` hits per query, with their ``rank``."""
        return top_n_per_group(
            self.hits(carry, measures),
            [*self.scope, "query_id"],
            hit_order(tie=self.document),
            limit,
        )

    def top_hits_with_total(self, limit: int) -> DataFrame:
        """Like :meth:`top_hits`, adding each query's total hit count as ``total_hits``."""
        group_keys = [*self.scope, "query_id"]
        # Referencing the score here gives both sides of the join the same shuffle, so Spark reuses the exchange.
        totals = (
            self.hits()
            .groupBy(*group_keys)
            .agg(count_if(col("score") >= -math.inf).alias("total_hits"))
        )
        return self.top_hits(limit).join(totals, group_keys)


def score_postings(corpus: Corpus, terms: DataFrame | None = None) -> DataFrame:
    """Add a DPH ``score`` to the corpus postings, optionally filtered to the ``term`` values in ``terms``."""
    statistics = (
        corpus.statistics
        if terms is None
        else corpus.statistics.join(terms, "term", "left_semi")
    )
    return skew_aware_join(
        corpus.postings, materialize(statistics), "term", salt_by="doc_id"
    ).withColumn("score", dph())
