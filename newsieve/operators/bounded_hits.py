"""Retrieve the exact top hits for large query batches without scanning the long posting lists they share.

Postings are bucketed into bands by DPH impact, and each term has a cumulative histogram (``ladder``) of the postings in
or above each band. The histograms give each query a score threshold (``floor``) that about ``depth`` hits should reach;
a poor estimate only returns fewer hits. However the threshold is split among the terms, a document that reaches it
must exceed the share of at least one term (Turtle and Flood's MaxScore, 1995). Shares are allocated to the most
frequent terms first, so only their top bands are joined. A posting that cannot reach the threshold alone is kept only
if its document's term signature indicates a second query term. The remaining candidates are scored exactly from their
document rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    exp,
    expm1,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    log1p,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from newsieve.functions.arrays import let
from newsieve.functions.marks import (
    signature_column_names,
    count_shared_bits,
    term_signature,
)
from newsieve.functions.reuse import built_once
from newsieve.functions.weighting import dph, dph_from_fields, score_level
from newsieve.operators.corpus import Corpus, explode_postings
from newsieve.operators.queries import explode_query_terms
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import run_concurrently, materialize
from newsieve.scale.sizing import fits_broadcast

# Bands are log-scaled with 16 per doubling, so a term has at most a few hundred.
_BANDS_PER_UNIT = 16 / math.log(2)
# Prevents rounding errors from pruning a document that scores exactly at the threshold.
_SCORE_EPSILON = 1e-6
_MAX_JOINT_TERMS = 4
_STATS_COLUMNS = ["documents", "corpus_frequency", "corpus_documents", "average_length"]


def _impact_band(impact: Column) -> Column:
    """Return the band index: 0 or higher for positive impacts, and -1 otherwise."""
    return ceil(log1p(greatest(impact, lit(0.0))) * _BANDS_PER_UNIT).cast("int") - 1


def _band_lower_bound(band: Column) -> Column:
    return expm1(band / _BANDS_PER_UNIT)


def _impact_cutoff(term: Column, histogram: Column, num_docs: Column) -> Column:
    """Return the highest score contribution a term guarantees for ``num_docs`` documents, clamped to at least 0."""
    cutoff_bucket = get(
        F.filter(histogram, lambda bucket: bucket["reach"] >= num_docs), 0
    )
    return term["weight"] * greatest(_band_lower_bound(cutoff_bucket["band"]), lit(0.0))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


@built_once
def _cuts() -> Column:
    return zip_with(
        "asked",
        "ladders",
        lambda term, histogram: _impact_cutoff(term, histogram, col("depth")),
    )


@built_once
def _score_threshold() -> Column:
    """Estimate the score threshold as the maximum of the per-term cutoffs and the joint cutoffs.

    A joint cutoff is the score at which the most frequent terms would share ``depth`` hits if they were independent.
    """

    def estimate_joint_cutoff(num_terms: Column) -> Column:
        terms = F.slice("asked", 1, num_terms)
        histograms = F.slice("ladders", 1, num_terms)
        idf_sum = _array_sum(
            transform(
                terms, lambda term: log(term["corpus_documents"] / term["documents"])
            )
        )
        top_fraction = exp(
            (log(col("depth") / terms[0]["corpus_documents"]) + idf_sum) / num_terms
        )

        def compute_cutoffs(fraction: Column) -> Column:
            return zip_with(
                terms,
                histograms,
                lambda term, histogram: _impact_cutoff(
                    term, histogram, fraction * term["documents"]
                ),
            )

        return _array_sum(let(top_fraction, compute_cutoffs))

    estimates = transform(
        sequence(lit(1), least(size("asked"), lit(_MAX_JOINT_TERMS))),
        estimate_joint_cutoff,
    )
    # Move the threshold off the band boundary, where the epsilon tolerance would include the entire band below.
    return let(
        array_max(concat(_cuts(), estimates)),
        lambda best: when(best > 0, best + 2 * _SCORE_EPSILON),
    )


@built_once
def _candidate_bands() -> Column:
    """Return the bands, with sizes, where a posting can exceed its term's share of ``floor``, or all if it is null."""

    def select_term_bands(cutoffs: Column, term: Column, index: Column) -> Column:
        allocated = _array_sum(F.slice(cutoffs, 1, index)) + _SCORE_EPSILON

        def can_exceed(band: Column, threshold: Column) -> Column:
            return col("floor").isNull() | (
                term["weight"] * _band_lower_bound(band + 1) > threshold
            )

        def to_band_struct(bucket: Column) -> Column:
            can_qualify_alone = can_exceed(
                bucket["band"], col("floor") - _SCORE_EPSILON
            ).alias("alone")
            return struct(
                term["term"].alias("term"),
                bucket["band"].alias("band"),
                bucket["count"].alias("count"),
                can_qualify_alone,
            )

        def select_bands_above(threshold: Column) -> Column:
            return transform(
                F.filter(
                    col("ladders")[index],
                    lambda bucket: can_exceed(bucket["band"], threshold),
                ),
                to_band_struct,
            )

        return let(
            least(cutoffs[index], greatest(col("floor") - allocated, lit(0.0))),
            select_bands_above,
        )

    return let(
        _cuts(),
        lambda cutoffs: flatten(
            transform("asked", lambda term, i: select_term_bands(cutoffs, term, i))
        ),
    )


@built_once
def _score() -> Column:
    """Sum the weighted DPH of the query terms (``asked``) for a document with terms ``held`` and counts ``tfs``."""

    def score_term(term: Column) -> Column:
        def weighted_dph(tf: Column) -> Column:
            doc_fields = {"tf": tf, "doc_length": col("doc_length")}
            return when(
                tf > 0,
                term["weight"]
                * dph_from_fields(lambda name: doc_fields.get(name, term[name])),
            ).otherwise(0.0)

        return let(
            get("tfs", (array_position("held", term["term"]) - 1).cast("int")),
            weighted_dph,
        )

    return _array_sum(transform("asked", score_term))


@dataclass(frozen=True)
class BoundedHits:
    """Holds ``documents`` with titles, their materialized ``banded`` postings, and materialized ``queries`` with hits.

    ``bands`` contains the posting ``count`` for each term and band.
    """

    documents: DataFrame
    banded: DataFrame
    bands: DataFrame
    queries: DataFrame

    @classmethod
    def of(cls, corpus: Corpus, queries: DataFrame) -> BoundedHits:
        """Build an instance for standard DPH. The corpus postings must match its documents' term counts."""

        def build_banded_postings() -> tuple[DataFrame, DataFrame]:
            statistics = materialize(corpus.statistics.join(terms, "term", "left_semi"))
            with_signatures = corpus.documents.select(
                "doc_id", "doc_length", "counts", *term_signature("counts.term", "held")
            )
            postings = skew_aware_join(
                explode_postings(with_signatures), statistics, "term", salt_by="doc_id"
            ).withColumn("band", _impact_band(dph()))
            return statistics, materialize(
                postings.select(
                    "term", "band", "doc_id", *signature_column_names("held")
                )
            )

        terms = explode_query_terms(queries)
        titled, (statistics, banded) = run_concurrently(
            queries.sparkSession, lambda: corpus.titled, build_banded_postings
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy("term").orderBy(desc("band"))
        )
        buckets_by_term = (
            banded.groupBy("term", "band")
            .count()
            .withColumn("reach", cumulative_count)
            .groupBy("term")
        )
        histograms = buckets_by_term.agg(
            sort_array(collect_list(struct("reach", "band", "count"))).alias("ladder")
        )
        histograms = materialize(histograms.join(statistics, "term"))
        matched_terms = skew_aware_join(terms, histograms, "term", salt_by="query_id")
        term_struct = struct(
            "documents",
            struct("term", "weight", *_STATS_COLUMNS).alias("asked"),
            "ladder",
        )
        terms_by_frequency = sort_array(collect_list(term_struct), asc=False)
        query_plans = matched_terms.groupBy("query_id").agg(
            terms_by_frequency["asked"].alias("asked"),
            terms_by_frequency["ladder"].alias("ladders"),
        )
        documents = titled.selectExpr(
            "doc_id", "title", "doc_length", "counts.term AS held", "counts.tf AS tfs"
        )
        return cls(
            documents,
            banded,
            histograms.select("term", inline("ladder")),
            materialize(query_plans),
        )

    @staticmethod
    def at_depth(queries: DataFrame, depth: float) -> DataFrame:
        """Add a score threshold (``floor``) to ``queries`` for about ``depth`` hits or more. Null selects all hits."""
        return queries.withColumn("depth", lit(depth)).withColumn(
            "floor", _score_threshold()
        )

    def candidates(self, thresholded_queries: DataFrame) -> DataFrame:
        """Materialize the ``(query_id, doc_id)`` pairs that could reach their query's score threshold."""
        with_signatures = thresholded_queries.select(
            "*", *term_signature("asked.term", "asked")
        )
        # If two query terms hash to the same signature bit, a single shared bit may represent both.
        has_collision = (count_shared_bits("asked", "asked") < size("asked")).alias(
            "blurred"
        )
        query_bands = with_signatures.select(
            "query_id",
            has_collision,
            *signature_column_names("asked"),
            inline_outer(_candidate_bands()),
        )
        query_bands = materialize(query_bands.drop("count"))
        postings = skew_aware_join(
            self.banded,
            query_bands,
            ["term", "band"],
            salt_by="doc_id",
            counts=self.bands,
        )
        candidate_postings = postings.filter(
            col("alone") | col("blurred") | (count_shared_bits("asked", "held") > 1)
        )
        return materialize(candidate_postings.select("query_id", "doc_id").distinct())

    def above_floor(self, thresholded_queries: DataFrame) -> DataFrame:
        """Return ``(query_id, doc_id, score, title)`` for exactly the hits at or above their query's threshold."""
        candidates = self.candidates(thresholded_queries)
        queries = thresholded_queries.select("query_id", "floor", "asked")
        # The number of postings in a query's candidate bands is an upper bound on its candidate count.
        query_counts = thresholded_queries.select(
            "query_id", inline_outer(_candidate_bands())
        )
        if fits_broadcast(candidates):
            joined = self.documents.join(broadcast(candidates), "doc_id")
            joined = skew_aware_join(
                joined, queries, "query_id", salt_by="doc_id", counts=query_counts
            )
        else:
            # Join the documents last so their terms are shuffled once instead of once per candidate.
            joined = skew_aware_join(
                candidates, queries, "query_id", salt_by="doc_id", counts=query_counts
            )
            doc_counts = candidates.withColumn("count", lit(1))
            joined = skew_aware_join(
                joined, self.documents, "doc_id", salt_by="query_id", counts=doc_counts
            )
        scored = joined.select(
            "query_id", "doc_id", "title", "floor", _score().alias("score")
        )
        return scored.filter(
            col("floor").isNull() | (score_level() >= score_level("floor"))
        ).drop("floor")
