"""Scoring profiles. Both use DPH and the same ranking order and redundancy filter, but compute term and length
statistics differently.

``standard`` is the default. ``observed`` reproduces the scores found in legacy ranking files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, octet_length, struct

from newsieve.functions.arrays import term_counts
from newsieve.functions.articles import full_text
from newsieve.functions.text import Analyzer, split_words
from newsieve.functions.weighting import dph
from newsieve.operators.corpus import (
    Corpus,
    count_terms,
    explode_postings,
    extract_scored_texts,
    term_totals,
)
from newsieve.operators.queries import collect_terms_if_small, count_query_term_uses
from newsieve.operators.row_scoring import RowScorer
from newsieve.operators.substrings import substring_counts, substring_postings
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import spread


class Profile(Protocol):
    """Defines how scoring statistics are computed. The per-article step is separate so it can run during the file scan."""

    name: str

    def measure(
        self, articles: DataFrame, queries: DataFrame, analyzer: Analyzer, *carry: str
    ) -> DataFrame:
        """Return one row per article with the ``carry`` columns and the text statistics needed for scoring."""

    def corpus(self, documents: DataFrame, queries: DataFrame) -> Corpus:
        """Build a corpus from the materialized output of :meth:`measure`."""

    def row_scorer(
        self, corpus: Corpus, queries: Mapping[int, Sequence[str]]
    ) -> RowScorer:
        """Build a join-free scorer from the output of :meth:`corpus`, for query sets small enough to collect."""

    def model(self) -> Column | None:
        """Return the term weighting expression, or None to use plain DPH."""


class StandardProfile:
    """Matches exact terms in the title and the first five paragraphs, measuring length in terms."""

    name = "standard"

    def measure(
        self, articles: DataFrame, queries: DataFrame, analyzer: Analyzer, *carry: str
    ) -> DataFrame:
        return count_terms(
            extract_scored_texts(articles, *carry),
            analyzer,
            collect_terms_if_small(queries),
        )

    def corpus(self, documents: DataFrame, queries: DataFrame) -> Corpus:
        return Corpus.of_documents(documents)

    def row_scorer(
        self, corpus: Corpus, queries: Mapping[int, Sequence[str]]
    ) -> RowScorer:
        return RowScorer.of(corpus.documents, queries)

    def model(self) -> None:
        return None


class ObservedProfile:
    """Matches substrings in the title only, measuring length in characters of processed text.

    Its statistics preserve quirks that legacy scores depend on. The average length covers full articles and is
    truncated to an integer, as is the ratio of documents to occurrences. The document count is doubled. A term's corpus
    frequency is multiplied by its number of occurrences in the query file, so one query can affect another's scores.
    """

    name = "observed"

    def measure(
        self, articles: DataFrame, queries: DataFrame, analyzer: Analyzer, *carry: str
    ) -> DataFrame:
        texts = spread(
            articles.select(
                *carry, col("title").alias("_title"), full_text().alias("_whole")
            )
        )
        with_counts = count_title_terms(
            texts, analyzer, "_title", collect_terms_if_small(queries)
        )
        all_chars = octet_length(analyzer.processed("_whole")).cast("long")
        return with_counts.select(
            *carry, "doc_length", "counts", all_chars.alias("all_chars")
        )

    def corpus(self, documents: DataFrame, queries: DataFrame) -> Corpus:
        term_uses = count_query_term_uses(queries)
        postings = explode_postings(documents)
        has_substring_counts = collect_terms_if_small(queries) is not None
        if not has_substring_counts:
            postings = materialize(
                substring_postings(postings, term_uses).drop(
                    "exact_tf", "matched_terms"
                )
            )
        corpus_stats = (
            observed_totals(documents)
            .select(struct("corpus_documents", "average_length"))
            .scalar()
        )
        frequency = col("corpus_frequency") * col("query_uses")
        totals = (
            term_totals(postings)
            .join(term_uses, "term")
            .withColumns({"corpus_frequency": frequency, "_whole": corpus_stats})
        )
        statistics = totals.select("term", "corpus_frequency", "documents", "_whole.*")
        return Corpus(documents, postings, statistics)

    def row_scorer(
        self, corpus: Corpus, queries: Mapping[int, Sequence[str]]
    ) -> RowScorer:
        return RowScorer.with_statistics(
            corpus.documents, queries, corpus.statistics, whole_ratio=True
        )

    def model(self) -> Column:
        return dph(whole_ratio=True)


STANDARD = StandardProfile()
OBSERVED = ObservedProfile()
PROFILES: dict[str, Profile] = {
    profile.name: profile for profile in (STANDARD, OBSERVED)
}


def count_title_terms(
    articles: DataFrame,
    analyzer: Analyzer,
    title_col: str = "title",
    substrings: Sequence[str] | None = None,
) -> DataFrame:
    """Add the title's term ``counts`` and ``doc_length``, the total characters in its terms plus one per term.

    If ``substrings`` is given, ``counts`` instead holds the number of title terms that contain each substring.
    """
    words = col("_words")
    counts = (
        term_counts(split_words(words))
        if substrings is None
        else substring_counts(words, substrings)
    )
    derived_columns = {"doc_length": octet_length(words).cast("long"), "counts": counts}
    return (
        articles.withColumn("_words", analyzer.processed(title_col))
        .withColumns(derived_columns)
        .drop("_words")
    )


def observed_totals(documents: DataFrame) -> DataFrame:
    """Compute the observed profile's ``corpus_documents``, ``total_length`` and ``average_length`` from ``all_chars``."""
    return documents.agg(
        (2 * count("*")).alias("corpus_documents"),
        coalesce(F.sum("all_chars"), lit(0)).alias("total_length"),
        expr("sum(all_chars) div nullif(count(*), 0)")
        .cast("double")
        .alias("average_length"),
    )
