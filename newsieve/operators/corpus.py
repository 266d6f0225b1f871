"""The analysed corpus: the documents, postings and term statistics used by all scorers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from newsieve.functions.arrays import term_counts, term_positions
from newsieve.functions.articles import scored_text
from newsieve.functions.text import Analyzer, count_words, stems_among
from newsieve.operators.titles import get_display_titles
from newsieve.scale.joins import join_large_table, skew_aware_join
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import spread

WHOLE_CORPUS = ""


def count_terms(
    texts: DataFrame, analyzer: Analyzer, vocabulary: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``text`` with ``doc_length`` and ``counts``, an array of (term, tf). Supports streaming DataFrames.

    If ``vocabulary`` is given, only those terms are counted, but ``doc_length`` still covers the full text.
    """
    other_columns = [column for column in texts.columns if column != "text"]
    if vocabulary is None:
        analysed = texts.withColumn("_terms", analyzer.terms("text"))
        doc_length = size("_terms").cast("long")
    else:
        tokenized = texts.withColumn("_words", analyzer.kept_words("text"))
        doc_length = count_words("_words")
        analysed = tokenized.withColumn(
            "_terms", stems_among("_words", tuple(vocabulary))
        )
    return analysed.select(
        *other_columns,
        doc_length.alias("doc_length"),
        term_counts("_terms").alias("counts"),
    )


def count_terms_with_positions(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Count all terms as :func:`count_terms` does, also recording the ``positions`` of each term."""
    analysed = texts.withColumn("_terms", analyzer.terms("text")).drop("text")
    derived_columns = {
        "doc_length": size("_terms").cast("long"),
        "counts": term_positions("_terms"),
    }
    return analysed.withColumns(derived_columns).drop("_terms")


def extract_scored_texts(articles: DataFrame, *carry: str) -> DataFrame:
    """Select the ``carry`` columns and scored ``text`` of each article, partitioned for parallel text analysis."""
    return spread(articles.select(*carry, scored_text().alias("text")))


def explode_postings(documents: DataFrame) -> DataFrame:
    """Explode ``counts`` into one row per document and term, keeping the other document columns."""
    return documents.select("*", inline("counts")).drop("counts")


def term_totals(postings: DataFrame, *scope: str) -> DataFrame:
    """Compute the ``corpus_frequency`` and document frequency (``documents``) of each term."""
    return postings.groupBy(*scope, "term").agg(
        F.sum("tf").alias("corpus_frequency"), count("*").alias("documents")
    )


def corpus_totals(documents: DataFrame, *scope: str) -> DataFrame:
    """Compute the document count (``corpus_documents``) and ``total_length``, including documents with no terms."""
    total_length = coalesce(F.sum("doc_length"), lit(0))
    return documents.groupBy(*scope).agg(
        count("*").alias("corpus_documents"), total_length.alias("total_length")
    )


def term_and_corpus_totals(documents: DataFrame) -> DataFrame:
    """Compute term and corpus totals in one aggregation by summing lengths under the sentinel term ``WHOLE_CORPUS``."""
    length_entry = struct(
        lit(WHOLE_CORPUS).alias("term"), col("doc_length").alias("tf")
    )
    return term_totals(documents.select(inline(array_append("counts", length_entry))))


def term_statistics(terms: DataFrame, totals: DataFrame, *scope: str) -> DataFrame:
    """Add ``corpus_documents`` and ``average_length`` to every row of term totals."""
    average_length = try_divide("total_length", "corpus_documents").alias(
        "average_length"
    )
    if scope:
        return skew_aware_join(
            terms,
            materialize(totals.select(*scope, "corpus_documents", average_length)),
            scope,
            salt_by="term",
        )
    corpus_stats = totals.select(struct("corpus_documents", average_length)).scalar()
    return terms.withColumn("_whole", corpus_stats).select(*terms.columns, "_whole.*")


@dataclass(frozen=True)
class Corpus:
    """Documents with their postings and term statistics.

    ``scope`` lists the columns that group the documents into separate corpora, each with its own statistics.
    ``row_wise`` is true when the postings and statistics derive directly from the documents' ``counts`` column.
    """

    documents: DataFrame
    postings: DataFrame
    statistics: DataFrame
    scope: tuple[str, ...] = ()
    row_wise: bool = False

    @classmethod
    def of_documents(cls, documents: DataFrame, *scope: str) -> Corpus:
        """Build a corpus from the materialized output of :func:`count_terms`."""
        postings = explode_postings(documents)
        statistics = term_statistics(
            term_totals(postings, *scope), corpus_totals(documents, *scope), *scope
        )
        return cls(documents, postings, statistics, scope, row_wise=not scope)

    @classmethod
    def of_articles(
        cls,
        articles: DataFrame,
        analyzer: Analyzer,
        vocabulary: Sequence[str] | None = None,
        carry: Sequence[str] = ("id", "title"),
    ) -> Corpus:
        """Build a corpus by analysing each article's scored text in one pass, keeping the ``carry`` columns."""
        texts = extract_scored_texts(articles, "doc_id", *carry)
        corpus = cls.of_documents(materialize(count_terms(texts, analyzer, vocabulary)))
        return replace(corpus, statistics=materialize(corpus.statistics))

    @cached_property
    def titled(self) -> DataFrame:
        """The documents with their display ``title``."""
        if "shown_title" in self.documents.columns:
            return self.documents.withColumnRenamed("shown_title", "title")
        return get_display_titles(self.documents, "doc_length", "counts").drop(
            "first_doc_id", "copies"
        )

    @property
    def titles(self) -> DataFrame:
        return self.titled.select("doc_id", "title")

    def with_titles(self, df: DataFrame) -> DataFrame:
        """Join the display ``title`` to ``df`` on ``doc_id``."""
        return join_large_table(df, self.titles, "doc_id")

    def findable_where(self, condition: Column) -> Corpus:
        """Return a copy of the corpus with its postings filtered by ``condition`` and its statistics unchanged."""
        return replace(self, postings=self.postings.filter(condition), row_wise=False)
