"""Term-level corpus reports: keywords, collocations and monthly trending terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    log2,
    substring_index,
    transform,
)

from newsieve.functions.arrays import term_counts
from newsieve.functions.text import Analyzer
from newsieve.functions.time import utc_month
from newsieve.functions.weighting import score_level
from newsieve.operators.corpus import Corpus, extract_scored_texts
from newsieve.operators.scoring import score_postings
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize

KEYWORDS_PER_ARTICLE = 5

# Epoch milliseconds from the start of year 1 to the end of year 9999, in UTC.
_VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def term_order(score_col: str = "score") -> list[Column]:
    """Return the sort order for terms: score descending (to nine decimal places), then term ascending."""
    return [score_level(score_col).desc(), col("term").asc()]


def keywords(corpus: Corpus, limit: int = KEYWORDS_PER_ARTICLE) -> DataFrame:
    """Return the terms with the highest DPH score in each document."""
    scored = score_postings(corpus).select("doc_id", "term", "score")
    return top_n_per_group(scored, ["doc_id"], term_order(), limit).select(
        "doc_id", "rank", "term", "score"
    )


def find_collocations(
    articles: DataFrame, analyzer: Analyzer, min_occurrences: int = 5
) -> DataFrame:
    """Return frequent bigrams in the scored texts, with their pointwise mutual information."""
    texts = materialize(
        extract_scored_texts(articles).select(analyzer.terms("text").alias("terms"))
    )
    frequencies = materialize(
        texts.select(explode("terms").alias("term")).groupBy("term").count()
    )

    bigrams = transform(
        "terms", lambda term, i: concat(term, lit(" "), get("terms", i + 1))
    )
    doc_bigram_counts = texts.select(
        inline(term_counts(array_compact(bigrams))).alias("pair", "times")
    )
    bigram_counts = doc_bigram_counts.groupBy("pair").agg(
        F.sum("times").alias("occurrences"), count("*").alias("documents")
    )
    pairs = bigram_counts.filter(col("occurrences") >= min_occurrences)
    for side, index in (("first", 1), ("second", -1)):
        pairs = pairs.withColumn(f"{side}_term", substring_index("pair", " ", index))
        pairs = skew_aware_join(
            pairs,
            frequencies.toDF(f"{side}_term", f"{side}_count"),
            f"{side}_term",
            salt_by="pair",
        )

    total_terms = frequencies.agg(F.sum("count").cast("double")).scalar()
    pmi = log2(
        col("occurrences")
        * total_terms
        / (col("first_count").cast("double") * col("second_count"))
    )
    return pairs.select(
        "first_term", "second_term", "occurrences", "documents", pmi.alias("pmi")
    )


def monthly_trending_terms(
    articles: DataFrame, analyzer: Analyzer, limit: int = 10
) -> DataFrame:
    """Return each month's top terms whose document frequency exceeds that expected from the whole corpus."""
    date = col("published_date")
    texts = extract_scored_texts(
        articles.filter(date.between(*_VALID_EPOCH_MS_RANGE)).withColumn(
            "month", utc_month(date)
        ),
        "month",
    )
    doc_terms = materialize(
        texts.select("month", array_distinct(analyzer.terms("text")).alias("terms"))
    )
    exploded_terms = doc_terms.select("month", explode("terms").alias("term"))
    monthly_counts = materialize(
        exploded_terms.groupBy("month", "term").agg(count("*").alias("documents"))
    )
    term_totals = monthly_counts.groupBy("term").agg(
        F.sum("documents").alias("term_documents")
    )
    # Safe to broadcast: at most one row per month for 9,999 years.
    month_totals = broadcast(
        doc_terms.groupBy("month").agg(count("*").alias("month_documents"))
    )

    documents = col("documents")
    corpus_documents = doc_terms.agg(count("*")).scalar()
    # Cast to decimal because the product of two document counts can overflow 64 bits.
    observed = documents.cast("decimal(19)") * corpus_documents
    expected = col("month_documents").cast("decimal(19)") * col("term_documents")
    trending = (
        monthly_counts.filter(documents >= 2)
        .join(term_totals, "term")
        .join(month_totals, "month")
        .filter(observed > expected)
    )
    score = documents * log2(observed.cast("double") / expected.cast("double"))
    ranked = top_n_per_group(
        trending.withColumn("score", score), ["month"], term_order(), limit
    )
    return ranked.select("month", "rank", "term", "documents", "score")
