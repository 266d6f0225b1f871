"""Text analysis outputs for the corpus: content blocks, preprocessed texts, vocabulary and document lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    size,
    transform,
    try_divide,
    when,
)

from newsieve.functions.articles import (
    PARAGRAPH,
    SCORED_PARAGRAPHS,
    paragraphs,
    scored_text,
    full_text,
)
from newsieve.functions.text import Analyzer, split_words, tokens
from newsieve.operators.corpus import (
    corpus_totals,
    count_terms,
    explode_postings,
    extract_scored_texts,
    term_totals,
)
from newsieve.operators.profiles import (
    OBSERVED,
    STANDARD,
    count_title_terms,
    observed_totals,
)
from newsieve.operators.queries import collect_terms_if_small, count_query_term_uses
from newsieve.operators.substrings import substring_postings
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import spread


def extract_text_blocks(articles: DataFrame) -> DataFrame:
    """Return one row per block with non-null content, including its block number and paragraph number.

    Paragraphs and other blocks are numbered within each row and then exploded together, which avoids a shuffle.
    """

    def is_paragraph(block: Column) -> Column:
        return block["subtype"].eqNullSafe(PARAGRAPH)

    fields = articles.select(
        "doc_id", "contents.type", "contents.subtype", "contents.content"
    )
    numbered = transform(
        arrays_zip("type", "subtype", "content"),
        lambda block, i: block.withField("no", i + 1),
    )
    non_null = fields.select(
        "doc_id",
        F.filter(numbered, lambda block: block["content"].isNotNull()).alias("blocks"),
    )
    split_blocks = non_null.select(
        "doc_id",
        F.filter("blocks", is_paragraph).alias("paragraphs"),
        F.filter("blocks", lambda block: ~is_paragraph(block)).alias("others"),
    )
    exploded = split_blocks.select(
        "doc_id", posexplode(concat("paragraphs", "others")).alias("at", "block")
    )
    is_paragraph_row = is_paragraph(col("block"))
    return exploded.select(
        "doc_id",
        col("block.no").alias("block_no"),
        "block.type",
        "block.subtype",
        "block.content",
        when(is_paragraph_row, col("at") + 1).alias("paragraph_no"),
        (is_paragraph_row & (col("at") < SCORED_PARAGRAPHS)).alias("scored"),
    )


def assemble_texts(articles: DataFrame) -> DataFrame:
    """Return each article's ``scored_text`` and the number of ``paragraphs`` it contains."""
    paragraph_count = size(paragraphs(SCORED_PARAGRAPHS))
    return articles.select(
        "doc_id",
        paragraph_count.alias("paragraphs"),
        scored_text().alias("scored_text"),
    )


def _analyze_texts(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Apply the analyzer to ``title`` and each ``content`` element, and add their total length as ``all_chars``."""
    blocks = transform(
        "content",
        lambda content: when(content.isNotNull(), analyzer.processed(content)),
    )
    processed = spread(texts).withColumns(
        {"title": analyzer.processed("title"), "content": blocks}
    )
    return processed.withColumn(
        "all_chars", octet_length(concat_ws("", "title", "content")).cast("long")
    )


def preprocess_articles(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Apply the analyzer to titles and block contents, and add ``total_chars``. Null blocks and contents stay null."""
    processed = _analyze_texts(
        articles.select("doc_id", "title", "contents.content"), analyzer
    )
    return processed.withColumnsRenamed(
        {"content": "contents", "all_chars": "total_chars"}
    )


def explode_tokens(articles: DataFrame) -> DataFrame:
    """Return one row per ``token`` occurrence in the titles and all blocks."""
    return spread(articles.select(full_text().alias("text"))).select(
        explode(tokens("text")).alias("token")
    )


def build_vocabulary(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each distinct token with its ``term`` (null if the analyzer drops it) and its ``occurrences``."""
    token_counts = (
        explode_tokens(articles).groupBy("token").agg(count("*").alias("occurrences"))
    )
    return token_counts.select(
        "token", analyzer.term(col("token")).alias("term"), "occurrences"
    )


def lengths(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute document lengths for both profiles: terms in the scored text, and characters after preprocessing."""
    processed = _analyze_texts(
        articles.select("doc_id", "title", "contents.subtype", "contents.content"),
        analyzer,
    )
    scored_terms = split_words(
        concat_ws("", "title", paragraphs(SCORED_PARAGRAPHS, "subtype", "content"))
    )
    return processed.withColumn("scored", scored_terms).select(
        "doc_id",
        size("scored").cast("long").alias("terms"),
        size(array_distinct("scored")).cast("long").alias("distinct_terms"),
        octet_length("title").cast("long").alias("title_chars"),
        "all_chars",
    )


def totals_by_profile(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the document count, total length and average length that each profile uses for scoring."""
    doc_lengths = materialize(
        lengths(articles, analyzer).select(
            col("terms").alias("doc_length"), "all_chars"
        )
    )
    avg_length = try_divide("total_length", "corpus_documents")
    standard = corpus_totals(doc_lengths).withColumns(
        {"average_length": avg_length, "profile": lit(STANDARD.name)}
    )
    totals = standard.unionByName(
        observed_totals(doc_lengths).withColumn("profile", lit(OBSERVED.name))
    )
    return totals.select(
        "profile",
        col("corpus_documents").alias("documents"),
        "total_length",
        "average_length",
    )


def find_title_matches(
    articles: DataFrame, terms: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Find substring matches in titles, with exact-match counts. ``terms`` must be materialized and distinct."""
    titles = count_title_terms(
        spread(articles.select("doc_id", "title")), analyzer
    ).drop("title")
    matches = substring_postings(explode_postings(materialize(titles)), terms)
    return matches.select(
        "term", "doc_id", col("tf").alias("substring_tf"), "exact_tf", "matched_terms"
    )


def query_term_totals(
    articles: DataFrame, queries: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return each query term's corpus frequency under both profiles, with zeros for terms that never occur."""
    term_uses = count_query_term_uses(queries)
    documents = materialize(
        count_terms(
            extract_scored_texts(articles), analyzer, collect_terms_if_small(queries)
        )
    )
    title_counts = (
        find_title_matches(articles, term_uses, analyzer)
        .groupBy("term")
        .agg(F.sum("substring_tf").alias("loose"))
    )
    term_stats = (
        term_uses.join(term_totals(explode_postings(documents)), "term", "left")
        .join(title_counts, "term", "left")
        .fillna(0)
    )
    observed_freq = col("loose") * col("query_uses")
    return term_stats.select(
        "term",
        "query_uses",
        "corpus_frequency",
        "documents",
        observed_freq.alias("observed_frequency"),
    )
