"""Corpus-level reports on article text, terms, document lengths, near-duplicates and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsieve.operators import (
    analysis,
    changes,
    links,
    refiles,
    similar_titles,
    sketches,
    term_reports,
)
from newsieve.operators.corpus import Corpus
from newsieve.operators.coverage import compute_coverage
from newsieve.operators.discovery import profile_json_fields
from newsieve.operators.titles import get_display_titles
from newsieve.scale.sizing import spread
from newsieve.sources.tables import Archive
from newsieve.sql import packaged_script, run_script


def content_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten article bodies into text blocks, flagging the first five paragraphs, which are used for scoring."""
    return analysis.extract_text_blocks(Archive(spark, data_dir).articles)


def scored_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text used to score each article: its title and first five paragraphs."""
    return analysis.assemble_texts(Archive(spark, data_dir).articles)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each corpus token with its count and normalized term, to check stop word removal and stemming."""
    archive = Archive(spark, data_dir)
    return analysis.build_vocabulary(archive.articles, archive.analyzer)


def analyze_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every title and text block to stemmed terms with stop words removed."""
    archive = Archive(spark, data_dir)
    return analysis.preprocess_articles(archive.articles, archive.analyzer)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's length under both scoring profiles."""
    archive = Archive(spark, data_dir)
    return analysis.lengths(archive.articles, archive.analyzer)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document count and average document length used by DPH, one row per scoring profile."""
    archive = Archive(spark, data_dir)
    return analysis.totals_by_profile(archive.articles, archive.analyzer)


def original_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's display title, taken from the first article with the same id."""
    return get_display_titles(Archive(spark, data_dir).articles)


def merge_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the corpus and return the current version of each article, one row per id."""
    archive = Archive(spark, data_dir)
    return changes.get_current_articles(archive.articles, archive.article_changes)


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's five highest-scoring terms as keywords."""
    archive = Archive(spark, data_dir)
    return term_reports.keywords(
        Corpus.of_articles(archive.articles, archive.analyzer, carry=())
    )


def term_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that occur at least five times, as candidates for phrase queries."""
    archive = Archive(spark, data_dir)
    return term_reports.find_collocations(archive.articles, archive.analyzer)


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten trending terms relative to the rest of the corpus."""
    archive = Archive(spark, data_dir)
    return term_reports.monthly_trending_terms(archive.articles, archive.analyzer)


def refiled_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs with near-duplicate titles filed by the same author within a day."""
    return refiles.find_refiled_pairs(Archive(spark, data_dir).articles)


def story_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all versions of each story by linking refiled pairs transitively, regardless of total title drift."""
    return refiles.find_refile_chains(Archive(spark, data_dir).articles)


def approx_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs across the corpus that a ranking would treat as redundant. Less similar pairs may be missed."""
    return similar_titles.similar_title_pairs(Archive(spark, data_dir).articles)


def link_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the article link graph as a query-independent ranking signal."""
    return links.page_rank(Archive(spark, data_dir).articles)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per source and for the whole corpus in one pass, for index sizing."""
    archive = Archive(spark, data_dir)
    return sketches.estimate_vocabulary_sizes(archive.articles, archive.analyzer)


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that make up at least 0.1% of the corpus; those not already dropped are stop word candidates."""
    archive = Archive(spark, data_dir)
    return sketches.find_frequent_tokens(archive.articles, archive.analyzer)


def corpus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total and unsearchable archive content by source, type and month, with all subtotals."""
    archive = Archive(spark, data_dir)
    return compute_coverage(archive.articles, archive.analyzer)


def discover_article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each JSON path in the raw article lines: its types, its counts and whether the loader keeps it."""
    return profile_json_fields(Archive(spark, data_dir).article_lines)


def sql_headline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each display title matches its article body, using a SQL script with the search functions."""
    archive = Archive(spark, data_dir)
    return run_script(
        spark,
        packaged_script("headline_audit"),
        archive.analyzer,
        articles=spread(archive.articles),
    )
