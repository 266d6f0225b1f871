"""Batch jobs over an archive. Jobs with an ``output`` write there (default: a scratch folder) and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from newsieve.jobs.article_files import shard_files, validate_files
from newsieve.jobs.index import StoredIndex, search_index
from newsieve.jobs.reprints import deduplicate_corpus
from newsieve.jobs.resumable import ResumableSearch
from newsieve.jobs.search import run_search
from newsieve.operators.blocks import build_posting_blocks
from newsieve.operators.corpus import Corpus
from newsieve.operators.profiles import OBSERVED, STANDARD, Profile
from newsieve.operators.reprints import detect_reprints
from newsieve.plans.setup import build_file_search
from newsieve.scale.joins import skew_aware_join_with_counts
from newsieve.scale.scratch import scratch_folder
from newsieve.scale.sizing import spread
from newsieve.sources.article_json import summarize_lines, parse_articles
from newsieve.sources.ranking_files import read_rankings, write_rankings
from newsieve.sources.tables import Archive, write_table


def search_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    profile: Profile = STANDARD,
) -> DataFrame:
    """Run the search end to end, from query lines and raw article lines to ranking files with ten results per query."""
    archive = Archive(spark, data_dir)
    return run_search(
        spark,
        archive.path("query_lines"),
        archive.path("article_lines"),
        output or scratch_folder(spark, "rankings"),
        stopwords=archive.path("stopwords"),
        profile=profile,
    )


def search_job_observed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the search end to end with the scoring of legacy ranking files: substring matches on titles only."""
    return search_job(spark, data_dir, output, OBSERVED)


def write_ranking_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search the parsed articles, write a ranking file per query and the completion marker, and read them back."""
    output = output or scratch_folder(spark, "rankings")
    search = build_file_search(Archive(spark, data_dir))
    write_rankings(search.queries, search.distinct_results(), output)
    return read_rankings(spark, output)


def resume_search_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate recovery: interrupt a search after half its queries, resume it, and report what each run committed."""
    archive = Archive(spark, data_dir)
    output = output or scratch_folder(spark, "resumable")
    job = ResumableSearch(
        archive.articles, archive.query_lines, archive.analyzer, output, groups=2
    )
    next(job.commits(), None)
    return job.run()


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw article lines, returning each line's status and, if accepted, a summary of the article."""
    return summarize_lines(
        parse_articles(spread(Archive(spark, data_dir).article_lines))
    )


def validate_article_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report malformed, incomplete or duplicate article lines before they affect a search."""
    lines_path = Archive(spark, data_dir).path("article_lines")
    return validate_files(
        spark, lines_path, output or scratch_folder(spark, "problems")
    )


def shard_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Distribute the article lines evenly across 24 shards and return each line's shard assignment."""
    lines_path = Archive(spark, data_dir).path("article_lines")
    shards = shard_files(spark, lines_path, output or scratch_folder(spark, "shards"))
    return shards.select("line_no", length("line").cast("long").alias("chars"), "shard")


def build_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a positional inverted index of the articles so that later searches can skip text analysis."""
    archive = Archive(spark, data_dir)
    index = StoredIndex.build(
        archive.articles, archive.analyzer, output or scratch_folder(spark, "index")
    )
    return index.corpus().postings


def search_stored_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an index, then run the query lines against the index alone, returning the top 100 hits per query."""
    archive = Archive(spark, data_dir)
    output = output or scratch_folder(spark, "index-search")
    StoredIndex.build(archive.articles, archive.analyzer, f"{output}/index")
    return search_index(
        spark, f"{output}/index", archive.path("query_lines"), f"{output}/results"
    )


def update_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an index keyed by article ``id``, apply the change feed, and return its postings with term totals."""
    archive = Archive(spark, data_dir)
    index = StoredIndex.build_updatable(
        archive.articles, archive.analyzer, output or scratch_folder(spark, "index")
    )
    index.apply_changes(archive.article_changes)
    postings = index.store.read("postings")
    postings_with_totals = skew_aware_join_with_counts(
        postings, index.store.read("terms"), "term", "documents", salt_by="id"
    )
    return postings_with_totals.select(
        "term", "id", "tf", "doc_length", "corpus_frequency"
    )


def posting_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all postings in blocks of 128 with each block's maximum score, the format that a search server loads."""
    archive = Archive(spark, data_dir)
    corpus = Corpus.of_articles(archive.articles, archive.analyzer, carry=())
    return write_table(
        build_posting_blocks(corpus), output or scratch_folder(spark, "posting-blocks")
    )


def collapse_reprints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate articles whose titles differ by less than 20%, keeping the first and mapping each reprint to it."""
    return deduplicate_corpus(
        Archive(spark, data_dir).articles, output or scratch_folder(spark, "reprints")
    )


def screen_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each article in the change feed to another archived one whose title differs by less than 20%, if any."""
    archive = Archive(spark, data_dir)
    reprint_matches = detect_reprints(archive.article_changes, archive.articles)
    return write_table(reprint_matches, output or scratch_folder(spark, "arrivals"))
