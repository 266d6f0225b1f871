"""Shared helpers that load queries and build searches for the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from newsieve.operators.corpus import Corpus
from newsieve.operators.queries import analyze_queries
from newsieve.operators.search import Search
from newsieve.sources.tables import Archive


def load_file_queries(archive: Archive) -> DataFrame:
    """Analyze the archive's query lines into a materialized query table."""
    return analyze_queries(archive.query_lines, archive.analyzer)


def build_file_search(
    archive: Archive, carry: Sequence[str] = ("id", "title")
) -> Search:
    """Build a search for the query file, keeping only the query terms and ``carry`` columns from the articles."""
    return Search.of_articles(
        archive.articles, load_file_queries(archive), archive.analyzer, carry=carry
    )


def build_full_vocabulary_search(
    archive: Archive, carry: Sequence[str] = ("id", "title")
) -> Search:
    """Build a search like :func:`build_file_search` but keep all terms, for steps that need non-query terms."""
    return Search(
        Corpus.of_articles(archive.articles, archive.analyzer, carry=carry),
        load_file_queries(archive),
    )
