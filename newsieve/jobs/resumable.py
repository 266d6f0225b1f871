"""A checkpointed batch search that can be interrupted at any point and resumed without rerunning completed queries."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, bit_xor, col, lit, xxhash64

from newsieve.functions.articles import scored_text
from newsieve.functions.text import Analyzer
from newsieve.operators.queries import analyze_queries
from newsieve.operators.search import Search
from newsieve.scale.ordering import add_row_numbers
from newsieve.sources.files import Location
from newsieve.sources.ranking_files import mark_done
from newsieve.sources.store import Append, TableStore


@dataclass(frozen=True)
class ResumableSearch:
    """Splits the query lines into ``groups`` and commits each group's rankings to ``output`` atomically.

    Each run analyzes the corpus once, for the pending queries only. Every stored row records the ``attempt`` that
    produced it.
    """

    articles: DataFrame
    query_lines: DataFrame
    analyzer: Analyzer
    output: Location
    groups: int = 8

    def run(self) -> DataFrame:
        """Run the search to completion, write the completion marker and return all stored results."""
        for _ in self.commits():
            pass
        return TableStore(self.articles.sparkSession, self.output).read("results")

    def _fingerprints(self) -> dict[str, int | None]:
        """Fingerprint every input that affects the results. Hashes are content-based, so input paths may change."""

        def compute_checksum(df: DataFrame, *columns: Column | str) -> int | None:
            return df.agg(bit_xor(xxhash64(*columns))).first()[0]

        return {
            "groups": self.groups,
            "queries": compute_checksum(self.query_lines, "query_id", "query_text"),
            "articles": compute_checksum(
                self.articles, "doc_id", "id", "title", scored_text()
            ),
            "stop words": zlib.crc32(" ".join(self.analyzer.stopwords).encode()),
        }

    def commits(self) -> Iterator[int]:
        """Process the pending groups one at a time, yielding each group's number after it is committed."""
        spark = self.articles.sparkSession
        store = TableStore(spark, self.output)
        fingerprints = self._fingerprints()
        if changed := [
            name
            for name, stored in store.properties.get("task", fingerprints).items()
            if stored != fingerprints[name]
        ]:
            raise FileExistsError(
                f"{self.output} holds a search with other {' and '.join(changed)}"
            )
        attempt = store.properties.get("attempt", 0) + 1
        next_group = store.properties.get("finished", 0)
        if next_group < self.groups:
            store.commit({}, attempt=attempt, task=fingerprints)
            numbered = add_row_numbers(self.query_lines, [], [asc("query_id")], "place")
            grouped = numbered.withColumn("group", (col("place") - 1) % self.groups)
            queries = analyze_queries(
                grouped.filter(col("group") >= next_group), self.analyzer
            )
            search = Search.of_articles(self.articles, queries, self.analyzer)
            for group in range(next_group, self.groups):
                results = replace(
                    search, queries=queries.filter(col("group") == group)
                ).distinct_results()
                store.commit(
                    {"results": Append(results.withColumn("attempt", lit(attempt)))},
                    finished=group + 1,
                )
                yield group
        mark_done(spark, self.output)
