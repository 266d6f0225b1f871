"""Row-local scoring of a query file against each document.

For a small query set, the terms and their statistics are embedded in the query plan as a hash table literal. Each
document row then produces its own hits, including the title, so top-N pruning happens before any join or shuffle.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    crc32,
    flatten,
    from_json,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from newsieve.functions.arrays import sums_by_key
from newsieve.functions.reuse import built_once
from newsieve.functions.weighting import dph_from_fields
from newsieve.operators.corpus import WHOLE_CORPUS, term_and_corpus_totals
from newsieve.operators.queries import build_in_predicate

_SCORING_COLUMNS = ("doc_id", "doc_length", "counts")
_TERM_TABLE_SCHEMA = """array<array<struct<
    term: string, query_id: long, weight: double, corpus_frequency: long, corpus_documents: long, average_length: double
>>>"""


@built_once
def _score_row(whole_ratio: bool) -> Column:
    """The row's hits, from the hash table ``_terms``, and a score of 0 for the other queries that ``_filled`` lists."""

    def score_term(term_count: Column) -> Column:
        doc_fields = {"tf": term_count["tf"], "doc_length": col("doc_length")}
        bucket = get("_terms", (crc32(term_count["term"]) % size("_terms")).cast("int"))

        def score_match(query_term: Column) -> Column:
            score = dph_from_fields(
                lambda name: doc_fields.get(name, query_term[name]), whole_ratio
            )
            return struct(query_term["query_id"], query_term["weight"] * score)

        return transform(
            F.filter(
                bucket, lambda query_term: query_term["term"] == term_count["term"]
            ),
            score_match,
        )

    entries_type = "array<struct<key: long, value: double>>"
    padding = transform("_filled", lambda query_id: struct(query_id, lit(None))).cast(
        entries_type
    )
    return sums_by_key(
        concat(flatten(transform("counts", score_term)).cast(entries_type), padding)
    )


def _typed_literal(value: object, schema: str) -> Column:
    """Build a literal from JSON, since one string is far cheaper to send to the JVM than a literal per element."""
    return from_json(lit(json.dumps(value)), schema)


def _collect_weighted_terms(
    queries: Mapping[int, Sequence[str]], statistics: Mapping[str, dict]
) -> list[dict]:
    """Return one weighted entry per query and distinct term, skipping terms that are not in the corpus."""
    return [
        {
            **statistics[term],
            "term": term,
            "query_id": query_id,
            "weight": count / len(query_terms),
        }
        for query_id, query_terms in queries.items()
        for term, count in Counter(query_terms).items()
        if term in statistics
    ]


@dataclass(frozen=True)
class RowScorer:
    """Computes the same DPH hits as :class:`Scorer`, from ``documents`` with ``doc_length`` and ``counts`` columns."""

    documents: DataFrame
    query_ids: Sequence[int]
    terms: Sequence[dict]
    whole_ratio: bool = False

    @classmethod
    def of(
        cls, documents: DataFrame, queries: Mapping[int, Sequence[str]]
    ) -> RowScorer:
        """Build a scorer from a mapping of query ID to terms, collecting only the totals that those terms need."""
        term_filter = build_in_predicate(
            "term", {WHOLE_CORPUS}.union(*queries.values())
        )
        totals = {
            row.term: row
            for row in term_and_corpus_totals(documents).filter(term_filter).collect()
        }
        corpus_totals = totals.get(WHOLE_CORPUS)
        statistics = {
            term: {
                "corpus_frequency": row.corpus_frequency,
                "corpus_documents": corpus_totals.documents,
                "average_length": corpus_totals.corpus_frequency
                / corpus_totals.documents,
            }
            for term, row in totals.items()
        }
        return cls(
            documents.select(*_SCORING_COLUMNS),
            list(queries),
            _collect_weighted_terms(queries, statistics),
        )

    @classmethod
    def with_statistics(
        cls,
        documents: DataFrame,
        queries: Mapping[int, Sequence[str]],
        statistics: DataFrame,
        whole_ratio: bool,
    ) -> RowScorer:
        """Like :meth:`of`, for a corpus whose ``statistics`` are not simply the sums of its term counts."""
        query_stats = statistics.filter(
            build_in_predicate("term", set().union(*queries.values()))
        )
        stats_by_term = {
            row.term: row.asDict() for row in query_stats.drop("documents").collect()
        }
        return cls(
            documents.select(*_SCORING_COLUMNS),
            list(queries),
            _collect_weighted_terms(queries, stats_by_term),
            whole_ratio,
        )

    def covering(self, _queries: DataFrame) -> RowScorer:
        """Return this scorer unchanged: scoring every query in a file is cheaper than finding those still needed."""
        return self

    def only(self, queries: DataFrame) -> RowScorer:
        """Return a copy of this scorer restricted to the given queries."""
        query_ids = {row.query_id for row in queries.select("query_id").collect()}
        terms = [term for term in self.terms if term["query_id"] in query_ids]
        return replace(self, query_ids=sorted(query_ids), terms=terms)

    def hits(self, filled: Column | None = None) -> DataFrame:
        """One row per query and hit. Documents that are ``filled`` get a row with score 0 for all other queries too."""
        buckets = [[] for _ in range(len(self.terms) + 1)]
        for term in self.terms:
            buckets[zlib.crc32(term["term"].encode()) % len(buckets)].append(term)
        padding_ids = when(
            lit(False) if filled is None else filled,
            _typed_literal(self.query_ids, "array<long>"),
        )
        df = self.documents.withColumns(
            {
                "_terms": _typed_literal(buckets, _TERM_TABLE_SCHEMA),
                "_filled": padding_ids.otherwise(array()),
            }
        )
        hits = inline(_score_row(self.whole_ratio)).alias(
            "query_id", "matched_terms", "score"
        )
        return df.select(*self.documents.columns, hits).drop("doc_length", "counts")
