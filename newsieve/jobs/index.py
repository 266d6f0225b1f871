"""A persistent inverted index, searchable without the source articles and updated incrementally from a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col

from newsieve.functions.text import Analyzer
from newsieve.operators.baselines import RANKING_DEPTH
from newsieve.operators.boolean import BooleanQueries
from newsieve.operators.changes import (
    extract_change_texts,
    is_upsert,
    filter_newer_changes,
    build_base_snapshot,
    get_latest_changes,
)
from newsieve.operators.corpus import (
    Corpus,
    corpus_totals,
    count_terms_with_positions,
    explode_postings,
    extract_scored_texts,
    term_statistics,
    term_totals,
)
from newsieve.operators.queries import (
    analyze_queries,
    build_in_predicate,
    collect_terms_if_small,
    explode_query_terms,
)
from newsieve.operators.scoring import Scorer
from newsieve.operators.search import RESULTS_PER_QUERY
from newsieve.operators.titles import get_display_titles
from newsieve.scale.joins import join_large_table, split_by_key_bitmap
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import fits_broadcast, spread
from newsieve.sources.files import Location
from newsieve.sources.lines import read_query_lines
from newsieve.sources.store import Replace, TableStore, Upsert
from newsieve.sources.tables import write_table


class IncompleteIndexError(RuntimeError):
    """Raised when a directory does not contain a fully built index."""


class FixedIndexError(RuntimeError):
    """Raised when applying changes to an index keyed by ``doc_id``, which the change feed does not contain."""


class UnorderedIndexError(RuntimeError):
    """Raised for a Boolean search on an index keyed by ``id``, which defines no sort order for unscored matches."""


def _analyze_with_titles(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Analyze texts, using each row's own title as its display title. IDs must be unique."""
    return materialize(
        count_terms_with_positions(texts, analyzer)
        .fillna("", "title")
        .withColumnRenamed("title", "shown_title")
    )


def _build_postings(analyzed: DataFrame, key: str) -> DataFrame:
    return explode_postings(analyzed).select(
        "term", key, "tf", "positions", "doc_length"
    )


def _build_updatable_documents(analyzed: DataFrame) -> DataFrame:
    """Build the documents table, including the term ``counts`` that updates need to decrement the totals."""
    return analyzed.select(
        "id",
        "doc_length",
        "shown_title",
        arrays_zip("counts.term", "counts.tf").alias("counts"),
    )


def _adjust_totals(totals: DataFrame, removed: DataFrame, *keys: str) -> DataFrame:
    """Sum ``totals`` and subtract ``removed``, grouped by ``keys``."""
    negated = removed.withColumns(
        {column: -col(column) for column in removed.columns if column not in keys}
    )
    sums = [
        F.sum(column).alias(column) for column in totals.columns if column not in keys
    ]
    return (
        totals.unionByName(negated, allowMissingColumns=True).groupBy(*keys).agg(*sums)
    )


def _build_term_upsert(
    stored_terms: DataFrame, added_postings: DataFrame, removed_postings: DataFrame
) -> Upsert:
    """Build an upsert for the terms whose totals changed. Terms left with no documents are deleted."""
    added, removed = (
        df.selectExpr("term", "tf AS corpus_frequency", "1L AS documents")
        for df in (added_postings, removed_postings)
    )
    old_totals = stored_terms.selectExpr(
        "*", "corpus_frequency AS old_frequency", "documents AS old_documents"
    )
    new_totals = _adjust_totals(
        old_totals.unionByName(added, allowMissingColumns=True), removed, "term"
    )
    changed_terms = materialize(
        new_totals.filter(
            "NOT (corpus_frequency <=> old_frequency AND documents <=> old_documents)"
        )
    )
    delete_keys = changed_terms.filter("old_documents IS NOT NULL").select("term")
    return Upsert(
        changed_terms.filter("documents > 0").select(stored_terms.columns), delete_keys
    )


class StoredIndex:
    """An inverted index stored as ``postings``, ``documents``, ``terms`` and ``totals`` tables, plus its stop words.

    The tables share one directory and are committed atomically; the commit marks the index as complete. Postings are
    range-partitioned and sorted by term and document, so a frequent term spans many files and a search reads only the
    row groups containing its terms.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.store = TableStore(spark, path)
        if "postings" not in self.store:
            raise IncompleteIndexError(f"{path} holds no complete index")
        self.key: str = self.store.properties["key"]
        self.analyzer = Analyzer(self.store.properties["stopwords"])

    @classmethod
    def build(
        cls, articles: DataFrame, analyzer: Analyzer, path: Location
    ) -> StoredIndex:
        """Index every article by ``doc_id``, overwriting any existing index at ``path``."""
        analyzed = materialize(
            count_terms_with_positions(
                extract_scored_texts(articles, "doc_id", "id", "title"), analyzer
            )
        )
        titles = get_display_titles(analyzed).select(
            "doc_id", col("title").alias("shown_title")
        )
        documents = analyzed.join(titles, "doc_id").select(
            "doc_id", "doc_length", "shown_title"
        )
        return cls._write(analyzed, documents, "doc_id", analyzer, path)

    @classmethod
    def build_updatable(
        cls, articles: DataFrame, analyzer: Analyzer, path: Location
    ) -> StoredIndex:
        """Index articles by ``id``, the change feed's key, keeping the first occurrence of each."""
        analyzed = _analyze_with_titles(
            build_base_snapshot(
                extract_scored_texts(articles, "doc_id", "id", "title")
            ),
            analyzer,
        )
        return cls._write(
            analyzed, _build_updatable_documents(analyzed), "id", analyzer, path
        )

    @classmethod
    def _write(
        cls,
        analyzed: DataFrame,
        documents: DataFrame,
        key: str,
        analyzer: Analyzer,
        path: Location,
    ) -> StoredIndex:
        postings = _build_postings(analyzed, key)
        tables = {
            "postings": postings.orderBy("term", key),
            "documents": documents,
            "terms": term_totals(postings),
            "totals": corpus_totals(analyzed),
        }
        store = TableStore(analyzed.sparkSession, path)
        table_changes = {name: Replace(df) for name, df in tables.items()}
        store.commit(
            table_changes, key=key, stopwords=analyzer.stopwords, updated=False
        )
        return cls(analyzed.sparkSession, path)

    def corpus(self, vocabulary: Sequence[str] | None = None) -> Corpus:
        """Load the indexed corpus. If ``vocabulary`` is given, the scans are filtered to those terms."""
        postings = self.store.read("postings")
        terms = self.store.read("terms")
        if vocabulary is not None:
            in_vocabulary = build_in_predicate("term", vocabulary)
            postings = postings.filter(in_vocabulary)
            terms = terms.filter(in_vocabulary)
        documents = self.store.read("documents").drop("counts")
        return Corpus(
            documents, postings, term_statistics(terms, self.store.read("totals"))
        )

    def scorer(self, queries: DataFrame) -> Scorer:
        """Create a DPH scorer for a materialized query table."""
        # For a small index, a full scan is faster than planning a long IN predicate.
        vocabulary = (
            None
            if fits_broadcast(self.store.read("postings"))
            else collect_terms_if_small(queries)
        )
        return Scorer.of(
            self.corpus(vocabulary), explode_query_terms(queries), document=self.key
        )

    def search(self, query_lines: DataFrame, limit: int = RANKING_DEPTH) -> DataFrame:
        """Return the top hits for each query line, with their titles and the query's ``total_hits``."""
        hits = self.scorer(
            analyze_queries(query_lines, self.analyzer)
        ).top_hits_with_total(limit)
        hits_with_titles = join_large_table(
            hits, self.store.read("documents"), self.key
        ).withColumnRenamed("shown_title", "title")
        return hits_with_titles.select(
            "query_id", "rank", self.key, "score", "title", "total_hits"
        )

    def search_boolean(
        self,
        expressions: DataFrame,
        rank_by: str | None = None,
        limit: int = RESULTS_PER_QUERY,
    ) -> DataFrame:
        """Evaluate each row's ``expression`` with :meth:`BooleanQueries.answer`, scanning the postings once."""
        if self.key != "doc_id":
            raise UnorderedIndexError(
                f"the index in {self.store.folder} was built as updatable"
            )
        queries = BooleanQueries.of(expressions, self.analyzer, rank_by)
        return queries.answer(
            self.corpus(collect_terms_if_small(queries.diagrams)), limit
        )

    def apply_changes(self, changes: DataFrame) -> None:
        """Apply a change feed to an updatable index, analyzing and writing only the articles that changed.

        The index tracks the latest applied change for each ID, so updates are idempotent and a feed can be applied in
        batches, in any order.
        """
        if self.key != "id":
            raise FixedIndexError(
                f"the index in {self.store.folder} was not built as updatable"
            )
        store = self.store
        has_prior_updates = self.store.properties["updated"]
        latest_changes = get_latest_changes(extract_change_texts(changes))
        new_changes = materialize(
            filter_newer_changes(latest_changes, store.read("applied"))
            if has_prior_updates
            else latest_changes
        )
        if new_changes.isEmpty():
            return

        changed_ids = new_changes.select("id")
        applied = new_changes.select("id", "changed_at", "change_id")
        analyzed = _analyze_with_titles(
            spread(new_changes.filter(is_upsert()).select("id", "title", "text")),
            self.analyzer,
        )
        postings = _build_postings(analyzed, "id")
        documents = store.read("documents")
        candidates, _ = split_by_key_bitmap(documents, changed_ids, ["id"])
        stale_docs = materialize(
            candidates.join(changed_ids, "id", "left_semi").drop("shown_title")
        )
        # Every later read has to check the delete keys, so exclude the IDs of newly inserted articles.
        delete_keys = stale_docs.select("id")
        totals = store.read("totals").unionByName(corpus_totals(analyzed))
        table_changes = {
            "postings": Upsert(
                postings.orderBy("term", "id"), delete_keys, order=("term", "id")
            ),
            "documents": Upsert(
                _build_updatable_documents(analyzed).select(documents.columns),
                delete_keys,
            ),
            "terms": _build_term_upsert(
                store.read("terms"), postings, self._postings_of(stale_docs)
            ),
            "totals": Replace(_adjust_totals(totals, corpus_totals(stale_docs))),
            "applied": (
                Upsert(applied, changed_ids) if has_prior_updates else Replace(applied)
            ),
        }
        store.commit(table_changes, updated=True)

    def _postings_of(self, documents: DataFrame) -> DataFrame:
        """Return the postings of the given stored documents, scanning the index if it has no ``counts`` column."""
        if "counts" in documents.columns:
            return explode_postings(documents)
        candidates, _ = split_by_key_bitmap(
            self.store.read("postings"), documents, ["id"]
        )
        return candidates.join(documents, "id", "left_semi")


def search_index(
    spark: SparkSession,
    index_path: Location,
    query_file: Location,
    output: Location,
    limit: int = RANKING_DEPTH,
) -> DataFrame:
    """Run a query file using only a fully built index, write the results as a table and return them."""
    return write_table(
        StoredIndex(spark, index_path).search(
            read_query_lines(spark, query_file), limit
        ),
        output,
    )


def search_index_boolean(
    spark: SparkSession,
    index_path: Location,
    query_file: Location,
    output: Location,
    limit: int = RESULTS_PER_QUERY,
) -> DataFrame:
    """Evaluate one Boolean expression per line and write a table with a row for each, even if it fails to parse."""
    expressions = read_query_lines(spark, query_file).withColumnRenamed(
        "query_text", "expression"
    )
    return write_table(
        StoredIndex(spark, index_path).search_boolean(expressions, limit=limit), output
    )
