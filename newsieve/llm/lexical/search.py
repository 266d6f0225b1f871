"""Fixed-point BM25 search over a document-sharded inverted index.

Each shard is indexed in the task that reads its texts and stored as one row, so postings are never shuffled and common
terms or large groups of duplicates cause no skew. Only query term counts and each shard's top documents cross the
network. A few pilot shards are searched first, and their results set the score thresholds used to prune the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from newsieve.llm.columns import lower_ascii, share, sanitize_utf8
from newsieve.llm.lexical.intervals import LOCAL_ID_BITS, ImpactLists
from newsieve.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    batch_slices,
    split_words,
)
from newsieve.scale.joins import broadcast_if_small, skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import spread

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The same tokenization rule for UTF-8 bytes: lowercase ASCII letters and replace separators with spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SHARD_SCHEMA = (
    "shard int, documents long, total_length long, doc_ids array<long>, lengths array<long>, "
    "terms array<string>, sizes array<long>, places binary, tfs binary"
)
_HITS_SCHEMA = "query long, doc_id long, score long"
# Maximum size of one broadcast, either a vocabulary or a block of queries.
_BROADCAST_BYTES = 16 * 2**20
_TERM_OVERHEAD = 16
_SHARDS_PER_PILOT = 8


def terms(text: Column | str = "text") -> Column:
    """Tokenize into runs of lowercased ASCII letters, digits and non-ASCII characters. Null yields no terms."""
    return regexp_extract_all(lower_ascii(sanitize_utf8(text)), lit(_TERM_PATTERN), 0)


@dataclass(frozen=True)
class Bm25:
    """BM25 in fixed-point arithmetic, so scores and ties do not depend on summation order."""

    k1_tenths: int = 20
    b_percent: int = 50

    @staticmethod
    def weight(doc_freq: Column, num_docs: int) -> Column:
        """Return the inverse document frequency of a term, in thousandths."""
        return floor(1000 * log((2.0 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_norms(
        self, lengths: list[int], num_docs: int, total_length: int
    ) -> np.ndarray:
        relative_lengths = [
            self.b_percent * length * num_docs // total_length for length in lengths
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )

    @staticmethod
    def saturation(tfs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor applied to a term's weight, in millionths."""
        return 10**9 * tfs // (1000 * tfs + length_norms)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Group consecutive rows into shards of up to ``shard_bytes`` of text whose local ids fit in ``LOCAL_ID_BITS``."""
    min_row_bytes = -(-shard_bytes >> LOCAL_ID_BITS)
    buffered = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffered, batch])
        *full_slices, remainder = batch_slices(
            np.maximum(pc.binary_length(rows["text"]).to_numpy(), min_row_bytes),
            shard_bytes,
        )
        yield from (rows[shard_slice] for shard_slice in full_slices)
        buffered = rows[remainder].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_shard_index(
    docs: pa.Table, shard_id: int, vocabulary: pa.Array | None
) -> pa.RecordBatch:
    """Build a shard's inverted index as one row, with local ids in ``doc_id`` order and the longest lists first."""
    docs = docs.sort_by("doc_id")
    raw_bytes = RaggedArray.of_bytes(docs["text"].combine_chunks())
    normalized = RaggedArray(
        np.frombuffer(raw_bytes.values.tobytes().translate(_CASE_FOLD_TABLE), np.uint8),
        raw_bytes.offsets,
    )
    words, word_ids = split_words(normalized.to_binary().view(pa.large_string()))
    indexed = (
        word_ids
        if vocabulary is None
        else word_ids.keep(np.asarray(pc.is_in(words, vocabulary))[word_ids.values])
    )
    postings, tfs = np.unique(
        indexed.values.astype(np.int64) << LOCAL_ID_BITS | indexed.owners,
        return_counts=True,
    )
    doc_freqs = np.bincount(postings >> LOCAL_ID_BITS)
    term_order = np.argsort(-doc_freqs, kind="stable")[: np.count_nonzero(doc_freqs)]
    posting_order = (
        RaggedArray(np.arange(len(postings)), lengths_to_offsets(doc_freqs))
        .take(term_order)
        .values
    )

    def to_list_cell(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "documents": [np.count_nonzero(word_ids.lengths)],
            "total_length": [len(word_ids.values)],
            "doc_ids": to_list_cell(docs["doc_id"].combine_chunks()),
            "lengths": to_list_cell(word_ids.lengths),
            "terms": to_list_cell(words.take(term_order).cast(pa.string())),
            "sizes": to_list_cell(doc_freqs[term_order]),
            "places": [postings[posting_order].astype("<u2").tobytes()],
            "tfs": [tfs[posting_order].astype("<u4").tobytes()],
        }
    )


@dataclass(frozen=True)
class _ShardSearcher:
    """Broadcast state for running a block of ``(query, terms, weights, floor)`` rows against a task's shards."""

    queries: pa.Table
    k: int
    model: Bm25
    documents: int
    total_length: int

    def answers(self, shard: pa.StructScalar) -> Iterator[pa.RecordBatch]:
        query_weights = RaggedArray.of_lists(self.queries["weights"].combine_chunks())
        term_ids = (
            pc.index_in(pc.list_flatten(self.queries["terms"]), shard["terms"].values)
            .fill_null(-1)
            .to_numpy()
        )
        query_weights = query_weights.keep(term_ids >= 0)
        matched_terms, first_index, list_ids = np.unique(
            term_ids[term_ids >= 0], return_index=True, return_inverse=True
        )

        offsets = lengths_to_offsets(shard["sizes"].values.to_numpy())
        local_ids = RaggedArray(
            np.frombuffer(shard["places"].as_buffer(), "<u2"), offsets
        ).take(matched_terms)
        tfs = (
            RaggedArray(np.frombuffer(shard["tfs"].as_buffer(), "<u4"), offsets)
            .take(matched_terms)
            .values.astype(np.int64)
        )
        norms = self.model.length_norms(
            shard["lengths"].as_py(), self.documents, self.total_length
        )
        weights = np.repeat(query_weights.values[first_index], local_ids.lengths)
        impacts = ImpactLists(
            local_ids, weights * self.model.saturation(tfs, norms[local_ids.values])
        )

        matched_queries = np.flatnonzero(query_weights.lengths)
        thresholds = self.queries["floor"].to_numpy()
        query_lists = RaggedArray(list_ids, query_weights.offsets).take(matched_queries)
        if results := [
            impacts.best(np.sort(ids), self.k, threshold)
            for ids, threshold in zip(query_lists, thresholds[matched_queries])
        ]:
            top_ids, scores, _ = zip(*results)
            query_ids = np.repeat(
                self.queries["query"].to_numpy()[matched_queries],
                list(map(len, top_ids)),
            )
            doc_ids = shard["doc_ids"].values.take(np.concatenate(top_ids))
            yield pa.record_batch(
                {"query": query_ids, "doc_id": doc_ids, "score": np.concatenate(scores)}
            )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return a materialized ``(query, item_id, term)`` table, where ``query`` is a surrogate key per input row."""
    tokenized = queries.select(
        monotonically_increasing_id().alias("query"), "item_id", terms().alias("terms")
    )
    return materialize(
        tokenized.select(
            "query", "item_id", explode(array_distinct("terms")).alias("term")
        )
    )


def _estimate_term_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length("term") + _TERM_OVERHEAD)).first()[0] or 0


@dataclass(frozen=True)
class LexicalIndex:
    """Inverted index backed by a materialized ``shards`` table, which can be saved, reloaded and wrapped for reuse."""

    shards: DataFrame

    @staticmethod
    def build(
        docs: DataFrame,
        vocabulary: pa.Array | None = None,
        shard_bytes: int = 16 * 2**20,
    ) -> LexicalIndex:
        """Index ``(doc_id, text)`` rows. Terms outside a given ``vocabulary`` only count towards document lengths."""
        fetch_vocabulary = share(docs.sparkSession, vocabulary)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_vocabulary = fetch_vocabulary()
            for shard_id, rows in enumerate(
                _split_into_shards(batches, shard_bytes),
                TaskContext.get().partitionId(),
            ):
                yield _build_shard_index(rows, shard_id, task_vocabulary)

        texts = spread(
            docs.select(
                col("doc_id").cast("long").alias("doc_id"),
                sanitize_utf8().alias("text"),
            )
        )
        return LexicalIndex(
            materialize(texts.mapInArrow(index_partition, _SHARD_SCHEMA))
        )

    def search(self, queries: DataFrame, k: int, model: Bm25 = Bm25()) -> DataFrame:
        """Return the top ``k`` indexed documents for each query. See :func:`rank_documents` for details."""
        return self._search(_extract_query_terms(queries), k, model)

    def _search(self, query_terms: DataFrame, k: int, model: Bm25) -> DataFrame:
        if k < 1:
            raise ValueError("at least one document per query must be asked for")
        num_docs, total_length = self.shards.agg(
            F.sum("documents"), F.sum("total_length")
        ).first()
        weighted = self._weighted(query_terms, model, num_docs or 0)
        num_blocks = _estimate_term_bytes(query_terms) // _BROADCAST_BYTES + 1
        rankings = []
        for block in range(num_blocks):
            queries = weighted.filter(pmod(xxhash64("query"), lit(num_blocks)) == block)
            top_hits = None
            is_pilot = col("shard") % _SHARDS_PER_PILOT == 0
            for shard_filter in (is_pilot, ~is_pilot):
                searcher = _ShardSearcher(
                    _with_score_thresholds(queries, top_hits, k).toArrow(),
                    k,
                    model,
                    num_docs,
                    total_length,
                )
                hits = self._found(searcher, shard_filter)
                hits = (
                    hits
                    if top_hits is None
                    else hits.unionByName(top_hits.drop("rank"))
                )
                top_hits = materialize(
                    top_n_per_group(
                        hits, ["query"], [desc("score"), asc_nulls_last("doc_id")], k
                    )
                )
            rankings.append(top_hits)
        with_item_ids = reduce(DataFrame.unionByName, rankings).join(
            broadcast_if_small(weighted), "query"
        )
        return with_item_ids.select("item_id", "rank", "doc_id", "score")

    def _weighted(
        self, query_terms: DataFrame, model: Bm25, num_docs: int
    ) -> DataFrame:
        """Materialize one row per query with the ``terms`` that can contribute to a score and their IDF ``weights``."""
        doc_freqs = self.shards.select(inline(arrays_zip("terms", "sizes"))).toDF(
            "term", "size"
        )
        weights = (
            doc_freqs.groupBy("term")
            .agg(model.weight(F.sum("size"), num_docs).alias("weight"))
            .filter("weight > 0")
        )
        pairs = collect_list(struct("term", "weight"))
        by_query = skew_aware_join(
            query_terms, materialize(weights), "term", salt_by="query"
        ).groupBy("query", "item_id")
        return materialize(
            by_query.agg(pairs["term"].alias("terms"), pairs["weight"].alias("weights"))
        )

    def _found(self, searcher: _ShardSearcher, shard_filter: Column) -> DataFrame:
        fetch_searcher = share(self.shards.sparkSession, searcher)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_searcher = fetch_searcher()
            for shard in (
                shard for batch in batches for shard in batch.to_struct_array()
            ):
                yield from task_searcher.answers(shard)

        return self.shards.filter(shard_filter & (col("documents") > 0)).mapInArrow(
            search_partition, _HITS_SCHEMA
        )


def _with_score_thresholds(
    queries: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    """Add each query's minimum qualifying score as ``floor``: its k-th score in ``top_hits``, or 1 if it has none."""
    queries = queries.drop("item_id")
    if top_hits is None:
        return queries.withColumn("floor", lit(1))
    thresholds = top_hits.filter(col("rank") == k).select(
        "query", col("score").alias("floor")
    )
    return queries.join(thresholds, "query", "left").fillna(1, "floor")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int,
    model: Bm25 = Bm25(),
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return the exact top ``k`` documents for each ``(item_id, text)`` query as ``(item_id, rank, doc_id, score)``.

    Query terms are deduplicated. Only positive scores are returned, and ties are broken by ascending ``doc_id``, nulls
    last. Texts are never truncated. Null and empty texts have no terms: such queries return no rows, and such documents
    are excluded from the document count. Each row is a separate document or query, even if it is a duplicate or has a
    null id. The result is empty if either input is empty. Other columns are ignored.
    """
    query_terms = _extract_query_terms(queries)
    distinct_terms = query_terms.select("term").distinct()
    vocabulary = (
        distinct_terms.toArrow()["term"].combine_chunks()
        if _estimate_term_bytes(distinct_terms) <= _BROADCAST_BYTES
        else None
    )
    return LexicalIndex.build(docs, vocabulary, shard_bytes)._search(
        query_terms, k, model
    )
