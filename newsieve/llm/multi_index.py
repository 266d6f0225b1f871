"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index (Babenko and Lempitsky 2012).

Each unit vector is split into two subvectors that are quantized independently, and the centroid pair identifies its
cell. A query probes cells in order of summed subvector distance, and the candidates are reranked by exact cosine
similarity. The number of cells to probe depends on the data, so it is calibrated against a brute-force search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newsieve.llm.columns import share, apply_kernel
from newsieve.llm.ragged import RaggedArray
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import spread

# Maximum centroids per codebook. Caps the broadcast table of cell sizes at about a million values.
_MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 16
# Approximate limit on the number of entries, and of queries, compared in one task.
_TILE_ROWS = 32_768
_STRIP_COLUMNS = ("entry_strip", "query_strip")
_SCORES_PER_BATCH = 2**21
_HITS_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``(vec_id, embedding)`` row per id, dropping null ids and null, zero or non-finite vectors.

    Vectors with null elements are also dropped. For duplicate ids, the lexicographically smallest vector is kept.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to float64 rows, each scaled by a power of two so squares cannot overflow and cosines are unchanged."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("nd,nd->n", matrix, matrix))


def _split_subvectors(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix / _norms(matrix)[:, None], 2, axis=1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting each point's squared norm, which is constant across centroids."""
    return _norms(centroids) ** 2 - 2 * points @ centroids.T


def _quantize(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, 1 + len(points) * len(centroids) // _SCORES_PER_BATCH
    )
    return np.concatenate(
        [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_clusters: int, iterations: int = 15) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:num_clusters]
    for _ in range(iterations):
        labels = _quantize(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Lazily yield all centroid pairs in order of summed distance, using the multi-sequence algorithm.

    Popping a pair pushes the next pair in its row. Popping the first pair of a row also pushes that of the next row.
    """
    rows = np.argsort(first_distances, kind="stable").tolist()
    columns = np.argsort(second_distances, kind="stable").tolist()
    row_distances = first_distances[rows].tolist()
    column_distances = second_distances[columns].tolist()
    heap = [(row_distances[0] + column_distances[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield rows[row], columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                heap,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


class _TopKAccumulator:
    """Tracks the top ``k`` entries seen for each query, breaking ties by smallest id."""

    def __init__(self, queries: pa.Table, k: int):
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = _to_scaled_matrix(queries["embedding"])
        self._scores = np.full((len(queries), k), -np.inf)
        self._entries = np.zeros((len(queries), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        k, norms = self._scores.shape[1], _norms(vectors)
        for batch in np.array_split(
            query_indices, 1 + len(query_indices) * len(ids) // _SCORES_PER_BATCH
        ):
            # Unlike matmul, einsum rounds the same way regardless of a pair's position, so identical vectors tie.
            cosines = np.einsum("qd,nd->qn", self._vectors[batch], vectors)
            cosines /= _norms(self._vectors[batch])[:, None] * norms
            cosines[self._ids[batch, None] == ids] = -np.inf
            scores = np.hstack([self._scores[batch], cosines])
            entries = np.hstack(
                [self._entries[batch], np.broadcast_to(ids, cosines.shape)]
            )
            rows, columns = np.nonzero(
                scores >= np.partition(scores, -k, axis=1)[:, [-k]]
            )
            order = np.lexsort((entries[rows, columns], -scores[rows, columns], rows))
            top_k = order[
                np.searchsorted(rows, np.arange(len(batch)))[:, None] + np.arange(k)
            ]
            self._scores[batch] = scores[rows[top_k], columns[top_k]]
            self._entries[batch] = entries[rows[top_k], columns[top_k]]

    def found(self) -> pa.Table:
        is_hit = self._scores > -np.inf
        columns = [
            np.repeat(self._ids, is_hit.sum(axis=1)),
            self._entries[is_hit],
            self._scores[is_hit],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(hits, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    """Sample at most ``size`` rows of a materialized DataFrame by id hash."""
    id_hash = xxhash64("vec_id")
    sampled = vectors.filter(
        pmod(id_hash, lit(max(1, vectors.count() // (2 * size)))) == 0
    )
    return sampled.orderBy(id_hash).limit(size).select("vec_id", "embedding").toArrow()


@dataclass(frozen=True)
class MultiIndex:
    """``entries`` holds materialized ``(vec_id, embedding, first, second)`` rows; other fields are bounded in size."""

    entries: DataFrame
    codebooks: tuple[np.ndarray, np.ndarray]
    cell_sizes: np.ndarray

    @staticmethod
    def build(vectors: DataFrame, sample_size: int = 32_768) -> MultiIndex:
        """Index the materialized output of :func:`filter_valid_vectors`, which must be non-empty and of one dimension.

        All vectors are indexed, but the centroids are fitted on a sample of at most ``sample_size`` rows.
        """
        num_centroids = min(
            _MAX_CENTROIDS, math.isqrt(vectors.count() // _ENTRIES_PER_CELL) + 1
        )
        sample = _to_scaled_matrix(_sample_vectors(vectors, sample_size)["embedding"])
        codebooks = tuple(
            _k_means(subvectors, num_centroids)
            for subvectors in _split_subvectors(sample)
        )

        def assign_cells(
            local_codebooks: tuple, embeddings: pa.Array
        ) -> dict[str, np.ndarray]:
            return dict(
                zip(
                    ("first", "second"),
                    map(
                        _quantize,
                        _split_subvectors(_to_scaled_matrix(embeddings)),
                        local_codebooks,
                    ),
                )
            )

        assigned = apply_kernel(
            vectors,
            assign_cells,
            codebooks,
            col("embedding"),
            returns="first int, second int",
        )
        entries = materialize(assigned)
        cell_sizes = np.zeros(tuple(map(len, codebooks)), np.int64)
        cell_counts = entries.groupBy("first", "second").count().toArrow()
        cell_sizes[
            cell_counts["first"].to_numpy(), cell_counts["second"].to_numpy()
        ] = cell_counts["count"]
        return MultiIndex(entries, codebooks, cell_sizes)

    def exact_neighbours(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force search by broadcasting a small query table and scanning all entries in batches."""
        get_queries = share(self.entries.sparkSession, queries)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _TopKAccumulator(local_queries := get_queries(), k)
            for batch in batches:
                top_k.offer(
                    np.arange(len(local_queries)),
                    batch["vec_id"].to_numpy(),
                    _to_scaled_matrix(batch["embedding"]),
                )
            yield from top_k.found().to_batches()

        return _rank_top_k(
            self.entries.select("vec_id", "embedding").mapInArrow(
                scan_partition, _HITS_SCHEMA
            ),
            k,
        )

    def cells_for_recall(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the number of cells to probe to reach the target ``recall`` on a sample of the queries."""
        if not len(sample := _sample_vectors(queries, sample_size)):
            return 1
        ground_truth = broadcast(self.exact_neighbours(sample, k))
        cells = (
            self.entries.join(ground_truth, "vec_id")
            .select("query_id", "first", "second")
            .collect()
        )
        distances = map(
            _centroid_distances,
            _split_subvectors(_to_scaled_matrix(sample["embedding"])),
            self.codebooks,
        )
        distances_by_query = {
            id_: sub_distances
            for id_, *sub_distances in zip(sample["vec_id"].to_pylist(), *distances)
        }

        def cell_rank(query_id: int, first: int, second: int) -> int:
            cell_distances = np.add.outer(*distances_by_query[query_id])
            return np.count_nonzero(cell_distances <= cell_distances[first, second])

        return int(
            np.quantile(
                [cell_rank(*cell) for cell in cells] or [1], recall, method="higher"
            )
        )

    def _visits(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return one row per query and ``first`` centroid, with the non-empty cells to probe listed in ``seconds``."""
        get_index = share(queries.sparkSession, (self.codebooks, self.cell_sizes))

        def select_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codebooks, cell_sizes = get_index()
            for chunk in (
                batch[start : start + 64]
                for batch in batches
                for start in range(0, len(batch), 64)
            ):
                probes: dict[tuple[int, int], list[int]] = {}
                for query_index, distances in enumerate(
                    zip(
                        *map(
                            _centroid_distances,
                            _split_subvectors(_to_scaled_matrix(chunk["embedding"])),
                            codebooks,
                        )
                    )
                ):
                    num_candidates = 0
                    for num_probed, (first, second) in enumerate(
                        cells_by_distance(*distances), 1
                    ):
                        if size := cell_sizes.item(first, second):
                            probes.setdefault((query_index, first), []).append(second)
                            num_candidates += size
                        if num_probed >= num_probes and num_candidates > k:
                            break
                query_indices, firsts = zip(*probes)
                probe_rows = chunk.take(list(query_indices)).append_column(
                    "first", pa.array(firsts, pa.int32())
                )
                yield probe_rows.append_column(
                    "seconds", pa.array(probes.values(), pa.list_(pa.int32()))
                )

        vector_type = queries.schema["embedding"].dataType.simpleString()
        schema = f"vec_id long, embedding {vector_type}, first int, seconds array<int>"
        return spread(queries.select("vec_id", "embedding")).mapInArrow(
            select_probes, schema
        )

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for materialized, valid queries of the index's dimension.

        Each query probes ``num_probes`` cells, or more if they contain too few candidates. For each ``first`` centroid,
        the entries and the queries are both hash-partitioned into bounded strips, and each pair of strips is one task.
        """

        def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
            if not len(probes):
                return pa.schema(
                    {
                        "query_id": pa.int64(),
                        "vec_id": pa.int64(),
                        "score": pa.float64(),
                    }
                ).empty_table()
            top_k = _TopKAccumulator(probes, k)
            probed_cells = RaggedArray.of_lists(probes["seconds"].combine_chunks())
            entries = entries.sort_by("second")
            cell_order = np.argsort(probed_cells.values, kind="stable")
            query_indices = probed_cells.owners[cell_order]
            cell_ids = probed_cells.values[cell_order]
            for second, start, size in zip(
                *np.unique(entries["second"], return_index=True, return_counts=True)
            ):
                cell = entries.slice(start, size)
                cell_queries = query_indices[
                    slice(*np.searchsorted(cell_ids, [second, second + 1]))
                ]
                top_k.offer(
                    cell_queries,
                    cell["vec_id"].to_numpy(),
                    _to_scaled_matrix(cell["embedding"]),
                )
            return top_k.found()

        entries, probes = (
            side.groupBy("first", *_STRIP_COLUMNS)
            for side in self.tiles(queries, k, num_probes)
        )
        return _rank_top_k(
            entries.cogroup(probes).applyInArrow(rerank, _HITS_SCHEMA), k
        )

    def tiles(
        self, queries: DataFrame, k: int, num_probes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the entries and probes, each replicated once per strip of the other side with the same ``first``."""
        probes = materialize(self._visits(queries, k, num_probes))
        query_counts = np.zeros(len(self.cell_sizes), np.int64)
        for first, count in probes.groupBy("first").count().collect():
            query_counts[first] = count
        row_counts = zip(_STRIP_COLUMNS, (self.cell_sizes.sum(axis=1), query_counts))
        num_strips = {
            name: lit((-(-counts // _TILE_ROWS)).tolist())[col("first")].cast("long")
            for name, counts in row_counts
        }

        def salt_and_replicate(
            df: DataFrame, strip_col: str, other_col: str
        ) -> DataFrame:
            salted = df.filter(num_strips[other_col] > 0).withColumn(
                strip_col, pmod(xxhash64("vec_id"), num_strips[strip_col])
            )
            return salted.withColumn(
                other_col, explode(sequence(lit(0), num_strips[other_col] - 1))
            )

        return salt_and_replicate(self.entries, *_STRIP_COLUMNS), salt_and_replicate(
            probes, *reversed(_STRIP_COLUMNS)
        )


def nearest_neighbours(
    df: DataFrame, is_query: Column, k: int, recall: float = 0.97
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the approximate ``k`` nearest neighbours of each ``is_query`` row.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by smallest
    ``vec_id``. Self-matches are excluded. Only rows kept by :func:`filter_valid_vectors` are used, and vectors of
    different dimensions are indexed and searched separately. A query with fewer than ``k`` candidates returns all of
    them, and empty input returns no rows. Other columns are ignored.
    """
    vectors = materialize(filter_valid_vectors(df))
    dim_col = F.size("embedding")
    all_queries = materialize(vectors.filter(is_query))
    results = []
    for (dim,) in all_queries.select(dim_col).distinct().collect():
        index = MultiIndex.build(vectors.filter(dim_col == dim))
        queries = all_queries.filter(dim_col == dim)
        results.append(
            index.search(queries, k, index.cells_for_recall(queries, k, recall))
        )
    return (
        reduce(DataFrame.union, results)
        if results
        else _rank_top_k(df.sparkSession.createDataFrame([], _HITS_SCHEMA), k)
    )
