"""A block-partitioned sparse document-term matrix that is not reshuffled between multiplications.

Documents are hash-partitioned once into blocks of bounded size. Each row of a term-keyed table is routed only to the
blocks that contain the term, and each block emits one sum per term or document. A matrix product therefore shuffles
the blocks' vocabularies instead of one row per posting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, size

from newsieve.scale.joins import broadcast_if_small
from newsieve.scale.scratch import drop_materialized, materialize

_CELLS_PER_BLOCK = 4_000_000
_TERM_SUMS_SCHEMA = "term string, vector array<double>"


class MatrixBlock:
    """One task's block in coordinate (COO) format: each cell has a local ``row`` and ``column``, and a ``weight``."""

    def __init__(self, documents: pa.Table):
        term_lists = documents["terms"].combine_chunks()
        encoded_ids = (
            documents["doc_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        encoded_terms = term_lists.flatten().dictionary_encode()
        self.doc_ids = encoded_ids.dictionary
        self.terms = encoded_terms.dictionary
        self.row = np.repeat(
            encoded_ids.indices.to_numpy().astype(np.intp),
            term_lists.value_lengths().to_numpy(),
        )
        self.column = encoded_terms.indices.to_numpy().astype(np.intp)
        self.weight = documents["weights"].combine_chunks().flatten().to_numpy()

    def per_term(self, table: pa.Table, column_name: str) -> np.ndarray:
        """Align a table column to the block's term order, filling missing terms with zeros."""
        return _align_to_keys(self.terms, table["term"], table[column_name])

    def row_sums(self, term_values: np.ndarray) -> np.ndarray:
        """Multiply the block by a vector with one value per term."""
        return np.bincount(
            self.row, self.weight * term_values[self.column], len(self.doc_ids)
        )

    def column_sums(self, doc_values: np.ndarray) -> np.ndarray:
        """Multiply the transposed block by a vector with one value per document."""
        return np.bincount(
            self.column, self.weight * doc_values[self.row], len(self.terms)
        )


def _align_to_keys(
    target_keys: pa.Array, keys: pa.ChunkedArray, values: pa.ChunkedArray
) -> np.ndarray:
    """Reorder values to match ``target_keys``. Vector values produce one row per dimension."""
    if pa.types.is_list(values.type):
        source = pc.list_flatten(values).to_numpy().reshape(len(values), -1).T
    else:
        source = values.to_numpy()
    aligned = np.zeros((*source.shape[:-1], len(target_keys)), source.dtype)
    aligned[..., pc.index_in(keys, target_keys).to_numpy()] = source
    return aligned


def _vectors(key_column: str, keys: pa.Array, components: list[np.ndarray]) -> pa.Table:
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * len(components)
    return pa.table(
        {
            key_column: keys,
            "vector": pa.ListArray.from_arrays(
                offsets, np.stack(components, axis=1).ravel()
            ),
        }
    )


def _sum_term_vectors(partial_sums: DataFrame, dimensions: int) -> DataFrame:
    sum_exprs = ", ".join(f"sum(vector[{i}])" for i in range(dimensions))
    return partial_sums.groupBy("term").agg(expr(f"array({sum_exprs})").alias("vector"))


def _partition_into_blocks(documents: DataFrame, num_blocks: int) -> DataFrame:
    return documents.withColumn(
        "block", pmod(F.hash("doc_id"), lit(num_blocks))
    ).repartitionById(num_blocks, "block")


@dataclass(frozen=True)
class TermMatrix:
    """``documents`` split into ``blocks`` partitions, with ``routes`` mapping each term to the blocks containing it."""

    documents: DataFrame
    routes: DataFrame
    blocks: int

    def _apply(
        self,
        operand: DataFrame,
        func: Callable[[MatrixBlock, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = self.documents.groupBy("block").cogroup(operand.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda documents, table: func(MatrixBlock(documents), table), schema
        )

    def _routed(self, table: DataFrame) -> DataFrame:
        return self.routes.join(broadcast_if_small(table), "term").repartitionById(
            self.blocks, "block"
        )

    def per_document(
        self,
        table: DataFrame,
        func: Callable[[MatrixBlock, pa.Table], pa.Table],
        columns: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its terms' rows in a materialized table; return ``doc_id`` and ``columns``."""
        id_type = self.documents.schema["doc_id"].dataType.simpleString()
        return self._apply(self._routed(table), func, f"doc_id {id_type}, {columns}")

    def place(self, terms: DataFrame) -> DataFrame:
        """Multiply the matrix by a materialized ``(term, vector)`` table and return ``(doc_id, vector)``."""

        def multiply_block(block: MatrixBlock, table: pa.Table) -> pa.Table:
            return _vectors(
                "doc_id",
                block.doc_ids,
                [block.row_sums(values) for values in block.per_term(table, "vector")],
            )

        return self.per_document(
            terms.select("term", "vector"), multiply_block, "vector array<double>"
        )

    def term_sums(self, doc_vectors: DataFrame, dimensions: int) -> DataFrame:
        """Multiply the transposed matrix by a ``(doc_id, vector)`` table and return ``(term, vector)``."""

        def multiply_block(block: MatrixBlock, table: pa.Table) -> pa.Table:
            doc_components = _align_to_keys(
                block.doc_ids, table["doc_id"], table["vector"]
            )
            return _vectors(
                "term",
                block.terms,
                [block.column_sums(values) for values in doc_components],
            )

        partitioned = _partition_into_blocks(
            doc_vectors.select("doc_id", "vector"), self.blocks
        )
        return _sum_term_vectors(
            self._apply(partitioned, multiply_block, _TERM_SUMS_SCHEMA), dimensions
        )

    def round_trip(self, terms: DataFrame, dimensions: int) -> DataFrame:
        """Compute :meth:`place` followed by :meth:`term_sums`, without shuffling the intermediate document vectors."""

        def multiply_block(block: MatrixBlock, table: pa.Table) -> pa.Table:
            doc_components = map(block.row_sums, block.per_term(table, "vector"))
            return _vectors(
                "term",
                block.terms,
                [block.column_sums(values) for values in doc_components],
            )

        return _sum_term_vectors(
            self._apply(
                self._routed(terms.select("term", "vector")),
                multiply_block,
                _TERM_SUMS_SCHEMA,
            ),
            dimensions,
        )


@contextmanager
def term_matrix(
    documents: DataFrame, terms: str = "entries.term", weights: str = "entries.weight"
) -> Iterator[TermMatrix]:
    """Yield the matrix for materialized documents with ``terms`` and ``weights`` arrays.

    Materialize any products before exiting the context. Until then the matrix is persisted on the executors' disks,
    and the partitions of a lost executor are recomputed from the source table.
    """
    rows = (
        documents.select("doc_id", terms, weights)
        .toDF("doc_id", "terms", "weights")
        .filter(size("weights") > 0)
    )
    (num_cells,) = rows.agg(F.sum(size("weights"))).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = parallelism * math.ceil(
        (num_cells or 1) / parallelism / _CELLS_PER_BLOCK
    )
    partitioned = (
        _partition_into_blocks(rows, num_blocks)
        .sortWithinPartitions("block")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        routes = materialize(
            partitioned.select("block", explode("terms").alias("term")).distinct()
        )
        yield TermMatrix(partitioned, routes, num_blocks)
        drop_materialized(routes)
    finally:
        partitioned.unpersist()
