"""Sparse tf-idf document vectors, and dense vector operations shared by the models."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    zip_with,
)

from newsieve.functions.weighting import smooth_idf
from newsieve.learning.term_matrix import MatrixBlock, term_matrix
from newsieve.operators.corpus import Corpus
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize


def _normalized_tfidf_vectors(
    block: MatrixBlock, known: pa.Table, damped: bool
) -> pa.Table:
    """Build L2-normalized tf-idf vectors from the ``known`` terms, whose ``idf`` is positive, and drop other terms."""
    tfidf = (1 + np.log(block.weight) if damped else block.weight) * block.per_term(
        known, "idf"
    )[block.column]
    term_ranks = pc.rank(block.terms).to_numpy().astype(np.intp) - 1
    cell_idx = np.lexsort(
        (tfidf, block.row * len(block.terms) + term_ranks[block.column])
    )
    cell_idx = cell_idx[tfidf[cell_idx] > 0]
    row_idx = block.row[cell_idx]
    tfidf = tfidf[cell_idx]
    # Single precision halves the table size, and makes vectors that differ only by rounding errors equal.
    normalized = (tfidf / np.sqrt(np.bincount(row_idx, tfidf**2))[row_idx]).astype(
        np.float32
    )
    entries = pa.StructArray.from_arrays(
        [block.terms.take(block.column[cell_idx]), normalized], ["term", "weight"]
    )
    row_starts = np.flatnonzero(np.diff(row_idx, prepend=-1))
    entry_lists = pa.ListArray.from_arrays(
        np.append(row_starts, len(row_idx)).astype(np.int32), entries
    )
    return pa.table(
        {"doc_id": block.doc_ids.take(row_idx[row_starts]), "entries": entry_lists}
    )


def build_document_vectors(corpus: Corpus, damped: bool = False) -> DataFrame:
    """Return a materialized ``(doc_id, entries)`` table of L2-normalized tf-idf vectors for documents with terms.

    ``entries`` is an array of (term, weight) sorted by term. ``damped`` applies sublinear scaling, ``1 + ln(tf)``.
    """
    idf = materialize(corpus.statistics).select("term", smooth_idf().alias("idf"))
    documents = corpus.documents
    if not corpus.row_wise:
        documents = corpus.postings.select(
            "doc_id", array(struct("term", "tf")).alias("counts")
        )
    with term_matrix(documents, "counts.term", "counts.tf") as tf_matrix:
        vectorize = partial(_normalized_tfidf_vectors, damped=damped)
        return materialize(
            tf_matrix.per_document(
                idf, vectorize, "entries array<struct<term: string, weight: float>>"
            )
        )


def explode_entries(vectors: DataFrame) -> DataFrame:
    """Explode each vector into one row per ``term`` with its ``weight``, keeping the other columns."""
    return vectors.select("*", inline("entries")).drop("entries")


def compute_unit_centroids(vectors: DataFrame, group_key: str) -> DataFrame:
    """Return each group's L2-normalized centroid as a materialized ``(group_key, term, pull)`` table.

    ``pull`` is the term's weight in the centroid.
    """
    sums = materialize(
        explode_entries(vectors)
        .groupBy(group_key, "term")
        .agg(F.sum("weight").alias("pull"))
    )
    norms = materialize(
        sums.groupBy(group_key).agg(sqrt(F.sum(col("pull") ** 2)).alias("length"))
    )
    sums_with_norms = skew_aware_join(sums, norms, group_key, salt_by="term")
    return materialize(
        sums_with_norms.select(
            group_key, "term", (col("pull") / col("length")).alias("pull")
        )
    )


def weighted_sum(weight: str, vector: str, dimensions: int) -> Column:
    """Aggregate ``sum(weight * vector)`` over an array column, using one scalar sum per dimension."""
    return expr(
        f"array({', '.join(f'sum({weight} * {vector}[{i}])' for i in range(dimensions))})"
    )


def dot(a: Column | str, b: Column | str) -> Column:
    """Return the dot product of two array columns."""
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, product: acc + product
    )
