"""Term and document embeddings learned from the corpus by latent semantic analysis (LSA).

Terms and documents are embedded in the space of the leading singular vectors of the tf-idf matrix, which is
found by randomised subspace iteration (Halko, Martinsson and Tropp, 2011). The matrix is multiplied block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    asc,
    col,
    lit,
    posexplode,
    signum,
    xxhash64,
)

from newsieve.functions.weighting import smooth_idf
from newsieve.learning.neighbours import nearest
from newsieve.learning.term_matrix import term_matrix
from newsieve.learning.vectors import build_document_vectors, weighted_sum
from newsieve.operators.corpus import Corpus
from newsieve.operators.queries import explode_query_terms
from newsieve.operators.search import RESULTS_PER_QUERY
from newsieve.scale.joins import join_large_table, skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import drop_materialized, materialize


def _project_entries(
    entries: DataFrame, key: str, term_vectors: DataFrame, dimensions: int, weight: str
) -> DataFrame:
    """Return ``(key, vector)``: the weighted sum of the term vectors for each key's (term, weight) entries."""
    joined = skew_aware_join(entries, term_vectors, "term", salt_by=key)
    return joined.groupBy(key).agg(
        weighted_sum(weight, "vector", dimensions).alias("vector")
    )


def _orthonormalization_matrix(term_vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Return the square matrix that orthonormalizes the dimensions of the term vectors."""
    components = term_vectors.select(
        "vector", posexplode("vector").alias("at", "value")
    )
    gram = np.zeros((dimensions, dimensions))
    for i, sums in (
        components.groupBy("at")
        .agg(weighted_sum("double(value)", "vector", dimensions))
        .collect()
    ):
        gram[i] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # A small corpus can be rank-deficient; zero out the dimensions that hold only floating-point noise.
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues.max(), eigenvalues, np.inf)
    )


@dataclass(frozen=True)
class SemanticSpace:
    """An LSA model: the documents' tf-idf ``vectors``, and ``terms`` with their embedding ``vector`` and ``idf``."""

    vectors: DataFrame
    terms: DataFrame
    basis: np.ndarray

    @classmethod
    def learn(
        cls, corpus: Corpus, dimensions: int = 48, power_iterations: int = 2
    ) -> SemanticSpace:
        """Fit an embedding for every term, using all documents in the corpus."""
        vectors = build_document_vectors(corpus, damped=True)

        def materialize_as_float(df: DataFrame) -> DataFrame:
            return materialize(
                df.withColumn("vector", col("vector").cast("array<float>"))
            )

        random_signs = array(
            *(signum(xxhash64("doc_id", lit(i + 1))) for i in range(dimensions))
        )
        with term_matrix(vectors) as matrix:
            doc_ids = materialize(vectors.select("doc_id"))
            term_vectors = materialize_as_float(
                matrix.term_sums(doc_ids.withColumn("vector", random_signs), dimensions)
            )
            for _ in range(power_iterations):
                previous, term_vectors = term_vectors, materialize_as_float(
                    matrix.round_trip(term_vectors, dimensions)
                )
                drop_materialized(previous)
        terms_with_idf = materialize(
            term_vectors.join(
                corpus.statistics.select("term", smooth_idf().alias("idf")), "term"
            )
        )
        return cls(
            vectors,
            terms_with_idf,
            _orthonormalization_matrix(term_vectors, dimensions),
        )

    def related_terms(self, terms: DataFrame, limit: int = 10) -> DataFrame:
        """Return ``(term, rank, related_term, similarity)`` for the terms most similar to each given term."""
        probes = self.terms.join(terms, "term", "left_semi").select(
            col("term").alias("probe"), "vector"
        )
        items = self.terms.select(col("term").alias("item"), "vector")
        neighbours = nearest(probes, items, self.basis, limit + 1).filter(
            col("probe") != col("item")
        )
        ranked = top_n_per_group(
            neighbours, ["probe"], [asc("rank")], limit, rank="place"
        )
        return ranked.select("probe", "place", "item", "score").toDF(
            "term", "rank", "related_term", "similarity"
        )

    def search(self, queries: DataFrame, limit: int = RESULTS_PER_QUERY) -> DataFrame:
        """Return the documents nearest to each query in the latent space, with cosine similarity as ``score``.

        ``hit`` is true if the document contains a query term. Queries with no in-vocabulary term return no rows.
        """
        term_vectors = self.terms
        dimensions = len(self.basis)
        probes = _project_entries(
            explode_query_terms(queries),
            "query_id",
            term_vectors,
            dimensions,
            "uses * idf",
        ).toDF("probe", "vector")
        with term_matrix(self.vectors) as matrix:
            neighbours = materialize(
                nearest(
                    probes,
                    matrix.place(term_vectors).toDF("item", "vector"),
                    self.basis,
                    limit,
                )
            )
        results = neighbours.withColumnsRenamed({"probe": "query_id", "item": "doc_id"})
        enriched = join_large_table(
            results.join(queries, "query_id"), self.vectors, "doc_id"
        )
        has_query_term = arrays_overlap("terms", "entries.term")
        return enriched.select(
            "query_id", "rank", "doc_id", "score", has_query_term.alias("hit")
        )
