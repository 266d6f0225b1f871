"""Topic clustering of documents using k-means on their full TF-IDF vectors.

Centroids are stored as a DataFrame with one row per term and are never collected to the driver, so the vocabulary
needs no feature hashing or truncation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from newsieve.learning.term_matrix import TermMatrix, term_matrix
from newsieve.learning.vectors import build_document_vectors
from newsieve.operators.corpus import Corpus
from newsieve.scale.scratch import (
    drop_materialized,
    materialize,
    materialize_with_cleanup,
)

_WARMUP_ITERATIONS = 4
_MAX_CLUSTER_FRACTION = 0.75
# Clusters must be balanced given at least this many distinct vectors. With fewer, stop rebalancing after a few attempts.
_AMPLE_VARIETY, _FEW_ATTEMPTS = 400, 5


class ClusterConvergenceError(RuntimeError):
    """Raised when k-means does not converge to balanced clusters within the iteration limit."""


def _reassign_clusters(
    matrix: TermMatrix, members: DataFrame, sizes: list[int], discount_self: bool
) -> DataFrame:
    """Assign each member to the nearest centroid, setting ``moved`` if its cluster changed.

    A sparse vector biases its own centroid so strongly that even a random initialization can appear converged.
    ``discount_self`` corrects for this by weighting distances as in Hartigan's method.
    """
    one_hot = array(
        *((col("cluster_id") == i).cast("float") for i in range(len(sizes)))
    )
    sums = matrix.term_sums(members.withColumn("vector", one_hot), len(sizes))
    means = array(*(col("vector")[i] / max(size, 1) for i, size in enumerate(sizes)))
    centroids = materialize(sums.withColumn("vector", means))

    squared_norms_sql = ", ".join(
        f"sum(pow(vector[{i}], 2))" if size else "NULL" for i, size in enumerate(sizes)
    )
    with_dot_products = members.join(
        matrix.place(centroids).toDF("doc_id", "dots"), "doc_id"
    )
    with_dot_products = with_dot_products.withColumn(
        "squares", centroids.agg(expr(f"array({squared_norms_sql})")).scalar()
    )

    def squared_distance(squared_norm: Column, i: Column) -> Column:
        size = lit(sizes)[i]
        size_after = when(i == col("cluster_id"), greatest(size - 1, lit(1))).otherwise(
            size + 1
        )
        return F.round(
            (1 + squared_norm - 2 * col("dots")[i])
            * (size / size_after if discount_self else 1),
            12,
        )

    nearest = (array_position("distances", array_min("distances")) - 1).cast("int")
    with_distances = with_dot_products.withColumn(
        "distances", transform("squares", squared_distance)
    )
    updated_columns = {"moved": nearest != col("cluster_id"), "cluster_id": nearest}
    return with_distances.withColumns(updated_columns).select(members.columns)


@dataclass(frozen=True)
class _ClusterStats:
    """Per-cluster sizes and approximate distinct vector counts, plus the number of members just reassigned."""

    sizes: list[int]
    variety: list[int]
    moved: int

    @classmethod
    def of(cls, members: DataFrame, num_clusters: int) -> _ClusterStats:
        aggregations = (
            count("*"),
            approx_count_distinct("fingerprint"),
            count_if("moved"),
        )
        stats_by_cluster = {
            cluster: stats
            for cluster, *stats in members.groupBy("cluster_id")
            .agg(*aggregations)
            .collect()
        }
        sizes, distinct_counts, moved = zip(
            *(
                stats_by_cluster.get(cluster, (0, 0, 0))
                for cluster in range(num_clusters)
            )
        )
        return cls(list(sizes), list(distinct_counts), sum(moved))

    def to_redeal(self, max_duplicates: int) -> list[int]:
        """Return the cluster to split, followed by the clusters to share its members with, or an empty list.

        A split is needed if a cluster is empty or oversized. Identical vectors cannot be separated, so the size limit
        is not enforced if ``max_duplicates``, the number of documents with the most common vector, exceeds it.
        """
        if empty_clusters := [
            cluster for cluster, size in enumerate(self.sizes) if size == 0
        ]:
            return (
                [self.variety.index(max(self.variety)), *empty_clusters]
                if max(self.variety) > 1
                else []
            )
        if (
            max(self.sizes)
            > max(_MAX_CLUSTER_FRACTION, 2 / len(self.sizes)) * sum(self.sizes)
            >= max_duplicates
        ):
            return [
                self.sizes.index(max(self.sizes)),
                self.sizes.index(min(self.sizes)),
            ]
        return []


def _split_cluster(members: DataFrame, cluster_ids: list[int], seed: int) -> DataFrame:
    """Redistribute the first cluster's members across ``cluster_ids`` by hash. Later iterations regroup them by topic."""
    new_cluster = lit(cluster_ids)[
        pmod(F.hash("fingerprint", lit(seed)), lit(len(cluster_ids)))
    ]
    current_cluster = col("cluster_id")
    return members.withColumn(
        "cluster_id",
        when(current_cluster == cluster_ids[0], new_cluster).otherwise(current_cluster),
    )


def _settle(
    matrix: TermMatrix,
    members: DataFrame,
    num_clusters: int,
    min_stable_fraction: float,
    max_passes: int,
) -> DataFrame:
    (max_duplicates,) = (
        members.groupBy("fingerprint").count().agg(F.max("count")).first()
    )
    if max_duplicates is None:
        return members
    checkpoint = members
    stats = _ClusterStats.of(members, num_clusters)
    attempts = 0
    for iteration in range(max_passes):
        is_warmup = iteration < _WARMUP_ITERATIONS
        next_members = materialize_with_cleanup(
            members.sparkSession,
            partial(_reassign_clusters, matrix, members, stats.sizes, is_warmup),
        )
        next_stats = _ClusterStats.of(next_members, num_clusters)
        if is_warmup or next_stats.moved > (1 - min_stable_fraction) * sum(stats.sizes):
            drop_materialized(checkpoint)
            checkpoint = next_members
            members = next_members
            stats = next_stats
            continue
        drop_materialized(next_members)
        unbalanced = stats.to_redeal(max_duplicates)
        if not unbalanced or (
            sum(stats.variety) < _AMPLE_VARIETY and attempts >= _FEW_ATTEMPTS
        ):
            return members
        members = _split_cluster(members, unbalanced, seed=iteration)
        attempts = attempts + 1
        stats = _ClusterStats.of(members, num_clusters)
    raise ClusterConvergenceError(
        f"clusters of sizes {stats.sizes} were still changing after {max_passes} passes"
    )


def cluster_documents(
    corpus: Corpus,
    num_clusters: int = 12,
    min_stable_fraction: float = 0.95,
    max_passes: int = 200,
) -> DataFrame:
    """Return ``(doc_id, cluster_id)`` for every document. ``cluster_id`` is null for documents with no terms.

    K-means converges once at least ``min_stable_fraction`` of the documents are nearest to their current centroid. If
    a cluster is then empty or contains over 75% of the corpus, one cluster is split and iteration continues. Raises
    :class:`ClusterConvergenceError` if this takes more than ``max_passes``. Iterations never shuffle the vectors.
    """
    # Hash on the vector rather than the document ID, so identical vectors always share a cluster.
    initial_columns = {
        "fingerprint": xxhash64("entries"),
        "moved": lit(False),
        "cluster_id": lit(0),
    }
    vectors = build_document_vectors(corpus)
    initial_members = materialize(
        _split_cluster(
            vectors.withColumns(initial_columns).drop("entries"),
            list(range(num_clusters)),
            seed=-1,
        )
    )
    with term_matrix(vectors) as matrix:
        members = _settle(
            matrix, initial_members, num_clusters, min_stable_fraction, max_passes
        )
    return corpus.documents.join(members, "doc_id", "left").select(
        "doc_id", "cluster_id"
    )
