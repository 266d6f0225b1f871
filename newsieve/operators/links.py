"""Article link graph extraction and PageRank."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, size

from newsieve.functions.articles import linked_urls
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import run_concurrently, materialize
from newsieve.scale.sizing import repartition_for_compute


def extract_article_links(articles: DataFrame) -> DataFrame:
    """Return a ``(doc_id, target)`` edge per link to another article. Duplicate URLs resolve to the lowest ``doc_id``."""
    url_lookup = materialize(
        articles.groupBy("article_url").agg(F.min("doc_id").alias("target"))
    )
    outbound_urls = articles.select(
        "doc_id", explode(linked_urls()).alias("article_url")
    )
    resolved = skew_aware_join(
        outbound_urls, url_lookup, "article_url", salt_by="doc_id"
    )
    return resolved.filter(col("doc_id") != col("target")).select("doc_id", "target")


def _propagate_weights(links: DataFrame, max_hops: int, damping: float) -> DataFrame:
    """Return ``(doc_id, hops, weight)``: the weight received over exactly ``hops`` links if every article starts at 1."""
    # Cache the adjacency lists so they stay partitioned by doc_id and are not reshuffled on every hop.
    adjacency = (
        repartition_for_compute(links, "doc_id")
        .groupBy("doc_id")
        .agg(collect_list("target").alias("targets"))
        .persist()
    )
    contributions = (
        explode("targets").alias("doc_id"),
        (damping * col("weight") / size("targets")).alias("share"),
    )
    frontier = adjacency.withColumn("weight", lit(1.0))
    hop_results = []
    try:
        for hops in range(1, max_hops + 1):
            received = materialize(
                frontier.select(*contributions)
                .groupBy("doc_id")
                .agg(F.sum("share").alias("weight"))
            )
            hop_results.append(received.withColumn("hops", lit(hops)))
            if received.isEmpty():
                break
            frontier = adjacency.join(received.hint("shuffle_hash"), "doc_id")
    finally:
        adjacency.unpersist()
    return reduce(DataFrame.union, hop_results)


def page_rank(
    articles: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each article's ``in_links``, ``out_links`` and PageRank ``authority`` after a fixed number of iterations.

    Each iteration gives every article the same base rank, from teleportation and dangling nodes, and the base rank
    from n iterations ago has since propagated n hops. Weights can therefore be propagated without a global aggregation
    per iteration. The base ranks are derived afterwards from the constraint that authority always sums to 1.
    """
    links, num_nodes = run_concurrently(
        articles.sparkSession,
        lambda: materialize(extract_article_links(articles)),
        articles.count,
    )
    hop_weights = _propagate_weights(links, iterations, damping)
    totals_by_hop = dict(hop_weights.groupBy("hops").agg(F.sum("weight")).collect())
    base_ranks: list[float] = []  # Most recent iteration first
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base_rank * totals_by_hop.get(hops, 0.0)
            for hops, base_rank in enumerate(base_ranks, 1)
        )
        base_ranks.insert(0, (1 - propagated_mass) / max(num_nodes, 1))

    contributions = [
        articles.select("doc_id", lit(0), lit(0), lit(base_ranks[0])),
        hop_weights.select(
            "doc_id", lit(0), lit(0), lit(base_ranks)[col("hops")] * col("weight")
        ),
        links.select("target", lit(1), lit(0), lit(0.0)),
        links.select("doc_id", lit(0), lit(1), lit(0.0)),
    ]
    metrics = ["in_links", "out_links", "authority"]
    grouped = (
        reduce(DataFrame.union, contributions)
        .toDF("doc_id", *metrics)
        .groupBy("doc_id")
    )
    return grouped.agg(*(F.sum(metric).alias(metric) for metric in metrics))
