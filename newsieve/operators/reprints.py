"""Detect reprints: articles anywhere in the corpus whose title is a near-duplicate of an earlier kept article's.

Matching runs on distinct titles, so a title is a single graph node and its exact duplicates generate no pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    struct,
    when,
)

from newsieve.functions.arrays import collect_in_order
from newsieve.operators.changes import is_upsert
from newsieve.operators.edit_join import near_pairs, near_pairs_across
from newsieve.scale.greedy import greedy_independent_set
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize

REPRINT_THRESHOLD_PCT = 20


@dataclass(frozen=True)
class Reprints:
    """The distinct ``titles`` of ``articles``, each keyed by its lowest ``doc_id``, and their near-duplicate ``pairs``."""

    articles: DataFrame
    titles: DataFrame
    pairs: DataFrame

    @classmethod
    def of(
        cls, articles: DataFrame, threshold_pct: int = REPRINT_THRESHOLD_PCT
    ) -> Reprints:
        by_title = articles.filter(col("title") != "").groupBy(
            col("title").alias("text")
        )
        titles = materialize(
            by_title.agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
        )
        pairs = near_pairs(titles, threshold_pct).toDF(
            "doc_a", "doc_b", "title_a", "title_b", "edits", "distance"
        )
        return cls(articles, titles, materialize(pairs))

    def _fates(self) -> DataFrame:
        """Return each title with exact or near-duplicates, their counts, and its lowest kept neighbor and distance."""
        kept_nodes = greedy_independent_set(
            self.pairs.select("doc_a", "doc_b").toDF("a", "b")
        )
        directed_edges = (
            self.pairs.select(*endpoints, "distance")
            for endpoints in (("doc_a", "doc_b"), ("doc_b", "doc_a"))
        )
        edges = DataFrame.union(*directed_edges).toDF("id", "node", "distance")
        flagged_edges = skew_aware_join(
            edges,
            kept_nodes.withColumn("kept", lit(True)),
            "node",
            "left",
            salt_by="id",
        )
        kept_neighbor = when(col("kept"), col("node"))
        neighbor_stats = flagged_edges.groupBy("id").agg(
            count("*").alias("near_titles"),
            F.min(kept_neighbor).alias("keeper"),
            min_by("distance", kept_neighbor).alias("away"),
        )
        duplicate_titles = self.titles.join(neighbor_stats, "id", "left").filter(
            "copies > 1 OR near_titles > 0"
        )
        return materialize(
            duplicate_titles.withColumnsRenamed({"text": "title", "id": "first"})
        )

    def verdicts(self) -> DataFrame:
        """Deduplicate articles in ``doc_id`` order, keeping each unless its title is a near-duplicate of a kept one.

        ``kept_doc_id`` is the article's own id if it is kept, which untitled articles always are. Otherwise it is the
        lowest matching kept id, with the title ``distance``. ``near_titles`` counts the other near-duplicate titles.
        """
        documents = skew_aware_join(
            self.articles.select("doc_id", "title"),
            self._fates(),
            "title",
            "left",
            salt_by="doc_id",
        )
        kept_doc_id = coalesce("keeper", "first", "doc_id")
        distance = when(kept_doc_id != col("doc_id"), coalesce("away", lit(0.0)))
        resolved = documents.select(
            "doc_id",
            kept_doc_id.alias("kept_doc_id"),
            distance.alias("distance"),
            "near_titles",
        )
        return resolved.fillna(0, "near_titles")


def _find_two_nearest_articles(
    titles: DataFrame, articles: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find two ``nearest`` articles with distinct ids per materialized ``(id, text)`` title, in case one is a self-match."""
    title_docs = (
        articles.filter(col("title") != "")
        .groupBy("title", "id")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    first_two_docs = materialize(
        top_n_per_group(title_docs, ["title"], [asc("doc_id")], 2)
    )
    archived_titles = (
        first_two_docs.filter("rank = 1").select("doc_id", "title").toDF("id", "text")
    )
    pairs = near_pairs_across(titles, archived_titles, threshold_pct).select(
        "text_a", "text_b", "distance"
    )
    candidates = skew_aware_join(
        materialize(pairs.toDF("own", "title", "distance")),
        first_two_docs,
        "title",
        salt_by="own",
    )
    nearest_per_id = candidates.groupBy("own", "id").agg(
        F.min(struct("distance", "doc_id", "id")).alias("article")
    )
    nearest_two = top_n_per_group(nearest_per_id, ["own"], [asc("article")], 2)
    return nearest_two.groupBy(col("own").alias("title")).agg(
        collect_in_order("rank", "article").alias("nearest")
    )


def detect_reprints(
    changes: DataFrame, articles: DataFrame, threshold_pct: int = REPRINT_THRESHOLD_PCT
) -> DataFrame:
    """Match each distinct valid upsert to the archived article it duplicates.

    Returns ``(change_id, id, title, doc_id, distance)``. The match is the article with the smallest title distance
    below the threshold, with ties broken by lowest ``doc_id``. Articles with the upsert's own ``id`` are excluded to
    avoid self-matches; those with a null id are not. The last two columns are null if there is no match or no title.
    """
    upserts = materialize(
        changes.filter(is_upsert()).select("change_id", "id", "title").distinct()
    )
    titles = materialize(
        upserts.groupBy(col("title").alias("text")).agg(F.min("change_id").alias("id"))
    )
    nearest = materialize(_find_two_nearest_articles(titles, articles, threshold_pct))
    best_match = get(
        F.filter("nearest", lambda article: ~article["id"].eqNullSafe(col("id"))), 0
    )
    with_matches = skew_aware_join(
        upserts, nearest, "title", "left", salt_by="change_id"
    ).withColumn("repeated", best_match)
    return with_matches.select(
        "change_id", "id", "title", "repeated.doc_id", "repeated.distance"
    )
