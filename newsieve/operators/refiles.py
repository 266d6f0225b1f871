"""Detect refiles: articles by one author, at most a day apart, whose titles the redundancy filter treats as duplicates.

At a distance threshold of 0.5, no signature can prune title pairs without false negatives, so titles must be compared
directly. Blocking limits the comparisons to distinct titles from the same author and two adjacent days whose dates and
lengths allow a match. A high-volume author's days are split into blocks (strips) and the block pairs (tiles) are
distributed across tasks. A cheap prefilter then leaves only a few pairs for the edit distance computation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    min_by,
    struct,
    transform,
    when,
    xxhash64,
)

from newsieve.functions.distance import redundant, title_distance
from newsieve.functions.screening import Fields, find_candidate_pairs
from newsieve.functions.time import MILLIS_PER_DAY, period_index
from newsieve.scale.components import connected_components
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import add_row_numbers
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import spread, repartition_for_compute
from newsieve.scale.tiles import STRIP_ROWS

_DAY_KEYS = ["author", "day"]
_VERSION_KEYS = [*_DAY_KEYS, "title"]
_WINDOW_KEYS = ["author", "window"]  # A window spans two consecutive days
_HUBS_PER_WINDOW = 8


def _select_filings(articles: DataFrame) -> DataFrame:
    valid_articles = articles.filter(
        (col("author") != "") & (col("title") != "") & col("published_date").isNotNull()
    )
    day = period_index(col("published_date"), MILLIS_PER_DAY).alias("day")
    return valid_articles.select("doc_id", "author", day, "title", "published_date")


def _group_into_versions(filings: DataFrame) -> DataFrame:
    """Materialize one version row per author, day and title. All articles in a version are refiles of each other."""
    versions = filings.groupBy(*_VERSION_KEYS).agg(
        F.min("doc_id").alias("version"),
        count("*").alias("filings"),
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
    )
    return materialize(versions.withColumn("family", lit("")))


def _map_versions_to_articles(filings: DataFrame, versions: DataFrame) -> DataFrame:
    with_versions = skew_aware_join(
        filings,
        versions.select(*_VERSION_KEYS, "version"),
        _VERSION_KEYS,
        salt_by="doc_id",
    )
    return with_versions.select("version", "doc_id", "published_date")


def _explode_windows(versions: DataFrame) -> DataFrame:
    return versions.withColumn("window", explode(array(col("day") - 1, "day")))


def _hub_links(versions: DataFrame) -> DataFrame:
    """Return ``(a, b)`` edges from the versions in each large window to matching hubs, a few versions sampled by hash."""
    windowed = _explode_windows(versions)
    version = struct("version", "title", "first_date")
    hub_samples = array(
        *(
            min_by(version, xxhash64("version", lit(seed)))
            for seed in range(_HUBS_PER_WINDOW)
        )
    )
    large_windows = (
        windowed.groupBy(*_WINDOW_KEYS).count().filter(col("count") > STRIP_ROWS)
    )
    large_window_rows = skew_aware_join(
        windowed,
        materialize(large_windows),
        _WINDOW_KEYS,
        "left_semi",
        salt_by="version",
    )
    hubs = materialize(
        large_window_rows.groupBy(*_WINDOW_KEYS).agg(
            explode(array_distinct(hub_samples)).alias("hub")
        )
    )
    within_one_day = F.abs(col("first_date") - col("hub.first_date")) <= MILLIS_PER_DAY
    pairs = skew_aware_join(spread(windowed), hubs, _WINDOW_KEYS, salt_by="version")
    matches = pairs.filter(within_one_day & redundant(col("title"), col("hub.title")))
    return matches.select(*_WINDOW_KEYS, "version", "hub.version").toDF(
        *_WINDOW_KEYS, "a", "b"
    )


def _find_large_families(edges: DataFrame) -> DataFrame:
    """Return ``(version, family)`` for connected components of the materialized edges larger than ``STRIP_ROWS``."""
    components = materialize(
        connected_components(edges.orderBy(*_WINDOW_KEYS, "a"))
    ).toDF("version", "family")
    large_families = (
        components.groupBy("family").count().filter(col("count") > STRIP_ROWS)
    )
    return skew_aware_join(
        components,
        materialize(large_families),
        "family",
        "left_semi",
        salt_by="version",
    )


def _build_strips(versions: DataFrame) -> DataFrame:
    """Materialize strips of at most ``STRIP_ROWS`` versions per author and day, with their date and length ranges.

    Large days are split by family, quarter of the day and title length to keep those ranges narrow.
    """
    large_days = materialize(
        versions.groupBy(*_DAY_KEYS).count().filter(col("count") > STRIP_ROWS)
    )
    assigned = skew_aware_join(
        versions, large_days, _DAY_KEYS, "left_anti", salt_by="version"
    ).withColumn("strip", lit(0))
    if not large_days.isEmpty():
        sort_cols = [
            period_index(col("first_date"), MILLIS_PER_DAY // 4),
            length("title"),
            col("version"),
        ]
        large_day_rows = skew_aware_join(
            versions, large_days, _DAY_KEYS, "left_semi", salt_by="version"
        )
        numbered = add_row_numbers(
            large_day_rows, [*_DAY_KEYS, "family"], sort_cols, "strip"
        )
        assigned = assigned.unionByName(
            numbered.withColumn("strip", ceil(col("strip") / STRIP_ROWS))
        )
    strips = assigned.groupBy(*_DAY_KEYS, "family", "strip").agg(
        F.min("version").alias("name"),
        collect_list(struct("version", "title", "first_date", "last_date")).alias(
            "members"
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min(length("title")).alias("shortest"),
        F.max(length("title")).alias("longest"),
        count("*").alias("size"),
    )
    return materialize(strips)


def _build_candidate_tiles(strips: DataFrame) -> DataFrame:
    """Return the strip pairs ``(a, b)``, including self-pairs, whose families, dates and lengths allow a match."""
    metadata = struct(*strips.drop("members").columns)
    a = col("a")
    b = col("b")
    days = explode(array("day", col("day") + 1))
    earlier_strips = strips.select(
        "author", days.alias("day"), "name", metadata.alias("a")
    )
    pairs = skew_aware_join(
        earlier_strips,
        strips.select(*_DAY_KEYS, metadata.alias("b")),
        _DAY_KEYS,
        salt_by="name",
    )
    is_canonical = (
        (a["day"] < b["day"])
        | (a["name"] < b["name"])
        | ((a["name"] == b["name"]) & (a["size"] > 1))
    )
    no_shared_family = (a["family"] == "") | (a["family"] != b["family"])
    within_one_day = (
        greatest(a["first_date"] - b["last_date"], b["first_date"] - a["last_date"])
        <= MILLIS_PER_DAY
    )
    similar_length = (2 * a["longest"] > b["shortest"]) & (
        2 * b["longest"] > a["shortest"]
    )
    return pairs.filter(
        is_canonical & no_shared_family & within_one_day & similar_length
    ).select("a", "b")


def _match_versions(versions: DataFrame) -> DataFrame:
    """Return version pairs ``(a, b)`` with no shared ``family``, redundant titles and articles at most a day apart."""

    def is_eligible_pair(a: Fields, b: Fields) -> np.ndarray:
        sides_compatible = a["side"] + b["side"] == 0
        return sides_compatible & (
            np.maximum(
                a["first_date"] - b["last_date"], b["first_date"] - a["last_date"]
            )
            <= MILLIS_PER_DAY
        )

    def tag_side(members_col: str, side: int) -> Column:
        return transform(
            members_col, lambda member: member.withField("side", lit(side))
        )

    strips = _build_strips(versions)
    tiles = materialize(
        _build_candidate_tiles(strips)
        .select("a.author", "a.day", "a.name", "b.name")
        .toDF(*_WINDOW_KEYS, "a", "b")
    )
    for join_key, salt_col in ("ab", "ba"):
        tiles = skew_aware_join(
            tiles,
            strips.select("name", "members").toDF(join_key, f"of_{join_key}"),
            join_key,
            salt_by=salt_col,
        )
    combined_members = concat(tag_side("of_a", 1), tag_side("of_b", -1))
    members = when(col("a") == col("b"), tag_side("of_a", 0)).otherwise(
        combined_members
    )
    tile_members = repartition_for_compute(tiles, "a", "b").select(
        *_WINDOW_KEYS, members.alias("members")
    )
    candidates = tile_members.select(
        "*", inline_outer(find_candidate_pairs("members", is_eligible_pair))
    )
    pairs = candidates.select(
        *_WINDOW_KEYS, *(get("members", col(side)).alias(side) for side in "ab")
    )
    return pairs.filter(redundant(col("a.title"), col("b.title")))


def find_refiled_pairs(articles: DataFrame) -> DataFrame:
    """Return every pair ``doc_a < doc_b`` of refiled articles, with their title ``distance`` and ``gap_ms``."""
    filings = _select_filings(articles)
    versions = _group_into_versions(filings)
    distance = title_distance(col("a.title"), col("b.title"))
    cross_version_edges = _match_versions(versions).select(
        "a.version", "b.version", distance
    )
    self_edges = versions.filter(col("filings") > 1).select(
        "version", "version", lit(0.0)
    )
    edges = materialize(
        cross_version_edges.union(self_edges).toDF("version", "other", "distance")
    )

    members = materialize(_map_versions_to_articles(filings, versions))
    other_members = members.toDF("other", "other_doc_id", "other_date")
    pairs = skew_aware_join(
        skew_aware_join(members, edges, "version", salt_by="doc_id"),
        other_members,
        "other",
        salt_by="doc_id",
    )
    gap_ms = F.abs(col("published_date") - col("other_date"))
    is_canonical = (col("version") != col("other")) | (
        col("doc_id") < col("other_doc_id")
    )
    return pairs.filter(is_canonical & (gap_ms <= MILLIS_PER_DAY)).select(
        least("doc_id", "other_doc_id").alias("doc_a"),
        greatest("doc_id", "other_doc_id").alias("doc_b"),
        "distance",
        gap_ms.alias("gap_ms"),
    )


def _spanning_links(versions: DataFrame) -> DataFrame:
    """Return enough ``(a, b)`` edges to connect every refile chain.

    A developing story can have thousands of near-duplicates that all match each other. A few hubs first connect them
    into one component (a family), whose members are then compared only with versions outside it.
    """
    hub_edges = materialize(_hub_links(versions))
    if not hub_edges.isEmpty():
        with_families = versions.drop("family").join(
            _find_large_families(hub_edges), "version", "left"
        )
        versions = materialize(
            with_families.withColumn("family", concat_ws("", "family"))
        )
    return hub_edges.union(
        _match_versions(versions).select(*_WINDOW_KEYS, "a.version", "b.version")
    )


def find_refile_chains(articles: DataFrame) -> DataFrame:
    """Return each article's refile chain: ``chain_id`` (its lowest ``doc_id``), ``chain_size`` and ``latest_doc_id``.

    Connected components are computed over versions, so exact duplicates of a title are never expanded into pairs.
    """
    filings = _select_filings(articles)
    versions = _group_into_versions(filings)
    edges = materialize(_spanning_links(versions)).orderBy(*_WINDOW_KEYS, "a")
    components = materialize(connected_components(edges)).toDF("version", "component")

    with_components = skew_aware_join(
        _map_versions_to_articles(filings, versions),
        components,
        "version",
        "left",
        salt_by="doc_id",
    )
    members = materialize(
        with_components.withColumn("chain_id", coalesce("component", "version"))
    )
    latest_doc_id = F.max(struct("published_date", "doc_id"))["doc_id"]
    chain_stats = members.groupBy("chain_id").agg(
        count("*").alias("chain_size"), latest_doc_id.alias("latest_doc_id")
    )
    chain_members = skew_aware_join(
        members,
        materialize(chain_stats.filter("chain_size > 1")),
        "chain_id",
        salt_by="doc_id",
    )
    return articles.join(chain_members, "doc_id", "left").select(
        "doc_id",
        coalesce("chain_id", "doc_id").alias("chain_id"),
        coalesce("chain_size", lit(1)).alias("chain_size"),
        coalesce("latest_doc_id", "doc_id").alias("latest_doc_id"),
    )
