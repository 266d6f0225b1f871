"""Remove near-duplicate articles from a corpus before indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsieve.operators.reprints import REPRINT_THRESHOLD_PCT, Reprints
from newsieve.scale.joins import broadcast_if_small
from newsieve.scale.scratch import run_concurrently, materialize
from newsieve.sources.files import Location
from newsieve.sources.tables import write_table


def deduplicate_corpus(
    articles: DataFrame, output: Location, threshold_pct: int = REPRINT_THRESHOLD_PCT
) -> DataFrame:
    """Write three tables to ``output``: ``pairs`` (near-duplicate titles), ``verdicts`` (the keep or drop decision for
    each article) and ``articles`` (the deduplicated corpus, ready for indexing). Return ``verdicts``.
    """
    reprints = Reprints.of(articles, threshold_pct)
    _, verdicts = run_concurrently(
        articles.sparkSession,
        lambda: write_table(reprints.pairs, f"{output}/pairs"),
        lambda: write_table(reprints.verdicts(), f"{output}/verdicts"),
    )
    duplicate_ids = materialize(
        verdicts.filter("kept_doc_id <> doc_id").select("doc_id")
    )
    write_table(
        articles.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti"),
        f"{output}/articles",
    )
    return verdicts
