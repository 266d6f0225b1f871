"""Searches with alternative scopes: by passage, source, text depth or date range, and before and after an update."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    create_map,
    explode,
    lit,
    posexplode,
    timestamp_millis,
    unix_millis,
)

from newsieve.functions.articles import paragraphs, scored_text
from newsieve.functions.text import Analyzer
from newsieve.functions.weighting import score_level
from newsieve.operators.changes import (
    apply_latest_changes,
    extract_change_texts,
    build_base_snapshot,
    get_latest_changes,
)
from newsieve.operators.corpus import Corpus, count_terms, extract_scored_texts
from newsieve.operators.presentation import compare_rankings
from newsieve.operators.queries import collect_terms_if_small, explode_query_terms
from newsieve.operators.scoring import Scorer, hit_order
from newsieve.operators.search import RESULTS_PER_QUERY, Search
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import run_concurrently, materialize
from newsieve.scale.sizing import spread


def _build_text_scorer(
    texts: DataFrame, queries: DataFrame, analyzer: Analyzer, *scope: str
) -> Scorer:
    """Build a scorer that treats each row of ``texts`` as a document and each ``scope`` value as a separate corpus."""
    documents = materialize(
        count_terms(texts, analyzer, collect_terms_if_small(queries))
    )
    return Scorer.of(
        Corpus.of_documents(documents, *scope), explode_query_terms(queries)
    )


def rank_by_best_passage(
    articles: DataFrame,
    queries: DataFrame,
    analyzer: Analyzer,
    limit: int = RESULTS_PER_QUERY,
) -> DataFrame:
    """Rank articles by their highest-scoring paragraph, scoring every paragraph in the corpus as a document."""
    bodies = spread(articles.select("doc_id", paragraphs().alias("paragraphs")))
    passages = bodies.select("doc_id", posexplode("paragraphs").alias("at", "text"))
    hits = _build_text_scorer(passages, queries, analyzer).hits(carry=["at"])
    best_passages = top_n_per_group(
        hits, ["query_id", "doc_id"], [score_level().desc(), asc("at")], 1, rank="_best"
    )
    ranked = top_n_per_group(best_passages, ["query_id"], hit_order(), limit)
    return ranked.select(
        "query_id", "rank", "doc_id", "score", (col("at") + 1).alias("paragraph_no")
    )


def hits_per_source(
    articles: DataFrame,
    queries: DataFrame,
    analyzer: Analyzer,
    limit: int = RESULTS_PER_QUERY,
) -> DataFrame:
    """Return the top hits per source, scored with that source's statistics. Articles with a null source are skipped."""
    texts = extract_scored_texts(
        articles.filter(col("source").isNotNull()), "source", "doc_id"
    )
    hits = _build_text_scorer(texts, queries, analyzer, "source").top_hits(limit)
    return hits.select("source", "query_id", "rank", "doc_id", "score")


def hits_by_depth(
    articles: DataFrame,
    queries: DataFrame,
    analyzer: Analyzer,
    depths: Sequence[int | None],
    limit: int = RESULTS_PER_QUERY,
) -> DataFrame:
    """Return the top hits per depth, which is the number of paragraphs scored with the title (None for all)."""
    labelled_texts = [
        (lit("all" if depth is None else str(depth)), scored_text(depth))
        for depth in depths
    ]
    variants = explode(
        create_map(*(column for pair in labelled_texts for column in pair))
    ).alias("depth", "text")
    scorer = _build_text_scorer(
        spread(articles.select("doc_id", variants)), queries, analyzer, "depth"
    )
    return scorer.top_hits_with_total(limit).select(
        "depth", "query_id", "rank", "doc_id", "score", "total_hits"
    )


def results_in_period(
    articles: DataFrame,
    queries: DataFrame,
    analyzer: Analyzer,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return deduplicated hits published in ``[start, end)``, scored with statistics from the whole corpus."""
    corpus = Corpus.of_articles(
        articles,
        analyzer,
        collect_terms_if_small(queries),
        carry=["id", "title", "published_date"],
    )
    date = col("published_date")
    in_period = (date >= unix_millis(lit(start))) & (date < unix_millis(lit(end)))
    results = Search(corpus.findable_where(in_period), queries).distinct_hits()
    dates = corpus.documents.filter(in_period).select(
        "doc_id", timestamp_millis(date).alias("published_at")
    )
    return results.join(dates, "doc_id").select(
        "query_id", "rank", "doc_id", "score", "published_at"
    )


def compute_ranking_drift(
    articles: DataFrame,
    changes: DataFrame,
    queries: DataFrame,
    analyzer: Analyzer,
    limit: int = RESULTS_PER_QUERY,
) -> DataFrame:
    """Compare each query's top hits by article ``id`` before and after the changes. No article is analysed twice."""
    spark = articles.sparkSession
    vocabulary = collect_terms_if_small(queries)

    def materialize_counts(texts: DataFrame) -> DataFrame:
        return materialize(count_terms(texts, analyzer, vocabulary))

    def rank_snapshot(documents: DataFrame, suffix: str) -> tuple[DataFrame, str, str]:
        scorer = Scorer.of(
            Corpus.of_documents(materialize(documents)),
            explode_query_terms(queries),
            document="id",
        )
        return scorer.top_hits(limit), f"rank_{suffix}", f"score_{suffix}"

    before, latest_changes = run_concurrently(
        spark,
        lambda: materialize(
            build_base_snapshot(
                materialize_counts(extract_scored_texts(articles, "doc_id", "id"))
            )
        ),
        lambda: materialize_counts(get_latest_changes(extract_change_texts(changes))),
    )
    after = apply_latest_changes(before, latest_changes)
    return compare_rankings(
        "id",
        run_concurrently(
            spark,
            partial(rank_snapshot, before, "before"),
            partial(rank_snapshot, after, "after"),
        ),
    )
