"""Predict an article's section from its text with a nearest-centroid classifier."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, when

from newsieve.functions.articles import section
from newsieve.functions.text import Analyzer
from newsieve.functions.weighting import SCORE_DECIMALS
from newsieve.learning.term_matrix import MatrixBlock, term_matrix
from newsieve.learning.vectors import compute_unit_centroids, build_document_vectors
from newsieve.operators.corpus import Corpus, count_terms, extract_scored_texts
from newsieve.scale.scratch import materialize


def _nearest_sections(block: MatrixBlock, sections: pa.Table) -> pa.Table:
    """Return the ``nearest`` section for each document that shares a term with one. Ties break by label order."""
    labels = pc.unique(sections["label"]).sort()
    best_scores = np.full(len(block.doc_ids), -1.0)
    best_idx = np.zeros(len(block.doc_ids), np.intp)
    for label_idx, label in enumerate(labels):
        cosines = block.row_sums(
            block.per_term(sections.filter(pc.equal(sections["label"], label)), "pull")
        )
        scores = np.rint(cosines * 10.0**SCORE_DECIMALS)
        is_better = (cosines > 0) & (scores > best_scores)
        best_scores[is_better], best_idx[is_better] = scores[is_better], label_idx
    return pa.table(
        {
            "doc_id": block.doc_ids.filter(best_scores >= 0),
            "nearest": labels.take(best_idx[best_scores >= 0]),
        }
    )


def predict_sections(
    articles: DataFrame, analyzer: Analyzer, test_modulus: int = 5
) -> DataFrame:
    """Return each article's kicker as ``label``, its ``split``, and the section ``predicted`` from its scored text.

    Labelled articles whose ``doc_id`` is divisible by ``test_modulus`` are held out, including from the idf
    statistics. Each article is assigned the section whose centroid has the highest cosine similarity, or the most
    frequent section if it shares no term with any centroid.
    """
    is_held_out = col("doc_id") % test_modulus == 0
    split = (
        when(isnull("label"), "unlabelled").when(is_held_out, "test").otherwise("train")
    )
    texts = extract_scored_texts(
        articles.withColumn("label", section()), "doc_id", "label"
    )
    corpus = Corpus.of_documents(
        materialize(count_terms(texts, analyzer)).withColumn("split", split)
    )
    train_docs = corpus.documents.filter(col("split") == "train")

    vectors = build_document_vectors(
        replace(corpus, statistics=Corpus.of_documents(train_docs).statistics)
    )
    centroids = compute_unit_centroids(
        vectors.join(train_docs.select("doc_id", "label"), "doc_id"), "label"
    )
    with term_matrix(vectors) as matrix:
        nearest = materialize(
            matrix.per_document(centroids, _nearest_sections, "nearest string")
        )

    most_frequent_label = (
        train_docs.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .select("label")
        .limit(1)
    )
    classified = corpus.documents.join(nearest, "doc_id", "left")
    return classified.select(
        "doc_id",
        "label",
        "split",
        coalesce("nearest", most_frequent_label.scalar()).alias("predicted"),
    )
