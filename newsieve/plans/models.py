"""Reports that train models on the corpus or on relevance judgments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsieve.learning.clusters import cluster_documents
from newsieve.learning.relevance import cross_val_predict_grades, add_pair_features
from newsieve.learning.sections import predict_sections
from newsieve.learning.semantics import SemanticSpace
from newsieve.operators.corpus import Corpus
from newsieve.operators.evaluation import graded_pairs
from newsieve.operators.queries import count_query_term_uses
from newsieve.plans.setup import build_full_vocabulary_search
from newsieve.sources.tables import Archive


def learn_to_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graded query-document pair with its DPH score and predicted grade, cross-validated by query."""
    archive = Archive(spark, data_dir)
    search = build_full_vocabulary_search(archive, carry=["title"])
    examples = add_pair_features(
        search, graded_pairs(archive.judgments, search), archive.analyzer
    )
    return cross_val_predict_grades(examples).select(
        "query_id", "doc_id", "fold", "grade", "dph", "prediction"
    )


def classify_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a section for every article to support section filters, training on articles that have a kicker."""
    archive = Archive(spark, data_dir)
    return predict_sections(archive.articles, archive.analyzer)


def cluster_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into twelve topic clusters, for browsing or for partitioning an index by topic."""
    archive = Archive(spark, data_dir)
    return cluster_documents(
        Corpus.of_articles(archive.articles, archive.analyzer, carry=())
    )


def learn_related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most semantically similar terms for each query term in the corpus, as candidate synonyms."""
    search = build_full_vocabulary_search(Archive(spark, data_dir), carry=())
    return SemanticSpace.learn(search.corpus).related_terms(
        count_query_term_uses(search.queries)
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most semantically similar articles for each query, even if they contain none of its terms."""
    search = build_full_vocabulary_search(Archive(spark, data_dir), carry=())
    return SemanticSpace.learn(search.corpus).search(search.queries)
