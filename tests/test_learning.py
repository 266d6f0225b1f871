"""Tests for the ML reports: quality on held-out labels and output invariants."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations
from statistics import fmean, pvariance

import numpy as np
import pytest

from newsieve import Analyzer, Archive, Corpus, analyze_queries, schemas
from newsieve.learning.clusters import ClusterConvergenceError, cluster_documents
from newsieve.learning.neighbours import nearest
from newsieve.learning.relevance import cross_val_predict_grades
from newsieve.learning.semantics import SemanticSpace
from newsieve.plans import models as plans
from tests.awkward_archive import write_archive
from tests.brute_force.model import ReferenceModel, group_by, rank_by_score, scored_text
from tests.support import article, assert_rows, measured_work


@pytest.fixture
def large(models):
    """Return the reference model for an archive with enough articles to train on."""
    return models("sf0.01")


def _labels(model):
    def iter_kickers(article):
        return (
            block["kicker"]
            for block in article["contents"] or []
            if block and block["kicker"]
        )

    return {
        article["doc_id"]: next(iter_kickers(article), None)
        for article in model.articles
    }


def _duplicate_texts_agree(model, values_by_doc):
    groups = group_by(model.articles, scored_text).values()
    return all(
        len({values_by_doc[article["doc_id"]] for article in group}) == 1
        for group in groups
    )


def test_section_classifier_covers_every_article(spark, model):
    rows = plans.classify_sections(spark, model.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(_labels(model).items())
    train_labels = {row.label for row in rows if row.split == "train"} or {None}
    for doc_id, label, split, predicted in rows:
        assert split == (
            "unlabelled" if label is None else "train" if doc_id % 5 else "test"
        )
        assert predicted in train_labels
    assert _duplicate_texts_agree(model, {row.doc_id: row.predicted for row in rows})


def test_section_classifier_beats_majority_baseline_on_test_split(spark, large):
    splits = group_by(
        plans.classify_sections(spark, large.folder).collect(), lambda row: row.split
    )
    [(majority_label, _)] = Counter(row.label for row in splits["train"]).most_common(1)
    accuracy = fmean(row.predicted == row.label for row in splits["test"])
    assert (
        accuracy >= fmean(row.label == majority_label for row in splits["test"]) + 0.5
    )


def _check_clusters(rows, model):
    corpus, clusters = model.corpus, dict(rows)
    assert sorted(doc_id for doc_id, _ in rows) == sorted(model.by_doc)
    assert all(
        (cluster is None) == (not corpus.terms[doc_id]) for doc_id, cluster in rows
    )
    assert _duplicate_texts_agree(model, clusters)

    sizes = Counter(cluster for cluster in clusters.values() if cluster is not None)
    vectors, centroids = {}, defaultdict(Counter)
    for doc_id, terms in corpus.terms.items():
        if terms:
            tfidf = {
                t: tf * math.log((corpus.size + 1) / len(corpus.holding(t)))
                for t, tf in Counter(terms).items()
            }
            vectors[doc_id] = {
                term: weight / math.hypot(*tfidf.values())
                for term, weight in tfidf.items()
            }
            centroids[clusters[doc_id]].update(
                {t: w / sizes[clusters[doc_id]] for t, w in vectors[doc_id].items()}
            )
    squared_norms = {
        cluster: sum(weight**2 for weight in centroid.values())
        for cluster, centroid in centroids.items()
    }
    converged_count = 0
    for doc_id, vector in vectors.items():
        distances = {
            c: squared_norms[c] - 2 * sum(w * centroid[t] for t, w in vector.items())
            for c, centroid in centroids.items()
        }
        converged_count += distances[clusters[doc_id]] <= min(distances.values()) + 1e-7
    assert converged_count >= 0.9 * len(vectors)
    assert set(sizes) <= set(range(12))
    return sizes


def test_documents_are_assigned_to_nearest_centroid(spark, model):
    _check_clusters(plans.cluster_articles(spark, model.folder).collect(), model)


def test_clusters_are_non_empty_and_align_with_sections(spark, large):
    rows = plans.cluster_articles(spark, large.folder).collect()
    sizes = _check_clusters(rows, large)
    assert len(sizes) == 12 and max(sizes.values()) <= 0.75 * sizes.total()

    labels = _labels(large)
    labelled = [(cluster, labels[doc_id]) for doc_id, cluster in rows if labels[doc_id]]
    majority_total = sum(
        max(Counter(group).values())
        for group in group_by(labelled, lambda pair: pair[0]).values()
    )
    assert majority_total > 1.5 * max(Counter(label for _, label in labelled).values())


def test_empty_clusters_are_reseeded(spark, tmp_path):
    """A third of the corpus is one repeated text and the rest is two narrow topics, so most initial clusters become empty."""
    rng = random.Random(15)
    topics = [["oak", "elm", "ash"], ["cod", "eel", "ray"]]
    texts = ["morning briefing"] * 300
    texts += [
        " ".join(f"{word} " * rng.randint(20, 40) for word in topics[i % 2])
        for i in range(600)
    ]
    model = ReferenceModel(
        write_archive(
            tmp_path,
            {"articles": [article(i, None, text) for i, text in enumerate(texts)]},
        )
    )
    assert (
        len(
            _check_clusters(
                plans.cluster_articles(spark, model.folder).collect(), model
            )
        )
        == 12
    )


def test_clustering_raises_when_not_converged(spark, models):
    archive = Archive(spark, models("awkward").folder)
    with pytest.raises(ClusterConvergenceError):
        cluster_documents(
            Corpus.of_articles(archive.articles, archive.analyzer, carry=()),
            max_passes=1,
        )


def test_every_graded_pair_gets_a_prediction(spark, model):
    rows = plans.learn_to_rank(spark, model.folder).collect()
    expected = [
        (q, doc_id, q % 3, grade)
        for q, grades in model.grades.items()
        for doc_id, grade in grades.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    for row in rows:
        assert row.dph == pytest.approx(
            dict(model.hits[row.query_id]).get(row.doc_id, 0)
        )
        assert math.isfinite(row.prediction)


def test_learned_relevance_beats_dph_on_unseen_queries(spark, large):
    rows = plans.learn_to_rank(spark, large.folder).collect()

    def pairwise_accuracy(score_col):
        accuracies = []
        for group in group_by(rows, lambda row: row.query_id).values():
            score_pairs = [
                (a[score_col], b[score_col])
                for a, b in permutations(group, 2)
                if a.grade > b.grade
            ]
            if score_pairs:
                accuracies.append(
                    fmean(
                        0.5 if better == worse else better > worse
                        for better, worse in score_pairs
                    )
                )
        return fmean(accuracies)

    assert pairwise_accuracy("prediction") > pairwise_accuracy("dph") + 0.03
    assert fmean((row.prediction - row.grade) ** 2 for row in rows) < 0.7 * pvariance(
        row.grade for row in rows
    )


def test_cross_validation_does_not_leak_held_out_grades(stored):
    def predict(grade_in_fold_0):
        rows = [
            (n % 6, n, grade_in_fold_0 if n % 3 == 0 else n % 4, [1.0, n % 4 + n / 100])
            for n in range(60)
        ]
        examples_df = stored(
            rows, "query_id long, doc_id long, grade int, features array<double>"
        )
        return {
            row.doc_id: row.prediction
            for row in cross_val_predict_grades(examples_df).collect()
        }

    low, high = predict(0), predict(3)
    assert [low[n] == pytest.approx(high[n]) for n in range(60)] == [
        n % 3 == 0 for n in range(60)
    ]


def test_nearest_neighbours_are_exact_across_batches_and_blocks(
    stored, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr("newsieve.learning.neighbours._PROBES_PER_SCAN", 4)
    rng = random.Random(14)
    probes, items = (
        {i: rng.choices([-1.0, 0.5, 1.0], k=3) for i in rng.sample(range(999), n)}
        for n in (9, 200)
    )

    def cosine(a, b):
        return np.dot(a, b) / math.hypot(*a) / math.hypot(*b)

    expected = [
        (probe, item, score, rank)
        for probe, probe_vec in probes.items()
        for rank, (item, score) in enumerate(
            rank_by_score(
                {i: cosine(probe_vec, item_vec) for i, item_vec in items.items()}
            )[:3],
            1,
        )
    ]
    probes_df = stored(probes.items(), "probe long, vector array<double>")
    items_df = stored(items.items(), "item long, vector array<double>")
    assert_rows(nearest(probes_df, items_df, np.eye(3), 3), expected)


def _assert_rank_order(rows, key):
    for group in group_by(rows, lambda row: row[key]).values():
        ranks, _, scores = zip(*sorted(row[1:4] for row in group))
        assert ranks == tuple(range(1, len(ranks) + 1)) and len(ranks) <= 10
        assert len({row[2] for row in group}) == len(group)
        assert list(scores) == pytest.approx(sorted(scores, reverse=True))
        assert all(abs(score) <= 1 + 1e-6 for score in scores)


def test_related_terms_are_in_vocabulary_and_exclude_the_query_term(spark, model):
    rows = plans.learn_related_terms(spark, model.folder).collect()
    _assert_rank_order(rows, "term")
    query_terms = {term for terms in model.queries.values() for term in terms}
    for term, _, related, _ in rows:
        assert term in query_terms and related != term and model.corpus.holding(related)


def test_related_terms_belong_to_the_same_section(spark, large):
    labels = _labels(large)

    def majority_section(term):
        """Return the section with more than half of the term's labelled documents, or None."""
        sections = Counter(
            labels[doc_id] for doc_id in large.corpus.holding(term) if labels[doc_id]
        )
        return next(
            (
                section
                for section, count in sections.items()
                if count > sections.total() / 2
            ),
            None,
        )

    rows = plans.learn_related_terms(spark, large.folder).collect()
    topical_rows = [
        row
        for row in rows
        if len(large.corpus.holding(row.term)) >= 10 and majority_section(row.term)
    ]
    assert len(topical_rows) > 100
    assert (
        fmean(
            majority_section(row.related_term) == majority_section(row.term)
            for row in topical_rows
        )
        > 0.5
    )


def test_semantic_search_ranks_results_and_flags_lexical_hits(spark, model):
    rows = plans.semantic_search(spark, model.folder).collect()
    _assert_rank_order(rows, "query_id")
    assert {row.query_id for row in rows} == {
        query_id for query_id, hits in model.hits.items() if hits
    }
    assert all(
        row.hit == (row.doc_id in dict(model.hits[row.query_id])) for row in rows
    )


def test_every_term_has_an_embedding_and_rare_terms_are_searchable(
    stored, models, as_if_large
):
    articles = [*models("awkward").articles, article(999, "Zyzzyva quokka")]
    analyzer = Analyzer()
    corpus = Corpus.of_articles(stored(articles, schemas.ARTICLES), analyzer, carry=())
    space = SemanticSpace.learn(corpus)
    embedded_df = space.terms.filter("exists(vector, x -> x != 0)")
    assert_rows(embedded_df.select("term"), corpus.statistics.select("term").collect())
    results_df = space.search(
        analyze_queries(stored([(1, "quokka")], schemas.QUERY_LINES), analyzer)
    )
    assert results_df.filter("rank = 1").first().doc_id == 999


def test_semantic_search_has_ndcg_close_to_dph_and_finds_relevant_non_hits(
    spark, large
):
    rows = sorted(plans.semantic_search(spark, large.folder).collect())
    results_by_query = group_by(rows, lambda row: row.query_id)
    judged_queries = [
        query_id for query_id, grades in large.grades.items() if any(grades.values())
    ]
    semantic_ndcg = fmean(
        large.ndcg(q, [row.doc_id for row in results_by_query[q]])
        for q in judged_queries
    )
    lexical_ndcg = fmean(
        large.ndcg(q, [doc_id for doc_id, _ in large.hits[q]]) for q in judged_queries
    )
    assert semantic_ndcg > 0.9 * lexical_ndcg
    assert any(
        not row.hit and large.grades[row.query_id].get(row.doc_id) for row in rows
    )


def _shuffled_rows_per_posting(spark, folder, report):
    """Run a report on 600 synthetic articles across 12 topics and return the rows shuffled per posting."""
    rng = random.Random(16)
    word_sets = [
        {*range(i % 12 * 12, i % 12 * 12 + 70), *rng.sample(range(200), 40)}
        for i in range(600)
    ]
    articles = [
        article(i, None, " ".join(f"w{word}" for word in words))
        for i, words in enumerate(word_sets)
    ]
    for i, record in enumerate(articles):
        record["contents"].append({"type": "kicker", "kicker": f"Section {i % 12}"})
    archive = write_archive(
        folder, {"articles": articles, "query_lines": [(1, "w5 w6")]}
    )
    with measured_work(spark) as metrics:
        assert report(spark, archive).collect()
    return metrics.rows_shuffled / sum(map(len, word_sets))


def test_clustering_shuffles_fewer_rows_than_postings(spark, tmp_path, as_if_large):
    assert 0 < _shuffled_rows_per_posting(spark, tmp_path, plans.cluster_articles) < 1


def test_classification_shuffles_fewer_rows_than_postings(spark, tmp_path, as_if_large):
    assert 0 < _shuffled_rows_per_posting(spark, tmp_path, plans.classify_sections) < 1


def test_semantic_search_shuffles_fewer_rows_than_postings(
    spark, tmp_path, as_if_large
):
    assert 0 < _shuffled_rows_per_posting(spark, tmp_path, plans.semantic_search) < 1


def test_learning_related_terms_shuffles_fewer_rows_than_postings(
    spark, tmp_path, as_if_large
):
    assert (
        0 < _shuffled_rows_per_posting(spark, tmp_path, plans.learn_related_terms) < 1
    )
