"""Reference implementations of the reports that use relevance judgments."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import fmean, stdev

import numpy as np

from tests.brute_force.model import rank_by_score
from tests.brute_force.variants import pooled_ranks


def evaluate_rankings(m):
    for q, results in m.results.items():
        grades, doc_ids = m.grades[q], [doc_id for _, doc_id, _ in results]
        relevant_ranks = [rank for rank, doc_id, _ in results if grades.get(doc_id)]
        counts = sum(grade > 0 for grade in grades.values()), sum(
            doc_id in grades for doc_id in doc_ids
        )
        yield q, *counts, len(relevant_ranks) / 10, (
            1 / relevant_ranks[0] if relevant_ranks else 0.0
        ), m.ndcg(q, doc_ids)


def judgment_pool(m):
    for q in m.queries:
        for doc_id, (dph_rank, bm25_rank) in pooled_ranks(m, q, 20).items():
            if doc_id not in m.grades[q]:
                found_by = (
                    "both" if dph_rank and bm25_rank else "dph" if dph_rank else "bm25"
                )
                yield q, doc_id, found_by, min(
                    filter(None, (dph_rank, bm25_rank))
                ), m.titles[doc_id]


def tune_bm25(m):
    judged_queries = [q for q, grades in m.grades.items() if any(grades.values())]

    def mean_ndcg(k1, b):
        values = [
            m.ndcg(
                q,
                [
                    doc_id
                    for doc_id, _ in rank_by_score(m.corpus.bm25(m.queries[q], k1, b))
                ],
            )
            for q in judged_queries
        ]
        return fmean(values) if values else None

    means = {
        params: mean_ndcg(*params)
        for params in product((0.6, 1.2, 1.8), (0.25, 0.5, 0.75, 1.0))
    }
    best_params = max(means, key=lambda params: round(means[params] or 0, 9))
    return [
        (i, *params, len(judged_queries), mean, params == best_params)
        for i, (params, mean) in enumerate(means.items(), 1)
    ]


def assessor_agreement(m):
    valid = [
        row
        for row in m.table("judgments")
        if row["grade"] in (0, 1, 2, 3) and row["assessor"] is not None
    ]
    latest_grades = defaultdict(dict)
    for row in sorted(valid, key=lambda row: row["judgment_id"]):
        latest_grades[row["query_id"], row["doc_id"]][row["assessor"]] = row["grade"]
    for assessor in {row["assessor"] for row in valid}:
        judged = [grades for grades in latest_grades.values() if assessor in grades]
        grade_pairs = [
            (grades[assessor], grade)
            for grades in judged
            for other, grade in grades.items()
            if other != assessor
        ]
        if not grade_pairs:
            yield assessor, len(judged), 0, None, None, None
            continue
        own_counts, peer_counts = map(Counter, zip(*grade_pairs))
        agreement = fmean(a == b for a, b in grade_pairs)
        chance = (
            sum(own_counts[g] * peer_counts[g] for g in own_counts)
            / len(grade_pairs) ** 2
        )
        kappa = None if chance == 1 else round((agreement - chance) / (1 - chance), 9)
        yield assessor, len(judged), len(grade_pairs), agreement, fmean(
            a - b for a, b in grade_pairs
        ), kappa


def student_t_p_value(t, dof):
    """Return the two-sided p-value by integrating the density over the angle atan(t / sqrt(dof))."""
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def integrate_tail(start):
        half_width = (math.pi / 2 - start) / 2
        return half_width * float(
            weights @ np.cos(start + half_width * (nodes + 1)) ** (dof - 1)
        )

    return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)


def ranker_significance(m):
    rankers = {
        "bm25": m.corpus.bm25,
        "observed": m.observed_hits(m.articles),
        "standard": m.corpus.hits,
    }
    relevant = {
        q: {doc_id for doc_id, grade in grades.items() if grade}
        for q, grades in m.grades.items()
    }

    def average_precision(ranker, q):
        ranks = [
            rank
            for rank, (doc_id, _) in enumerate(rank_by_score(ranker(m.queries[q])), 1)
            if doc_id in relevant[q]
        ]
        return sum(
            num_relevant / rank for num_relevant, rank in enumerate(ranks, 1)
        ) / len(relevant[q])

    ap_scores = {
        name: [average_precision(ranker, q) for q in relevant if relevant[q]]
        for name, ranker in rankers.items()
    }
    for a, b in combinations(rankers, 2):
        diffs = [round(x - y, 9) for x, y in zip(ap_scores[a], ap_scores[b])]
        t = (
            fmean(diffs) / stdev(diffs) * math.sqrt(len(diffs))
            if len(set(diffs)) > 1
            else None
        )
        means = (fmean(ap_scores[name]) if diffs else None for name in (a, b))
        wins = sum(diff > 0 for diff in diffs)
        losses = sum(diff < 0 for diff in diffs)
        yield a, b, len(diffs), *means, wins, losses, t, (
            None if t is None else student_t_p_value(t, len(diffs) - 1)
        )
