"""Reference implementations of the search pipeline stages."""

from collections import Counter
from itertools import combinations, product

from tests.brute_force.model import first_copy_by_doc_id, walk
from tests.brute_force.text import distance, edits, redundant


def _uses(m):
    return Counter(term for terms in m.queries.values() for term in terms)


def parse_queries(m):
    return [
        (q, m.query_texts[q], terms, [terms.count(term) for term in terms])
        for q, terms in m.queries.items()
    ]


def substring_matches(m):
    query_terms = _uses(m)
    for article in m.articles:
        title_terms = m.terms(article["title"])
        for term in query_terms:
            if matches := [word for word in title_terms if term in word]:
                yield term, article["doc_id"], len(matches), matches.count(
                    term
                ), sorted(set(matches))


def query_term_frequencies(m):
    substring_counts = Counter()
    for term, _, count, *_ in substring_matches(m):
        substring_counts[term] += count
    for term, query_tf in _uses(m).items():
        yield term, query_tf, m.corpus.frequency[term], len(
            m.corpus.holding(term)
        ), substring_counts[term] * query_tf


def term_scores(m):
    for term in _uses(m):
        for doc_id, tf in m.corpus.holding(term).items():
            yield term, doc_id, tf, len(m.corpus.terms[doc_id]), m.corpus.frequency[
                term
            ], m.corpus.dph(term, doc_id)


def score_documents(m):
    for q, hits in m.hits.items():
        for rank, (doc_id, score) in enumerate(hits, 1):
            yield q, doc_id, sum(
                doc_id in m.corpus.holding(term) for term in set(m.queries[q])
            ), score, rank


def top_documents(m):
    for q, ranking in m.orders.items():
        for rank, (doc_id, score) in enumerate(ranking[:10], 1):
            yield q, rank, doc_id, score, doc_id in dict(m.hits[q])


def title_distances(m):
    for q, ranking in m.orders.items():
        for (rank_a, a), (rank_b, b) in combinations(
            enumerate((m.titles[doc_id] for doc_id, _ in ranking[:10]), 1), 2
        ):
            yield q, rank_a, rank_b, edits(a, b), distance(a, b), redundant(a, b)


def distinct_top_results(m):
    return [
        (q, *result, m.titles[result[1]])
        for q, results in m.results.items()
        for result in results
    ]


def explain_results(m):
    for q, results in m.results.items():
        for (rank, doc_id, _), (term, query_tf) in product(
            results, Counter(m.queries[q]).items()
        ):
            tf = m.corpus.holding(term).get(doc_id, 0)
            yield q, rank, doc_id, term, query_tf, tf, (
                query_tf * m.corpus.dph(term, doc_id) / len(m.queries[q]) if tf else 0.0
            )


def redundancy_audit(m):
    for q, ranking in m.orders.items():
        for position, doc_id, duplicate_of in walk(ranking, m.titles)[1]:
            yield q, doc_id, position, duplicate_of, distance(
                m.titles[doc_id], m.titles[duplicate_of]
            )


def redundancy_threshold_sweep(m):
    for threshold in (10, 30, 50, 70):
        for q, ranking in m.orders.items():
            for rank, (position, doc_id, _) in enumerate(
                walk(ranking, m.titles, threshold_pct=threshold)[0], 1
            ):
                yield threshold, q, rank, doc_id, position


def number_results(m):
    positions = {
        doc_id: position for position, doc_id in enumerate(sorted(m.by_doc), 1)
    }
    for query_index, q in enumerate(sorted(m.queries)):
        for rank, doc_id, _ in m.results[q]:
            yield q, rank, doc_id, positions[doc_id], query_index * len(
                positions
            ) + positions[doc_id]


def nested_rankings(m):
    first_copies = first_copy_by_doc_id(m.articles)

    def build_entry(doc_id, score):
        metadata = (
            first_copies[doc_id][key]
            for key in ("id", "article_url", "author", "published_date")
        )
        return doc_id, round(score, 6), m.titles[doc_id], *metadata

    for q, results in m.results.items():
        yield q, m.query_texts[q], m.queries[q], [
            build_entry(doc_id, score) for _, doc_id, score in results
        ]


def outer_join_rankings(left, right):
    """Full outer join two lists of (rank, key, score) into (key, left rank, right rank, left score, right score)."""
    lookups = [
        {key: (rank, score) for rank, key, score in entries}
        for entries in (left, right)
    ]
    for key in lookups[0] | lookups[1]:
        ranks, scores = zip(*(lookup.get(key, (None, None)) for lookup in lookups))
        yield key, *ranks, *scores


def compare_profiles(m):
    observed = m.search(m.articles, "observed")
    return [
        (q, *row)
        for q in m.queries
        for row in outer_join_rankings(m.results[q], observed[q])
    ]
