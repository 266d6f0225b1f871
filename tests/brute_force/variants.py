"""Brute-force expected rows for the search variants."""

import math
import re
from bisect import bisect_left
from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.brute_force.model import (
    Collection,
    group_by,
    paragraphs,
    rank_by_score,
    rank_terms,
    walk,
)
from tests.brute_force.ranking import outer_join_rankings
from tests.brute_force.text import distance


def _top_k(scores, limit=10):
    return [
        (rank, key, score)
        for rank, (key, score) in enumerate(rank_by_score(scores)[:limit], 1)
    ]


def phrase_search(model):
    fields = {
        a["doc_id"]: [model.terms(text) for text in (a["title"], *paragraphs(a)[:5])]
        for a in model.articles
    }
    for query, phrase in model.queries.items():
        for doc_id, _ in model.hits[query]:
            counts = [
                sum(field[i : i + len(phrase)] == phrase for i in range(len(field)))
                for field in fields[doc_id]
            ]
            if any(counts):
                yield query, doc_id, sum(counts), counts[0] > 0


def proximity_search(model):
    def shortest_span(doc_terms, query_terms):
        positions = [
            [i for i, term in enumerate(doc_terms) if term == target] + [math.inf]
            for target in query_terms
        ]
        starts = [i for i, term in enumerate(doc_terms) if term in query_terms]
        return min(
            max(offsets[bisect_left(offsets, start)] for offsets in positions)
            - start
            + 1
            for start in starts
        )

    for query, terms in model.queries.items():
        full_matches = [
            hit
            for hit in model.hits[query]
            if all(hit[0] in model.corpus.holding(term) for term in terms)
        ]
        spans = {
            doc_id: shortest_span(model.corpus.terms[doc_id], set(terms))
            for doc_id, _ in full_matches
        }
        for rank, (doc_id, score) in enumerate(
            sorted(full_matches, key=lambda hit: spans[hit[0]])[:10], 1
        ):
            yield query, rank, doc_id, score, spans[doc_id], len(full_matches)


def search_passages(model):
    texts = {
        (a["doc_id"], passage_no): text
        for a in model.articles
        for passage_no, text in enumerate(paragraphs(a), 1)
    }
    passages = Collection({key: model.terms(text) for key, text in texts.items()})
    for query, terms in model.queries.items():
        best_passages = {}
        for (doc_id, passage_no), score in rank_terms(passages.hits(terms)):
            best_passages.setdefault(doc_id, (score, passage_no))
        for rank, doc_id, _ in _top_k(
            {doc_id: score for doc_id, (score, _) in best_passages.items()}
        ):
            yield query, rank, doc_id, *best_passages[doc_id]


def search_per_source(model):
    for source, articles in group_by(
        model.articles, lambda article: article["source"]
    ).items():
        if source is not None:
            corpus = model.collection(articles)
            yield from (
                (source, query, *hit)
                for query, terms in model.queries.items()
                for hit in _top_k(corpus.hits(terms))
            )


def search_date_range(model):
    dates = {
        doc_id: article["published_date"] or 0
        for doc_id, article in model.by_doc.items()
    }
    for query, hits in model.hits.items():
        in_range = [
            hit for hit in hits if 1672531200000 <= dates[hit[0]] < 1704067200000
        ]
        for rank, (_, doc_id, score) in enumerate(walk(in_range, model.titles)[0], 1):
            yield query, rank, doc_id, score, datetime(
                1970, 1, 1, tzinfo=UTC
            ) + timedelta(milliseconds=dates[doc_id])


def paragraph_depth_sweep(model):
    for name, depth in {"0": 0, "1": 1, "5": 5, "all": None}.items():
        corpus = model.collection(model.articles, depth=depth)
        for query, terms in model.queries.items():
            hits = corpus.hits(terms)
            yield from ((name, query, *hit, len(hits)) for hit in _top_k(hits))


def search_facets(model):
    for query, hits in model.hits.items():
        for facet in ("source", "type", "author"):
            for value, group in group_by(
                hits, lambda hit: model.by_doc[hit[0]][facet] or ""
            ).items():
                yield query, facet, value, len(group), group[0][0]


def result_snippets(model):
    for query, results in model.results.items():
        query_terms = set(model.queries[query])
        for rank, doc_id, _ in results:
            texts = paragraphs(model.by_doc[doc_id])
            if not texts:
                yield query, rank, doc_id, None, 0, None
                continue
            counts = [len(query_terms & set(model.terms(text))) for text in texts]
            best_idx = counts.index(max(counts))
            snippet = re.sub(
                "[A-Za-z0-9]+",
                lambda t: (
                    f"[[{t[0]}]]" if query_terms & set(model.terms(t[0])) else t[0]
                ),
                texts[best_idx],
            )
            yield query, rank, doc_id, best_idx + 1, counts[best_idx], snippet


def diversify_results(model):
    def title_distance(a, b):
        return (
            distance(model.titles[a], model.titles[b])
            if model.titles[a] or model.titles[b]
            else 1
        )

    for query, hits in model.hits.items():
        scores = {doc_id: round(score, 9) for doc_id, score in hits[:100]}
        low, high, selected = (
            min(scores.values(), default=0),
            max(scores.values(), default=0),
            [],
        )
        relevance = {
            doc_id: (score - low) / (high - low) if high > low else 1
            for doc_id, score in scores.items()
        }
        for rank in range(1, min(10, len(scores)) + 1):
            remaining = [doc_id for doc_id in scores if doc_id not in selected]
            mmr = {
                d: (
                    relevance[d]
                    + min((title_distance(d, other) for other in selected), default=1)
                )
                / 2
                for d in remaining
            }
            selected.append(max(remaining, key=lambda doc_id: round(mmr[doc_id], 9)))
            yield query, rank, selected[-1], mmr[selected[-1]]


def _expansion_terms(model, query):
    counts = Counter(
        term
        for doc_id, _ in model.hits[query][:3]
        for term in model.corpus.terms[doc_id]
    )
    means = {term: model.corpus.frequency[term] / model.corpus.size for term in counts}
    weights = {
        term: counts[term] * math.log2((1 + p) / p) + math.log2(1 + p)
        for term, p in means.items()
    }
    return rank_terms(weights)[:10]


def expand_queries(model):
    for query, terms in model.queries.items():
        yield from (
            (query, rank, term, weight, term in terms)
            for rank, (term, weight) in enumerate(_expansion_terms(model, query), 1)
        )


def search_expanded(model):
    for query, terms in model.queries.items():
        weights = Counter()
        for raw_weights in (Counter(terms), dict(_expansion_terms(model, query))):
            weights.update(
                {
                    term: weight / max(raw_weights.values())
                    for term, weight in raw_weights.items()
                }
            )
        for rank, doc_id, score in _top_k(model.corpus.weighted(weights)):
            yield query, rank, doc_id, score, doc_id in dict(model.hits[query])


def related_articles(model):
    for doc_id in {
        doc_id for results in model.results.values() for _, doc_id, _ in results
    }:
        article_id = model.by_doc[doc_id]["id"]
        hits = rank_by_score(
            model.corpus.hits([term for term, _ in model.keywords(doc_id)])
        )
        candidates = [
            hit
            for hit in hits
            if hit[0] != doc_id
            and (article_id is None or model.by_doc[hit[0]]["id"] != article_id)
        ]
        for rank, (_, related_id, score) in enumerate(
            walk(candidates, model.titles, limit=5, blocking=[doc_id])[0], 1
        ):
            yield doc_id, rank, related_id, score


def rank_bm25(model):
    return [
        (query, *hit)
        for query, terms in model.queries.items()
        for hit in _top_k(model.corpus.bm25(terms), 100)
    ]


def pooled_ranks(model, query, depth):
    """Return ``(DPH rank, BM25 rank)`` for each document in the top ``depth`` of either ranking."""
    rankings = [
        _top_k(scorer(model.queries[query]), depth)
        for scorer in (model.corpus.hits, model.corpus.bm25)
    ]
    dph, bm25 = ({doc_id: rank for rank, doc_id, _ in hits} for hits in rankings)
    return {doc_id: (dph.get(doc_id), bm25.get(doc_id)) for doc_id in dph | bm25}


def fuse_rankings(model):
    for query in model.queries:
        pool = pooled_ranks(model, query, 100)
        scores = {
            doc_id: sum(1 / (60 + rank) for rank in ranks if rank)
            for doc_id, ranks in pool.items()
        }
        yield from (
            (query, rank, doc_id, score, *pool[doc_id])
            for rank, doc_id, score in _top_k(scores)
        )


def ranking_drift(model):
    before = model.collection(model.starting, "id")
    after = model.collection(model.merged, "id")
    for query, terms in model.queries.items():
        yield from (
            (query, *row)
            for row in outer_join_rankings(
                _top_k(before.hits(terms)), _top_k(after.hits(terms))
            )
        )
