"""Brute-force expected rows for the request log reports."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.brute_force.model import group_by
from tests.brute_force.text import edits, tokens


def users(requests):
    return len({request["user_id"] for request in requests} - {None})


def rank_logged_queries(model):
    for key, results in model.logged_results.items():
        for rank, (_, doc_id, score) in enumerate(results, 1):
            yield key, rank, doc_id, score, len(model.requests_by_key[key])


def unanswered_queries(model):
    for key, requests in model.requests_by_key.items():
        postings = {term: set(model.corpus.holding(term)) for term in key.split()}
        if not set.intersection(*postings.values()):
            unknown = [term for term, doc_ids in postings.items() if not doc_ids]
            reason = (
                "no_hits"
                if len(unknown) == len(postings)
                else "unknown_term" if unknown else "never_together"
            )
            yield key, reason, unknown, len(requests), users(requests)


def spelling_suggestions(model):
    request_counts = Counter(
        term
        for request in model.requests
        for term in set(model.terms(request["query_text"]))
    )
    vocab_chars = {word: set(word) for word in model.corpus.frequency}
    for term, n_requests in request_counts.items():
        if term not in vocab_chars:
            term_chars = set(term)
            candidates = [
                word for word in vocab_chars if len(term_chars ^ vocab_chars[word]) <= 4
            ]
            nearest = min(
                (
                    (edits(term, word), -model.corpus.frequency[word], word)
                    for word in candidates
                ),
                default=None,
            )
            has_suggestion = nearest and nearest[0] <= 2
            yield term, n_requests, *(
                (nearest[2], nearest[0], -nearest[1])
                if has_suggestion
                else (None, None, None)
            )


def author_exposure(model):
    impressions = Counter()
    top_impressions = Counter()
    for _, rank, doc_id, _, n_requests in rank_logged_queries(model):
        impressions[doc_id] += n_requests
        top_impressions[doc_id] += n_requests * (rank == 1)
    for author, doc_ids in group_by(
        model.by_doc, lambda doc_id: model.by_doc[doc_id]["author"] or ""
    ).items():
        shown = [doc_id for doc_id in doc_ids if doc_id in impressions]
        yield author, len(doc_ids), len(shown), sum(map(impressions.get, shown)), sum(
            map(top_impressions.get, shown)
        )


def query_completions(model):
    completions = defaultdict(list)
    for phrase, requests in group_by(
        model.requests, lambda request: " ".join(tokens(request["query_text"]))
    ).items():
        if users(requests) and any(map(model.corpus.holding, model.terms(phrase))):
            for length in range(1, len(phrase) + 1):
                completions[phrase[:length]].append((-users(requests), phrase))
    for prefix, phrases in completions.items():
        yield from (
            (prefix, rank, phrase, -count)
            for rank, (count, phrase) in enumerate(sorted(phrases)[:5], 1)
        )


def related_searches(model):
    keyed = [
        request | {"key": key}
        for key, requests in model.requests_by_key.items()
        for request in requests
    ]
    valid_requests = [
        request
        for request in keyed
        if request["user_id"] is not None and request["requested_at"]
    ]
    transitions = defaultdict(set)
    for user_id, history in group_by(
        valid_requests, lambda request: request["user_id"]
    ).items():
        for a, b in pairwise(
            sorted(
                history,
                key=lambda request: (request["requested_at"], request["request_id"]),
            )
        ):
            if a["key"] != b["key"] and b["requested_at"] - a[
                "requested_at"
            ] <= timedelta(minutes=30):
                transitions[a["key"], b["key"]].add(user_id)
    outgoing, incoming = (
        Counter(pair[side] for pair, ids in transitions.items() for _ in ids)
        for side in (0, 1)
    )
    suggestions = defaultdict(list)
    for (key, next_key), user_ids in transitions.items():
        lift = len(user_ids) * outgoing.total() / (outgoing[key] * incoming[next_key])
        if lift > 1 and model.corpus.hits(next_key.split()):
            suggestions[key].append(
                (next_key, len(user_ids), len(user_ids) * math.log2(lift))
            )
    for key, candidates in suggestions.items():
        top_suggestions = sorted(
            candidates, key=lambda candidate: (-round(candidate[2], 9), candidate[0])
        )[:5]
        yield from (
            (key, rank, *suggestion)
            for rank, suggestion in enumerate(top_suggestions, 1)
        )


def stale_results(model):
    history = group_by(model.valid_changes, lambda change: change["id"])
    for key, rank, doc_id, _, _ in rank_logged_queries(model):
        for request in (
            request for request in model.requests_by_key[key] if request["requested_at"]
        ):
            prior_changes = [
                change
                for change in history[model.by_doc[doc_id]["id"]]
                if change["changed_at"] <= request["requested_at"]
            ]
            match max(
                prior_changes,
                key=lambda change: (change["changed_at"], change["change_id"]),
                default=None,
            ):
                case None:
                    yield request[
                        "request_id"
                    ], rank, doc_id, "original", None, model.titles[doc_id]
                case {"op": "upsert", "change_id": change_id, "title": title}:
                    yield request[
                        "request_id"
                    ], rank, doc_id, "revised", change_id, title
                case {"change_id": change_id}:
                    yield request[
                        "request_id"
                    ], rank, doc_id, "withdrawn", change_id, None


def size_result_cache(model):
    log = sorted(
        (r["arrived_at"], r["request_id"], key)
        for key, requests in model.requests_by_key.items()
        for r in requests
    )
    capacity = 1
    while capacity < 2 * len(model.requests_by_key):
        lru_cache, cache_hits = [], 0
        for _, _, key in log:
            cache_hits += key in lru_cache
            lru_cache = [key, *(other for other in lru_cache if other != key)][
                :capacity
            ]
        yield capacity, cache_hits, len(log) - cache_hits, cache_hits / len(log)
        capacity *= 2
