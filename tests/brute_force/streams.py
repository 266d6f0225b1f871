"""Brute-force expected final state of the streaming jobs."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

from tests.brute_force.batch_jobs import ingest_articles
from tests.brute_force.model import dph, group_by, rank_by_score, scored_text
from tests.brute_force.requests import users
from tests.brute_force.text import redundant


def _upserts(changes):
    return [change for change in changes if change["op"] == "upsert"]


def stream_ingest_articles(model):
    return ingest_articles(model)


def stream_term_statistics(model):
    corpus = model.corpus
    return [
        (term, n, len(corpus.holding(term)), corpus.size, corpus.average)
        for term, n in corpus.frequency.items()
    ]


def stream_latest_articles(model):
    for key, changes in group_by(
        model.valid_changes, lambda change: change["id"]
    ).items():
        latest = model.winners[key]
        deleted = latest["op"] == "delete"
        title = None if deleted else latest["title"]
        yield key, latest["change_id"], latest["changed_at"], deleted, title, len(
            changes
        )


def stream_query_alerts(model):
    alerts = {}
    for change in _upserts(model.valid_changes):
        doc_terms = set(model.terms(scored_text(change)))
        for query, terms in model.queries.items():
            if terms and doc_terms.issuperset(terms):
                alerts.setdefault(
                    (query, change["id"]),
                    (change["change_id"], change["arrived_at"], change["title"]),
                )
    return [(*key, *alert) for key, alert in alerts.items()]


def stream_top_results(model):
    changes = {
        change["change_id"]: change for change in _upserts(model.winners.values())
    }
    live = model.collection(changes.values(), "change_id")
    static = model.corpus

    def score_term(term, key):
        if key not in live.holding(term) or not static.frequency[term]:
            return 0.0
        return dph(
            live.postings[term][key],
            len(live.terms[key]),
            static.average,
            static.size / static.frequency[term],
        )

    for query, terms in model.queries.items():
        hits = {key for term in terms for key in live.holding(term)}
        scores = {
            key: sum(score_term(term, key) for term in terms) / len(terms)
            for key in hits
        }
        for rank, (key, score) in enumerate(rank_by_score(scores)[:10], 1):
            yield query, rank, changes[key]["id"], key, score


def ticker(changes, memory=10):
    emitted = []
    for change in changes:
        if not any(
            redundant(change["title"], earlier["title"])
            for earlier in emitted[-memory:]
        ):
            emitted.append(change)
    return [
        (change["source"], seq, change["change_id"], change["title"])
        for seq, change in enumerate(emitted, 1)
    ]


def stream_headline_ticker(model):
    eligible = [
        change
        for change in _upserts(model.valid_changes)
        if change["source"] is not None and change["title"]
    ]
    return [
        row
        for changes in group_by(eligible, lambda change: change["source"]).values()
        for row in ticker(changes)
    ]


def stream_answer_requests(model):
    for terms, requests in group_by(
        model.requests, lambda request: tuple(model.terms(request["query_text"]))
    ).items():
        hits = rank_by_score(model.corpus.hits(terms))
        response = (
            len(hits),
            [doc_id for doc_id, _ in hits[:10]],
            hits[0][1] if hits else None,
        )
        yield from ((request["request_id"], *response) for request in requests)


def on_time(request):
    return bool(request["requested_at"]) and abs(
        request["requested_at"] - request["arrived_at"]
    ) <= timedelta(hours=1)


def stream_term_demand(model):
    term_events = [
        (
            request["requested_at"].replace(minute=0, second=0, microsecond=0),
            term,
            request,
        )
        for request in filter(on_time, model.requests)
        for term in set(model.terms(request["query_text"]))
    ]
    for key, group in group_by(term_events, lambda event: event[:2]).items():
        yield *key, len(group), users(request for *_, request in group)


def stream_search_sessions(model):
    valid_requests = [
        request
        for request in model.requests
        if request["user_id"] is not None and request["requested_at"]
    ]
    valid_requests.sort(
        key=lambda request: (request["requested_at"], request["request_id"])
    )
    for user_id, requests in group_by(
        valid_requests, lambda request: request["user_id"]
    ).items():
        sessions = [[requests[0]]]
        for previous, request in pairwise(requests):
            if request["requested_at"] - previous["requested_at"] > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(request)
        for session in sessions:
            terms = [set(model.terms(request["query_text"])) for request in session]
            reformulations = sum(
                a != b and not a.isdisjoint(b) for a, b in pairwise(terms)
            )
            yield user_id, session[0]["requested_at"], session[-1]["requested_at"], len(
                session
            ), reformulations


def stream_late_answers(model):
    upserts = [
        (change, set(model.terms(scored_text(change))))
        for change in _upserts(model.valid_changes)
    ]
    for key, requests in model.requests_by_key.items():
        if (
            len(
                set.intersection(
                    *(set(model.corpus.holding(term)) for term in key.split())
                )
            )
            < 10
        ):
            matches = [
                change for change, doc_terms in upserts if doc_terms >= set(key.split())
            ]
            for request in requests:
                start = request["arrived_at"]
                answers = [
                    change
                    for change in matches
                    if start <= change["arrived_at"] <= start + timedelta(hours=24)
                ]
                first_arrival = min(
                    (change["arrived_at"] for change in answers), default=None
                )
                yield request["request_id"], key, sorted(
                    change["change_id"] for change in answers
                ), first_arrival


def find_bursts(counts):
    """Return ``(start hour, counts)`` for each burst in a list of hourly counts."""
    bursts, in_burst = [], False
    for hour in range(24, len(counts)):
        count = counts[hour]
        trailing_total = sum(counts[hour - 24 : hour])
        if in_burst := in_burst and 24 * count > trailing_total:
            bursts[-1][1].append(count)
        elif in_burst := count >= 3 and 24 * count >= 2 * trailing_total:
            bursts.append((hour, [count]))
    return bursts


def stream_demand_bursts(model):
    if model.requests:
        hour = timedelta(hours=1)
        arrivals = [request["arrived_at"] for request in model.requests]
        start = min(arrivals).replace(minute=0, second=0, microsecond=0)
        n_hours = (max(arrivals) - start) // hour + 1
        demand = Counter(
            (t, (r["arrived_at"] - start) // hour)
            for r in model.requests
            for t in set(model.terms(r["query_text"]))
        )
        for term in {term for term, _ in demand}:
            for offset, counts in find_bursts(
                [demand[term, i] for i in range(n_hours)]
            ):
                yield term, start + offset * hour, len(counts), sum(counts), max(
                    counts
                ), offset + len(counts) == n_hours
