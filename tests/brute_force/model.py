"""In-memory model of an archive, plus helpers shared by the reference implementations."""

import json
import math
from collections import Counter, defaultdict
from functools import cached_property

import pyarrow.parquet as pq

from tests.brute_force.text import redundant, stem, tokens

ARTICLE_KEYS = [
    "id",
    "article_url",
    "title",
    "author",
    "published_date",
    "contents",
    "type",
    "source",
]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def block_contents(article):
    return [block and block.get("content") for block in article["contents"] or []]


def paragraphs(article):
    blocks = [
        block
        for block in article["contents"] or []
        if block and block.get("subtype") == "paragraph"
    ]
    return [block["content"] for block in blocks if block.get("content") is not None]


def scored_text(article, depth=5):
    return " ".join([article["title"] or "", *paragraphs(article)[:depth]])


def full_text(article):
    return " ".join(text or "" for text in [article["title"], *block_contents(article)])


def chars(terms):
    return sum(len(term) + 1 for term in terms)


def parse_line(line):
    """Parse a JSON line into (status, keys, article). The last two are None unless the line is valid."""
    if not line.strip():
        return "blank", None, None
    try:
        parsed = json.loads(line)
    except ValueError:
        return "malformed", None, None
    if not isinstance(parsed, dict) or type(parsed.get("published_date")) not in (
        int,
        type(None),
    ):
        return "malformed", None, None
    blocks = parsed.get("contents")
    if blocks is not None and not (
        isinstance(blocks, list) and all(isinstance(b, dict | None) for b in blocks)
    ):
        return "malformed", None, None
    for block in filter(None, blocks or []):
        block.update(
            {key: str(value) for key, value in block.items() if value is not None}
        )
    return "ok", set(parsed), {key: parsed.get(key) for key in ARTICLE_KEYS}


def dph(tf, doc_length, avg_length, inverse_freq):
    relative_tf = tf / doc_length if tf < doc_length else 0.99999
    lift = tf * avg_length / doc_length * inverse_freq
    if lift == 0:
        return -math.inf
    return (
        (1 - relative_tf) ** 2
        / (tf + 1)
        * (tf * math.log2(lift) + 0.5 * math.log2(2 * math.pi * tf * (1 - relative_tf)))
    )


def rank_by_score(scores):
    """Return (key, score) pairs sorted by rounded score, then key, both descending."""
    return sorted(
        scores.items(), key=lambda item: (round(item[1], 9), item[0]), reverse=True
    )


def rank_terms(scores):
    return sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))


def walk(ranking, titles, limit=10, threshold_pct=50, blocking=()):
    """Greedily deduplicate a ranking into kept (position, doc_id, score) and dropped (position, doc_id, duplicate_of)."""
    kept, dropped = [], []
    for position, (doc_id, score) in enumerate(ranking, 1):
        prior_ids = [*blocking, *(other for _, other, _ in kept)]
        duplicate_of = next(
            (
                other
                for other in prior_ids
                if redundant(titles[doc_id], titles[other], threshold_pct)
            ),
            None,
        )
        if duplicate_of is None:
            kept.append((position, doc_id, score))
        else:
            dropped.append((position, doc_id, duplicate_of))
        if len(kept) == limit:
            break
    return kept, dropped


def first_copy_by_doc_id(articles):
    """Map each doc_id to the article with the same id and the lowest doc_id, or to its own article if id is null."""
    by_id = group_by(
        sorted(articles, key=lambda article: article["doc_id"]),
        lambda article: article["id"],
    )
    return {a["doc_id"]: a if a["id"] is None else by_id[a["id"]][0] for a in articles}


def display_titles(articles):
    return {
        doc_id: first_copy["title"] or ""
        for doc_id, first_copy in first_copy_by_doc_id(articles).items()
    }


class Collection:
    """In-memory inverted index over documents given as lists of terms."""

    def __init__(self, terms):
        self.terms = terms
        self.postings = defaultdict(dict)
        for key, document in terms.items():
            for term, tf in Counter(document).items():
                self.postings[term][key] = tf
        self.postings = dict(self.postings)
        self.frequency = Counter(
            {term: sum(tfs.values()) for term, tfs in self.postings.items()}
        )
        self.size = len(terms)
        self.average = self.frequency.total() / self.size if terms else None

    def holding(self, term):
        return self.postings.get(term, {})

    def dph(self, term, key):
        return dph(
            self.postings[term][key],
            len(self.terms[key]),
            self.average,
            self.size / self.frequency[term],
        )

    def weighted(self, weights):
        scores = defaultdict(float)
        for term, weight in weights.items():
            for key in self.holding(term):
                scores[key] += weight * self.dph(term, key)
        return {key: score / sum(weights.values()) for key, score in scores.items()}

    def hits(self, query):
        return self.weighted(Counter(query))

    def bm25(self, query, k1=1.2, b=0.75):
        scores = defaultdict(float)
        for term in query:
            doc_freq = len(self.holding(term))
            for key, tf in self.holding(term).items():
                saturation = (
                    tf
                    * (k1 + 1)
                    / (tf + k1 * (1 - b + b * len(self.terms[key]) / self.average))
                )
                scores[key] += (
                    math.log(1 + (self.size - doc_freq + 0.5) / (doc_freq + 0.5))
                    * saturation
                )
        return scores


class ReferenceModel:
    def __init__(self, folder):
        self.folder = folder
        self.stopwords = {
            row["word"].strip(" ").lower() for row in self.table("stopwords")
        }
        self.articles = sorted(
            self.table("articles"), key=lambda article: article["doc_id"]
        )
        self.by_doc = {article["doc_id"]: article for article in self.articles}
        self.titles = display_titles(self.articles)
        self.query_texts = {
            row["query_id"]: row["query_text"] for row in self.table("query_lines")
        }
        self.queries = {
            query_id: self.terms(text)
            for query_id, text in sorted(self.query_texts.items())
        }

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def dropped(self, token):
        return token in self.stopwords or (len(token) == 1 and token.isalpha())

    def terms(self, text):
        return [stem(token) for token in tokens(text) if not self.dropped(token)]

    def collection(self, articles, key="doc_id", depth=5):
        return Collection(
            {
                article[key]: self.terms(scored_text(article, depth))
                for article in articles
            }
        )

    @cached_property
    def corpus(self):
        return self.collection(self.articles)

    @cached_property
    def hits(self):
        return {
            query_id: rank_by_score(self.corpus.hits(terms))
            for query_id, terms in self.queries.items()
        }

    def full_orders(self, articles, profile="standard"):
        """Rank all documents for each query. Non-matching documents score zero."""
        zero_scores = dict.fromkeys((article["doc_id"] for article in articles), 0.0)
        scorer = (
            self.collection(articles).hits
            if profile == "standard"
            else self.observed_hits(articles)
        )
        return {
            query_id: rank_by_score(zero_scores | scorer(terms))
            for query_id, terms in self.queries.items()
        }

    def observed_hits(self, articles):
        titles = {
            article["doc_id"]: self.terms(article["title"]) for article in articles
        }
        avg_length = sum(
            chars(self.terms(full_text(article))) for article in articles
        ) // max(len(articles), 1)
        query_term_counts = Counter(
            term for terms in self.queries.values() for term in terms
        )

        def score_query(query):
            scores = defaultdict(float)
            for term in query:
                tfs = {
                    doc_id: sum(term in word for word in title)
                    for doc_id, title in titles.items()
                }
                frequency = sum(tfs.values()) * query_term_counts[term]
                for doc_id, tf in tfs.items():
                    if tf:
                        inverse_freq = 2 * len(articles) // frequency
                        scores[doc_id] += dph(
                            tf, chars(titles[doc_id]), avg_length, inverse_freq
                        ) / len(query)
            return scores

        return score_query

    def search(self, articles, profile="standard"):
        """Return the deduplicated top (rank, doc_id, score) results for each query."""
        titles = display_titles(articles)
        return {
            query_id: [
                (rank, doc_id, score)
                for rank, (_, doc_id, score) in enumerate(walk(ranking, titles)[0], 1)
            ]
            for query_id, ranking in self.full_orders(articles, profile).items()
        }

    @cached_property
    def orders(self):
        return self.full_orders(self.articles)

    @cached_property
    def results(self):
        return self.search(self.articles)

    def keywords(self, doc_id):
        return rank_terms(
            {
                term: self.corpus.dph(term, doc_id)
                for term in set(self.corpus.terms[doc_id])
            }
        )[:5]

    @cached_property
    def lines(self):
        return {
            row["line_no"]: parse_line(row["line"])
            for row in self.table("article_lines")
        }

    @cached_property
    def requests(self):
        return list(
            {row["request_id"]: row for row in self.table("search_log")}.values()
        )

    @cached_property
    def requests_by_key(self):
        groups = group_by(
            self.requests,
            lambda request: " ".join(sorted(self.terms(request["query_text"]))),
        )
        return {key: requests for key, requests in groups.items() if key}

    @cached_property
    def logged_results(self):
        return {
            key: walk(rank_by_score(self.corpus.hits(key.split())), self.titles)[0]
            for key in self.requests_by_key
        }

    @cached_property
    def valid_changes(self):
        """Valid changes, deduplicated by change_id and sorted by arrival time."""
        deduplicated = {
            row["change_id"]: row for row in self.table("article_changes")
        }.values()
        valid = [
            c
            for c in deduplicated
            if c["id"] is not None
            and c["changed_at"]
            and c["op"] in ("upsert", "delete")
        ]
        return sorted(
            valid, key=lambda change: (change["arrived_at"], change["change_id"])
        )

    @cached_property
    def winners(self):
        sorted_changes = sorted(
            self.valid_changes,
            key=lambda change: (change["changed_at"], change["change_id"]),
        )
        return {change["id"]: change for change in sorted_changes}

    @cached_property
    def starting(self):
        return list(
            {
                a["id"]: a for a in reversed(self.articles) if a["id"] is not None
            }.values()
        )

    @cached_property
    def merged(self):
        unchanged = [
            article for article in self.starting if article["id"] not in self.winners
        ]
        return unchanged + [
            change for change in self.winners.values() if change["op"] == "upsert"
        ]

    @cached_property
    def grades(self):
        grades = {query_id: {} for query_id in self.queries}
        for row in self.table("judgments"):
            if (
                row["query_id"] in grades
                and row["doc_id"] in self.by_doc
                and row["grade"] in (0, 1, 2, 3)
            ):
                query_grades = grades[row["query_id"]]
                query_grades[row["doc_id"]] = max(
                    query_grades.get(row["doc_id"], 0), row["grade"]
                )
        return grades

    def ndcg(self, query_id, doc_ids):
        def dcg(grades):
            return sum(
                grade / math.log2(rank + 1) for rank, grade in enumerate(grades[:10], 1)
            )

        grades = self.grades[query_id]
        ideal_dcg = dcg(sorted(grades.values(), reverse=True))
        return (
            dcg([grades.get(doc_id, 0) for doc_id in doc_ids]) / ideal_dcg
            if ideal_dcg
            else None
        )
