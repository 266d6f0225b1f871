"""Reference implementations of the corpus reports."""

import json
import math
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise

from tests.brute_force import model
from tests.brute_force.model import (
    block_contents,
    chars,
    group_by,
    paragraphs,
    rank_terms,
    full_text,
)
from tests.brute_force.text import distance, redundant, stem, tokens

BLOCK_KEYS = "content subtype type mime fullcaption imageURL imageHeight imageWidth blurb role name bio kicker".split()
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def content_blocks(m):
    for article in m.articles:
        paragraph_no = 0
        for block_no, block in enumerate(article["contents"] or [], 1):
            if block and block["content"] is not None:
                is_paragraph = block["subtype"] == "paragraph"
                paragraph_no += is_paragraph
                paragraph_fields = (
                    paragraph_no if is_paragraph else None,
                    is_paragraph and paragraph_no <= 5,
                )
                yield article["doc_id"], block_no, block["type"], block[
                    "subtype"
                ], block["content"], *paragraph_fields


def scored_text(m):
    return [
        (a["doc_id"], len(paragraphs(a)[:5]), model.scored_text(a)) for a in m.articles
    ]


def token_counts(m):
    return Counter(
        token for article in m.articles for token in tokens(full_text(article))
    )


def stem_vocabulary(m):
    return [
        (token, None if m.dropped(token) else stem(token), count)
        for token, count in token_counts(m).items()
    ]


def analyze_articles(m):
    def analyze(text):
        return "".join(f"{term} " for term in m.terms(text))

    for article in m.articles:
        title = analyze(article["title"])
        blocks = [
            None if text is None else analyze(text) for text in block_contents(article)
        ]
        total_chars = len(title) + sum(len(block or "") for block in blocks)
        yield article["doc_id"], title, (
            None if article["contents"] is None else blocks
        ), total_chars


def document_lengths(m):
    for article in m.articles:
        terms = m.corpus.terms[article["doc_id"]]
        char_lengths = chars(m.terms(article["title"])), chars(
            m.terms(full_text(article))
        )
        yield article["doc_id"], len(terms), len(set(terms)), *char_lengths


def corpus_stats(m):
    num_docs = len(m.articles)
    total_chars = sum(row[-1] for row in document_lengths(m))
    yield "standard", num_docs, m.corpus.frequency.total(), m.corpus.average
    yield "observed", 2 * num_docs, total_chars, (
        float(total_chars // num_docs) if num_docs else None
    )


def original_titles(m):
    first_doc_ids = {
        doc_id: first_copy["doc_id"]
        for doc_id, first_copy in model.first_copy_by_doc_id(m.articles).items()
    }
    copy_counts = Counter(first_doc_ids.values())
    return [
        (doc_id, first_id, copy_counts[first_id], m.titles[doc_id])
        for doc_id, first_id in first_doc_ids.items()
    ]


def merge_article_changes(m):
    return [
        (*(article[key] for key in model.ARTICLE_KEYS), article.get("change_id"))
        for article in m.merged
    ]


def article_keywords(m):
    return [
        (doc_id, rank, *entry)
        for doc_id in m.by_doc
        for rank, entry in enumerate(m.keywords(doc_id), 1)
    ]


def term_collocations(m):
    bigram_counts = Counter(
        pair for terms in m.corpus.terms.values() for pair in pairwise(terms)
    )
    doc_freqs = Counter(
        pair for terms in m.corpus.terms.values() for pair in set(pairwise(terms))
    )
    frequency = m.corpus.frequency
    total = m.corpus.frequency.total()
    for (a, b), count in bigram_counts.items():
        if count >= 5:
            yield a, b, count, doc_freqs[a, b], math.log2(
                count * total / (frequency[a] * frequency[b])
            )


def rising_terms(m):
    def get_month(article):
        try:
            return (
                datetime(1970, 1, 1) + timedelta(milliseconds=article["published_date"])
            ).isoformat()[:7]
        except (TypeError, OverflowError):
            return None

    def compute_doc_freqs(articles):
        return Counter(
            term
            for article in articles
            for term in set(m.corpus.terms[article["doc_id"]])
        )

    dated = [article for article in m.articles if get_month(article)]
    overall_counts = compute_doc_freqs(dated)
    for month, articles in group_by(dated, get_month).items():
        counts = compute_doc_freqs(articles)
        lifts = {
            term: n * len(dated) / (len(articles) * overall_counts[term])
            for term, n in counts.items()
            if n >= 2
        }
        scores = {
            term: counts[term] * math.log2(lift)
            for term, lift in lifts.items()
            if lift > 1
        }
        for rank, (term, score) in enumerate(rank_terms(scores)[:10], 1):
            yield month, rank, term, counts[term], score


def refiled_title_pairs(m):
    eligible = [
        a
        for a in m.articles
        if a["author"] and a["title"] and a["published_date"] is not None
    ]
    for articles in group_by(eligible, lambda article: article["author"]).values():
        for a, b in combinations(articles, 2):
            gap_ms = abs(a["published_date"] - b["published_date"])
            if gap_ms <= 86_400_000 and redundant(a["title"], b["title"]):
                yield a["doc_id"], b["doc_id"], distance(a["title"], b["title"]), gap_ms


def story_chains(m):
    components = {doc_id: {doc_id} for doc_id in m.by_doc}
    for a, b, *_ in refiled_title_pairs(m):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    for doc_id, component in components.items():
        yield doc_id, min(component), len(component), max(
            component, key=lambda member: (m.by_doc[member]["published_date"], member)
        )


def link_authority(m):
    doc_id_by_url = {
        article["article_url"]: article["doc_id"] for article in reversed(m.articles)
    }
    links = {}
    for doc_id, article in m.by_doc.items():
        urls = [
            url
            for text in block_contents(article)
            for url in re.findall('href="([^"]*)"', text or "")
        ]
        links[doc_id] = {doc_id_by_url.get(url.split("#")[0]) for url in urls} - {
            None,
            doc_id,
        }
    num_nodes = max(len(links), 1)
    ranks = dict.fromkeys(links, 1 / num_nodes)
    for _ in range(20):
        dangling_mass = sum(rank for doc_id, rank in ranks.items() if not links[doc_id])
        next_ranks = dict.fromkeys(links, (0.15 + 0.85 * dangling_mass) / num_nodes)
        for doc_id, targets in links.items():
            for target in targets:
                next_ranks[target] += 0.85 * ranks[doc_id] / len(targets)
        ranks = next_ranks
    in_degrees = Counter(target for targets in links.values() for target in targets)
    return [
        (doc_id, in_degrees[doc_id], len(targets), ranks[doc_id])
        for doc_id, targets in links.items()
    ]


def _month(epoch_ms):
    try:
        return (datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)).isoformat()[:7]
    except (OverflowError, TypeError):
        return None


def corpus_coverage(m):
    def get_cube_key(article, grouping_id):
        values = article["source"], article["type"], _month(article["published_date"])
        return grouping_id, *(
            None if grouping_id & bit else value
            for bit, value in zip((4, 2, 1), values)
        )

    keyed_articles = [
        (get_cube_key(article, grouping_id), article)
        for grouping_id in range(8)
        for article in m.articles
    ]
    for key, members in group_by(keyed_articles, lambda member: member[0]).items():
        articles = [article for _, article in members]
        num_ids, num_authors = (
            len({article[column] for article in articles} - {None})
            for column in ("id", "author")
        )
        lengths = [len(m.corpus.terms[article["doc_id"]]) for article in articles]
        num_empty_titles = sum(not m.terms(article["title"]) for article in articles)
        yield *key, len(articles), num_ids, num_authors, sum(lengths), lengths.count(
            0
        ), num_empty_titles


def _typed_paths(value, path="$"):
    yield path, JSON_TYPES.get(type(value), "null")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from _typed_paths(
                member,
                path + "." + "".join("\\" + c if c in ".[\\" else c for c in key),
            )
    elif isinstance(value, list):
        for item in value:
            yield from _typed_paths(item, path + "[]")


def field_census(lines):
    known_paths = {"$", "$.contents[]", *(f"$.{key}" for key in model.ARTICLE_KEYS)}
    known_paths = known_paths | {f"$.contents[].{key}" for key in BLOCK_KEYS}
    occurrences = []
    for line_no, line in lines:
        try:
            occurrences += [
                (typed_path, line_no)
                for typed_path in _typed_paths(json.loads(line, parse_constant=int))
            ]
        except ValueError:
            occurrences.append((("$", "invalid"), line_no))
    for (path, json_type), values in group_by(
        occurrences, lambda value: value[0]
    ).items():
        line_nos = {line_no for _, line_no in values}
        yield path, json_type, len(values), len(line_nos), min(
            line_nos
        ), path in known_paths


def discover_article_fields(m):
    return field_census(
        (row["line_no"], row["line"]) for row in m.table("article_lines")
    )


def sql_headline_audit(m):
    bodies = model.Collection(
        {
            article["doc_id"]: m.terms(" ".join(paragraphs(article)))
            for article in m.articles
        }
    )
    for doc_id, display_title in m.titles.items():
        title_terms = m.terms(display_title)
        missing_terms = sorted(
            {term for term in title_terms if doc_id not in bodies.holding(term)}
        )
        mean_score = (
            math.fsum(
                bodies.dph(term, doc_id)
                for term in title_terms
                if term not in missing_terms
            )
            / len(title_terms)
            if title_terms
            else None
        )
        yield doc_id, title_terms, missing_terms, mean_score, distance(
            display_title, m.by_doc[doc_id]["title"] or ""
        )
