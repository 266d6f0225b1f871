"""Reference implementations of the batch jobs."""

import re

from tests.brute_force.model import ARTICLE_KEYS, group_by, display_titles
from tests.brute_force.text import distance, redundant


def search_job(m, profile="standard"):
    articles = {
        line_no: article | {"doc_id": line_no}
        for line_no, (_, _, article) in m.lines.items()
        if article
    }
    titles = display_titles(articles.values())
    for q, results in m.search(list(articles.values()), profile).items():
        for rank, doc_id, score in results:
            yield q, rank, doc_id, articles[doc_id]["id"], score, titles[doc_id]


def search_job_observed(m):
    return search_job(m, "observed")


def write_ranking_files(m):
    seen_labels = set()
    for q, results in m.results.items():
        label = re.sub("[^A-Za-z0-9-]", "_", m.query_texts[q])[:100]
        filename = (
            f"result.{label}.{q}.documentranking"
            if label in seen_labels
            else f"result.{label}.documentranking"
        )
        seen_labels.add(label)
        header = re.sub("[\r\n]", " ", m.query_texts[q])
        for rank, doc_id, score in results:
            yield filename, header, rank, doc_id, score, re.sub(
                "[\r\n]", " ", m.titles[doc_id]
            )


def ingest_articles(m):
    for line_no, (status, _, article) in m.lines.items():
        article = article or dict.fromkeys(ARTICLE_KEYS)
        block_count = None if article["contents"] is None else len(article["contents"])
        yield line_no, status, article["id"], article["title"], article[
            "published_date"
        ], block_count


def validate_article_lines(m):
    seen_ids = set()
    for line_no, (status, keys, article) in sorted(m.lines.items()):
        if not article:
            yield line_no, status, None
            continue
        problems = {
            f"no_{key}": article[key] is None for key in ("id", "title", "contents")
        }
        problems["unknown_field"] = not keys <= set(ARTICLE_KEYS)
        problems["null_block"] = None in (article["contents"] or [])
        problems["repeated_id"] = (
            article["id"] is not None and article["id"] in seen_ids
        )
        seen_ids.add(article["id"])
        yield from (
            (line_no, problem, article["id"])
            for problem, found in problems.items()
            if found
        )


def build_index(m):
    for doc_id, terms in m.corpus.terms.items():
        for term, positions in group_by(
            range(1, len(terms) + 1), lambda position: terms[position - 1]
        ).items():
            yield term, doc_id, len(positions), positions, len(terms)


def search_stored_index(m):
    for q, hits in m.hits.items():
        for rank, (doc_id, score) in enumerate(hits[:100], 1):
            yield q, rank, doc_id, score, m.titles[doc_id], len(hits)


def update_index(m):
    merged = m.collection(m.merged, "id")
    for term, postings in merged.postings.items():
        yield from (
            (term, key, tf, len(merged.terms[key]), merged.frequency[term])
            for key, tf in postings.items()
        )


def posting_blocks(m):
    for term, postings in m.corpus.postings.items():
        doc_ids = sorted(postings)
        for block_no, start in enumerate(range(0, len(doc_ids), 128), 1):
            block = doc_ids[start : start + 128]
            max_score = max(m.corpus.dph(term, doc_id) for doc_id in block)
            yield term, block_no, block, [
                postings[doc_id] for doc_id in block
            ], max_score


def collapse_reprints(m):
    titles = {article["title"] for article in m.articles if article["title"]}
    canonical_articles = []
    for article in m.articles:
        doc_id, title = article["doc_id"], article["title"] or ""
        similar_titles = {
            other for other in titles if redundant(*sorted((title, other)), 20)
        }
        canonical = next(
            (other for other in canonical_articles if other["title"] in similar_titles),
            None,
        )
        if canonical is None:
            canonical_articles.append(article)
        yield doc_id, (canonical or article)["doc_id"], canonical and distance(
            title, canonical["title"]
        ), len(similar_titles - {title})


def screen_arrivals(m):
    for change in (change for change in m.valid_changes if change["op"] == "upsert"):
        title, candidates = change["title"] or "", (
            a for a in m.articles if a["title"] and a["id"] != change["id"]
        )
        matches = [
            (distance(title, a["title"]), a["doc_id"])
            for a in candidates
            if redundant(title, a["title"], 20)
        ]
        yield change["change_id"], change["id"], change["title"], *reversed(
            min(matches, default=(None, None))
        )
