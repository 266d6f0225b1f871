"""A small test archive covering edge cases. All texts, names and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from newsieve import schemas
from tests.support import article, paragraph, write_parquet

SCHEMAS = {
    "articles": schemas.ARTICLES,
    "article_lines": schemas.ARTICLE_LINES,
    "article_changes": schemas.ARTICLE_CHANGES,
    "query_lines": schemas.QUERY_LINES,
    "stopwords": schemas.STOPWORDS,
    "search_log": schemas.SEARCH_LOG,
    "judgments": schemas.JUDGMENTS,
}

STOPWORDS = ["the", "The", " of ", "AND", "", "isn't", "on"]
WORDS = """
    harbour ferries financing finances refinanced budget council voting storms flooded bridges orchard harvest
    painter gallery league goalkeeper vaccine clinics railway timetable 2024 7 the of and x
""".split()
QUERIES = [
    "harbour ferries",
    "FERRIES  harbour",
    "harbour ferries",
    "finance",
    "the of",
    "",
    "  ",
    "zzqxv",
    "budget zzqxv",
    "storm storm bridge",
    "daily weather digest",
    "echo",
    "echo echo",
    "../vaccine/clinic",
    "naïve 🌿 orchard",
    "news",
    "an",
    "lighthouse",
    "line\nbreak\rhere",
    "gallery " * 20,
    "gallery " * 21,
    "2024 7",
    "lighthouse echo",
]
DAY_MS = 86_400_000
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
# Deliberately malformed JSON lines, each with trailing content after the first object.
MISPLACED_BRACES = [
    '{"id":"a","contents":[]},"title":"T","source":"S"',
    '{"id":"a"},"article":{"id":"b"}',
    '{"id":"a"},"x":1',
    '{"id":"a"},"closed":true} junk',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"},{"id":"b"}]} junk',
    '{"id":"a"}],"x":[1',
]


def _random_sentence(rng, num_words):
    return " ".join(rng.choices(WORDS, k=num_words)).capitalize()


def _random_article(rng, doc_id):
    texts = [
        f"News: {_random_sentence(rng, rng.randint(2, 12))}."
        for _ in range(rng.randint(1, 8))
    ]
    targets = [rng.choice([0, 0, rng.randrange(90)]) for _ in range(rng.randint(0, 3))]
    texts[-1] += "".join(
        f' <a href="https://news.example/{target}#top">more</a>' for target in targets
    )
    row = article(
        doc_id,
        _random_sentence(rng, rng.randint(2, 6)),
        *texts,
        article_url=f"https://news.example/{doc_id % 70}",
    )
    row["contents"].insert(
        0,
        {
            "type": "kicker",
            "kicker": rng.choice(["Local", "Sport", ""]),
            "content": "Section",
        },
    )
    return row | {
        "author": rng.choice(["Wire Desk", "Wire Desk", "A. Writer", "", None]),
        "source": rng.choice(["Courier", "Courier", "Ledger", "", None]),
        "type": rng.choice(["article", "blog", None]),
        "published_date": 1672531200000 + rng.randint(-40, 40) * DAY_MS,
    }


def _generate_articles(rng):
    rows = [_random_article(rng, doc_id) for doc_id in range(80)]
    blocks = [
        None,
        paragraph(None),
        paragraph("budget", "Paragraph"),
        paragraph(""),
        paragraph("harbour"),
    ]
    rows += [
        article(-5, None, contents=None, id=None),
        article(81, "", id=None, published_date=0),
        article(82, "   ", "the of and", published_date=-1),
        article(
            83,
            "Harbour",
            contents=[*blocks, paragraph("ferries")],
            published_date=1704067200000,
        ),
        article(
            84, "echo", "echo " * 33_000, published_date=2**63 - 1, author="Wire Desk"
        ),
        article(85, "Echo", published_date=-(2**63), author="Wire Desk"),
        article(86, None, "lighthouse keeper", id="twice"),
        article(87, "Retitled lighthouse", "lighthouse", id="twice"),
        article(
            88,
            "Naïve 🌿 orchard\ttab\r\nbreak end",
            "Kelvin İstanbul under_score’s",
            id="",
        ),
        article(
            89, "finance " * 200, *["filler"] * 5, "lighthouse in the sixth paragraph"
        ),
        article(
            90,
            "A long read",
            "news " + "filler " * 3000,
            'href="https://news.example/1',
            '" href="" href="#"',
        ),
    ]
    # A chain of near-duplicate titles, each one edit from the next, so the first and last are not similar.
    rows += [
        article(
            100 + step * 7 % 20,
            "b" * step + "a" * (20 - step),
            author="Drifter",
            published_date=(step - 5) * DAY_MS,
        )
        for step in range(20)
    ]
    # Near-duplicate titles take the highest doc_ids, which a ranking falls back to first when it runs out of hits.
    for n in range(140):
        title = "Daily weather digest" + " " * (n % 3)
        rows.append(
            article(
                2**40 + n,
                title,
                "news",
                author="Wire Desk",
                published_date=n * DAY_MS // 9,
            )
        )
    return rows


def _generate_lines(articles):
    valid_lines = [
        json.dumps({key: value for key, value in row.items() if key != "doc_id"})
        for row in articles[:150]
    ]
    edge_cases = [
        "",
        " \t ",
        "{}",
        "[]",
        "null",
        "42",
        '"gone"',
        "timed out",
        valid_lines[0][:60],
        valid_lines[1] + valid_lines[2],
        "{'id': 'q'}",
        '{"id": "d", "published_date": "yesterday"}',
        '{"id": "c", "contents": 7}',
        '{"contents": ["text"]}',
        '{"id": "a3", "title": "Harbour again", "edition": null, "contents": [{"content": 17, "imageHeight": 4}]}',
        *MISPLACED_BRACES,
    ]
    return [
        (3 * i + 1, line)
        for i, line in enumerate(valid_lines[:50] + edge_cases + valid_lines[50:])
    ]


def _generate_changes(rng):
    rows = []
    for change_id in range(150):
        changed_at = NEW_YEAR + timedelta(hours=rng.randrange(60))
        op = rng.choice(["upsert"] * 12 + ["delete"] * 3 + ["touch", "UPSERT", None])
        payload = (
            _random_article(rng, change_id) if op != "delete" or change_id % 2 else {}
        )
        rows.append(
            payload
            | {
                "change_id": change_id,
                "op": op,
                "id": rng.choice(
                    ["a1"] * 8
                    + [f"a{rng.randrange(60, 130)}"] * 14
                    + ["twice", "", None]
                ),
                "title": rng.choice(
                    [payload.get("title")] * 6 + ["Harbour ferries live", "", None]
                ),
                "changed_at": None if change_id % 40 == 7 else changed_at,
                "arrived_at": changed_at + timedelta(hours=rng.choice([0, 0, 1, 50])),
            }
        )
    return rows + rng.sample(rows, 12)


def _generate_requests(rng):
    misspellings = [
        "harbor",
        "hrabour",
        "budgte",
        "q7",
        "lighthouse harvest",
        "goalkeeper" * 3,
    ]
    rows = []
    for request_id in range(500):
        requested_at = NEW_YEAR + timedelta(
            minutes=10 * rng.randrange(200), microseconds=rng.choice([0, 0, 0, 1])
        )
        delay = timedelta(minutes=rng.choice([0, 0, 0, 1, 60, 61, -60, -61, 3000]))
        text = rng.choice(
            [
                rng.choice(QUERIES),
                _random_sentence(rng, 2),
                "harbour ferries",
                rng.choice([None, *misspellings]),
            ]
        )
        user_id = rng.choice([1, 1, rng.randrange(2, 6), rng.randrange(500), None])
        rows.append(
            (
                request_id,
                user_id,
                None if request_id % 50 == 3 else requested_at,
                requested_at + delay,
                text,
            )
        )
    return rows + rng.sample(rows, 20)


def _generate_judgments(rng):
    grades = [0, 0, 1, 2, 3, None, 4, -1]
    assessors = ["t", "T", "u", "", None]
    rows = [
        (
            judgment_id,
            rng.choice([2, 8, 20, 14, 999]),
            rng.randrange(99),
            assessors[judgment_id % 5],
            rng.choice(grades),
        )
        for judgment_id in range(300)
    ]
    # Two assessors who agree on their only query-document pair, and one who overlaps with no other assessor.
    return [
        *rows,
        (300, 999, 1000, "twin", 2),
        (301, 999, 1000, "other twin", 2),
        (302, 999, 1001, "loner", 1),
    ]


def tables():
    rng = random.Random(7)
    articles = _generate_articles(rng)
    return {
        "articles": articles,
        "article_lines": _generate_lines(articles),
        "article_changes": _generate_changes(rng),
        "query_lines": [(2 * i, text) for i, text in enumerate(QUERIES, 1)],
        "stopwords": [(word,) for word in STOPWORDS],
        "search_log": _generate_requests(rng),
        "judgments": _generate_judgments(rng),
    }


def write_archive(folder, rows_by_table):
    """Write every archive table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(f"{folder}/{name}.parquet", rows_by_table.get(name, []), schema)
    return str(folder)
