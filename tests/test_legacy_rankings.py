"""Check that the OBSERVED profile reproduces three legacy ranking files, given only aggregate corpus statistics."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from newsieve import OBSERVED, run_search
from newsieve.sources.ranking_files import read_rankings

ARTICLES, AVERAGE_CHARS = 5000, 3194
EXPECTED_MATCH_COUNTS = {
    "finance": 16,
    "james": 16,
    "bond": 6,
    "facebook": 41,
    "ipo": 20,
}

# Results for each query in rank order, as (score, processed title length, title).
EXPECTED_RANKINGS = {
    "finance": [
        (8.085776668072048, 32, "Debbie Layfield, CIA finance officer"),
        (8.075939140664406, 34, "Time to consider mass mortgage refinancings"),
        (8.075425896059526, 20, "Catching a financial thief"),
        (
            8.05256629432119,
            38,
            "By promoting mortgage refinancing, Obama could win big",
        ),
        (8.039634309806287, 40, "How D.C. interests sidestep campaign finance limits"),
        (8.032954233058131, 41, "James Grippando’s financial thriller ‘Need You Now’"),
        (
            8.026159829205568,
            42,
            "Mitt Romney’s flawed plan to ‘fix’ campaign financing",
        ),
        (
            7.97668863216121,
            49,
            "For some black women, economy and willingness to aid family strains finances",
        ),
        (
            7.933454306906689,
            55,
            "Developer of Maryland housing office in Prince George’s has financial troubles",
        ),
        (
            7.933454306906689,
            55,
            "Book World: In ‘Bond Girl’ by Erin Duffy, a woman takes on high finance",
        ),
    ],
    "james bond": [
        (
            4.374747795434772,
            32,
            "When Romney ran Bain Capital, his word was not his bond",
        ),
        (
            4.355972486957251,
            40,
            "Suspect in 3 Maryland home invasions held without bond",
        ),
        (
            4.337493767394178,
            46,
            "Melissa Bondi, Arlington board candidate, has tax lien",
        ),
        (
            4.330972691969888,
            48,
            "Suspect denied bond in Va. activist Lenny Harris’s death",
        ),
        (
            4.324354660376519,
            50,
            "In Iowa caucuses, Rick Santorum is counting on his personal bonds with voters",
        ),
        (
            4.30760039740043,
            55,
            "Book World: In ‘Bond Girl’ by Erin Duffy, a woman takes on high finance",
        ),
        (4.048487208046041, 29, "James T. Pearce, CIA editor, artist"),
        (4.045027025631819, 31, "On Love: Katie Rost weds James Orsini"),
        (4.045027025631819, 31, "On Love: Jennifer Shevchek and James Meeks"),
        (4.040525778549812, 33, "James R. Golden, Ford lawyer and lobbyist"),
    ],
    "on Facebook IPO": [
        (8.79922342114403, 36, "Facebook IPO: Who are Facebook’s shareholders?"),
        (7.7132814437283, 25, "Facebook’s IPO: Putting it in context"),
        (7.7132814437283, 25, "Facebook and the big IPO letdown"),
        (7.7132814437283, 25, "What to expect from Facebook’s IPO filing"),
        (7.707783216388828, 28, "Facebook IPO: Top 10 surprises"),
        (
            7.704315340844897,
            29,
            "Facebook IPO: A look at what we learned from the filings",
        ),
        (
            7.695583402525884,
            31,
            "Facebook IPO: How big will it be and what’s the significance?",
        ),
        (7.673009900376056, 35, "Report: Facebook to file for $5 billion IPO"),
        (
            7.660021494190117,
            37,
            "The Download: Could Facebook’s IPO lift other data firms?",
        ),
        (7.646295897409885, 39, "Facebook: How rich will an IPO make Mark Zuckerberg?"),
    ],
}

# The legacy stop word list is no longer available. It made this title four characters shorter than the default list does.
KNOWN_DIFFERENCE = ("finance", 8)


def test_scoring_model_reproduces_all_legacy_scores(stored):
    postings = []
    for query, results in EXPECTED_RANKINGS.items():
        words = [
            word for word in query.lower().split() if word in EXPECTED_MATCH_COUNTS
        ]
        for rank, (score, length, title) in enumerate(results):
            counts = {
                word: title.lower().count(word.removesuffix("e")) for word in words
            }
            postings += [
                (query, rank, score, len(words), tf, length, EXPECTED_MATCH_COUNTS[w])
                for w, tf in counts.items()
                if tf
            ]
    schema = "query string, rank int, legacy double, size int, tf long, doc_length long, corpus_frequency long"
    corpus_stats = {
        "corpus_documents": lit(2 * ARTICLES),
        "average_length": lit(float(AVERAGE_CHARS)),
    }

    results = (
        stored(postings, schema)
        .withColumns(corpus_stats)
        .groupBy("query", "rank", "legacy")
    )
    rows = results.agg(F.sum(OBSERVED.model() / col("size")).alias("score")).collect()
    assert len(rows) == 30
    assert [row.score for row in rows] == pytest.approx(
        [row.legacy for row in rows], abs=1e-13
    )


def test_search_job_reproduces_legacy_rankings_end_to_end(spark, tmp_path):
    titles = list(
        dict.fromkeys(
            title for results in EXPECTED_RANKINGS.values() for *_, title in results
        )
    )
    # Pad with synthetic articles to match the known corpus statistics. Their titles are long so that they rank low.
    missing_counts = {
        word: count - " ".join(titles).lower().count(word.removesuffix("e"))
        for word, count in EXPECTED_MATCH_COUNTS.items()
    }
    titles += [
        f"{word} {'z' * 70}"
        for word, count in missing_counts.items()
        for _ in range(count)
    ]
    titles += [""] * (ARTICLES - len(titles))
    body = [{"content": "x" * (AVERAGE_CHARS - 2)}]
    (tmp_path / "news.jsonl").write_text(
        "\n".join(json.dumps({"title": t, "contents": body}) for t in titles[::-1])
    )
    (tmp_path / "queries.txt").write_text("\n".join(EXPECTED_RANKINGS))

    run_search(
        spark,
        tmp_path / "queries.txt",
        tmp_path / "news.jsonl",
        tmp_path / "out",
        profile=OBSERVED,
    )
    actual = {
        (row.header, row.rank): row
        for row in read_rankings(spark, tmp_path / "out").collect()
    }
    expected = {
        (query, rank): row
        for query, rows in EXPECTED_RANKINGS.items()
        for rank, row in enumerate(rows, 1)
    }
    assert {key: row.title for key, row in actual.items()} == {
        key: row[2] for key, row in expected.items()
    }
    assert [
        key for key, row in actual.items() if abs(row.score - expected[key][0]) > 1e-13
    ] == [KNOWN_DIFFERENCE]
    assert (
        actual["on Facebook IPO", 1].file_name
        == "result.on_Facebook_IPO.documentranking"
    )
