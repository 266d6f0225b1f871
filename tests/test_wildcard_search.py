"""Compare wildcard search on the trigram index with a full scan using fnmatch."""

import random
from fnmatch import fnmatchcase

import pytest

from newsieve import Archive, schemas
from newsieve.cli import main
from newsieve.functions.wildcards import required_trigrams
from newsieve.jobs.trigram_index import TrigramIndex
from tests.brute_force.model import block_contents
from tests.support import article, assert_rows, write_parquet

PATTERNS_SCHEMA = "no long, pattern string"
EDGE_CASE_PATTERNS = [
    "f?nanc*budget",
    "HARBOUR",
    "harbour",
    "harbour",
    "naïve ? orch",
    "NAÏVE",
    "🌿",
    "tab??break",
    "tab*end",
    "?",
    "*",
    "",
    "a*b",
    "ar?o",
    "**ferr**ies*",
    'href="https://news.example/?#',
    "example.?",
    ".*",
    "\\",
    "(",
    "[a-z]",
    "$1",
    "\\E",
    "kelvin",
    "echo*" * 40 + "never",
    "echo*" * 40,
    "harbour?ferries",
    "zzqxv",
    "keeper?",
    "?" * 300,
]


def ascii_lower(text):
    return text.encode().lower().decode()


def full_scan(articles, pattern_rows):
    for *key_values, pattern in pattern_rows:
        glob = f"*{ascii_lower(pattern).replace('[', '[[]')}*"
        for doc in articles:
            fields = enumerate([doc["title"], *block_contents(doc)])
            if matches := [
                i
                for i, text in fields
                if text is not None and fnmatchcase(ascii_lower(text), glob)
            ]:
                yield *key_values, pattern, doc["doc_id"], len(matches), matches[0]


def sample_wildcard_patterns(articles, count):
    """Yield random substrings of the article texts with some characters replaced by wildcards."""
    rng = random.Random(7)
    texts = [text for doc in articles for text in block_contents(doc) if text]
    for text in rng.choices(texts, k=count):
        start = rng.randrange(len(text))
        yield "".join(
            rng.choices([char, "?", "*"], [12, 1, 1])[0]
            for char in text[start : start + rng.randint(3, 20)]
        )


@pytest.mark.parametrize("large", [False, True])
def test_index_search_matches_full_scan(
    spark, models, stored, tmp_path, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("newsieve.functions.wildcards._SLOT_BITS", 4)
        monkeypatch.setattr("newsieve.functions.wildcards._BLOCK_BYTES", 500)
        monkeypatch.setattr("newsieve.jobs.trigram_index._MAX_LISTED_TRIGRAMS", 0)
    awkward = models("awkward")
    TrigramIndex.build(Archive(spark, awkward.folder).articles, tmp_path / "index")
    pattern_rows = list(
        enumerate(
            [*EDGE_CASE_PATTERNS, *sample_wildcard_patterns(awkward.articles, 100)]
        )
    )
    matches_df = TrigramIndex(spark, tmp_path / "index").search(
        stored([*pattern_rows, (-1, None)], PATTERNS_SCHEMA)
    )
    assert_rows(matches_df, full_scan(awkward.articles, pattern_rows))


def test_only_candidates_are_verified(stored, tmp_path):
    texts = [
        "taxis were refinanced",
        "Refinanced taxis",
        "finance alone",
        *(f"common filler {i}" for i in range(500)),
    ]
    index = TrigramIndex.build(
        stored(
            [article(i, None, text) for i, text in enumerate(texts)], schemas.ARTICLES
        ),
        tmp_path / "ix",
    )
    patterns_df = stored([(1, "f?nance*tax")], "number long, pattern string")
    assert (
        index.candidates(
            patterns_df.withColumn("trigrams", required_trigrams("pattern"))
        ).count()
        == 2
    )
    assert_rows(index.search(patterns_df), [(1, "f?nance*tax", 1, 1, 1)])


def test_cli_builds_and_searches_index(spark, models, tmp_path, capsys):
    awkward = models("awkward")
    index_args = ["--index", f"{tmp_path}/index"]
    (tmp_path / "patterns.txt").write_text("light*keep\n\nb?dg\n")
    command = [
        "search-wildcards",
        *index_args,
        "--patterns",
        f"{tmp_path}/patterns.txt",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(command) == 1 and "no complete trigram index" in capsys.readouterr().err
    for archive in (models("empty"), awkward):
        assert (
            main(
                [
                    "build-trigram-index",
                    "--articles",
                    f"{archive.folder}/articles.parquet",
                    *index_args,
                ]
            )
            == 0
        )
    assert main(command) == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        full_scan(awkward.articles, [(1, "light*keep"), (3, "b?dg")]),
    )


def test_updated_index_matches_full_scan_of_current_articles(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr("newsieve.sources.store._PARTS_PER_MERGE", 3)
    initial = [
        article(i, f"Harbour news {i}", "Ferries run", "Taxis were refinanced")
        for i in range(20)
    ]
    revised = [
        article(3, "Storm news", "Ferries stay in port"),
        article(4, None),
        article(50, "ab", "Harbour taxes"),
    ]
    batches = [revised, [], revised, [article(4, "Harbour again")]]
    current = {doc["doc_id"]: doc for doc in initial}
    pattern_rows = list(
        enumerate(
            [
                "harbour",
                "ferries*port",
                "ferries run",
                "f?nance",
                "news 4",
                "tax",
                "ab",
                "*",
            ]
        )
    )
    TrigramIndex.build(stored(initial, schemas.ARTICLES), tmp_path / "index")
    for i, batch in enumerate(batches):
        write_parquet(tmp_path / f"{i}.parquet", batch, schemas.ARTICLES)
        assert (
            main(
                [
                    "update-trigram-index",
                    f"--articles={tmp_path}/{i}.parquet",
                    f"--index={tmp_path}/index",
                ]
            )
            == 0
        )
        current |= {doc["doc_id"]: doc for doc in batch}
        matches_df = TrigramIndex(spark, tmp_path / "index").search(
            stored(pattern_rows, PATTERNS_SCHEMA)
        )
        assert_rows(matches_df, full_scan(current.values(), pattern_rows))
