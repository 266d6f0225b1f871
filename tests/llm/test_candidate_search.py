"""Tests that skipping ordinary words misses no PII candidates. All names, addresses and credentials are synthetic."""

import random

from pyspark.sql.functions import col, lit, regexp_extract_all

from newsieve.llm.pii.detection import CANDIDATE_PATTERN, candidates
from newsieve.llm.pii.people import extract_name_candidates

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    ",",
    ".",
    ":",
    "=",
    "plain",
    "été",
    "stub",
    "born on ",
    "née le ",
    "1984-02-27",
    "token",
    "abcd1234efgh",
    "@mail.example.com",
    "Dr. ",
    "Ode",
    "12 rue ",
    "555-867-5309",
    "王小明",
    "😀",
    "ab:cd:ef:",
]


def test_optimized_search_matches_full_regex_scan(documents, sample_texts):
    rng, text = random.Random(0), col("text")
    fuzz_rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 40))) for i in range(5000)
    ]
    matches_df = documents(fuzz_rows + sample_texts).select(
        candidates(text), regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)
    )
    actual, expected = zip(*matches_df.collect())
    assert actual == expected and sum(map(len, expected)) > 5000


def test_long_text_without_candidates_is_scanned_in_linear_time(documents):
    docs_df = documents(
        [
            (i, f"{filler * 500_000} г-н Оде")
            for i, filler in enumerate(["a", "é", "#", "a b "])
        ]
    )
    matches = docs_df.select(
        candidates(col("text")), extract_name_candidates(col("text"))["word"]
    ).collect()
    assert list(map(tuple, matches)) == [(["Оде"], ["Оде"])] * 4
