"""Tests comparing repeated-passage detection with a sliding-window reference, and the merge sort with ``sorted``."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsieve.llm import reports
from newsieve.llm.suffixes import loser_tree
from newsieve.llm.suffixes.merge_sort import SortedStrings
from newsieve.llm.suffixes.repeats import remove_repeats, with_repeated_spans
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import assert_rows


def brute_force_spans(rows, length=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", removal_mask)]


def assert_spans(docs_df, rows, length=50):
    actual_df = with_repeated_spans(docs_df, length).select("doc_id", "text", "spans")
    assert_rows(
        actual_df,
        [(*row, spans) for row, spans in zip(rows, brute_force_spans(rows, length))],
    )


def with_lcps(strings):
    return [
        (len(os.path.commonprefix([previous, string])), string)
        for previous, string in zip([b"", *strings], strings)
    ]


WORDS = st.text("ab\0", min_size=5, max_size=5).map(str.encode)


@given(st.lists(st.lists(WORDS, max_size=12), max_size=9))
@settings(database=None, deadline=None)
def test_loser_tree_yields_sorted_strings_with_lcps(runs):
    merged = loser_tree.merge_runs([iter(with_lcps(sorted(run))) for run in runs], 5)
    assert list(merged) == with_lcps(sorted(word for run in runs for word in run))


def test_merge_skips_known_common_prefixes(monkeypatch):
    bytes_compared = []
    original_common_prefix = loser_tree.common_prefix

    def common_prefix_spy(a, b, known_lcp):
        bytes_compared.append(original_common_prefix(a, b, known_lcp) - known_lcp)
        return known_lcp + bytes_compared[-1]

    monkeypatch.setattr(loser_tree, "common_prefix", common_prefix_spy)
    strings = [b"p" * 100 + b"%04d" % number for number in range(2000)]
    assert (
        len(
            list(
                loser_tree.merge_runs(
                    [iter(with_lcps(strings[run::8])) for run in range(8)], 104
                )
            )
        )
        == 2000
    )
    assert sum(bytes_compared) <= 8 * 104 + len(strings)


@given(st.lists(st.tuples(WORDS, st.booleans()), max_size=30))
@settings(database=None, deadline=None)
def test_front_coded_pages_round_trip(flagged_words):
    strings = np.frombuffer(
        bytearray(b"".join(word for word, _ in flagged_words)), np.uint8
    ).reshape(-1, 5)
    keep_mask = [keep for _, keep in sorted(flagged_words)]
    decoded = [
        entry
        for page in SortedStrings.of(strings).pages(0, np.array(keep_mask, bool))
        for entry in page.strings()
    ]
    assert decoded == with_lcps([word for word, keep in sorted(flagged_words) if keep])


def test_report_on_sample_corpus(spark, data_dir, sample_texts):
    def build_expected_row(doc_id, text, spans):
        cleaned = data = text.encode()
        for start, end in reversed(spans):
            cleaned = cleaned[:start] + cleaned[end:]
        return (
            doc_id,
            len(data),
            len(data) - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )

    expected = [
        build_expected_row(*row, spans)
        for row, spans in zip(sample_texts, brute_force_spans(sample_texts))
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_rows(reports.suffix_dedup(spark, data_dir), expected)


def test_edge_cases_and_repeats_near_min_length(documents):
    source = "".join(random.Random(0).choices("abcdefghij", k=3000))
    excerpt_rows = [
        (20 + n, f"<{n}>{source[60 * n :][: 48 + n % 5]}</{n}>") for n in range(45)
    ]
    rows = [
        *edge_case_rows(),
        (11, source),
        (12, "a" * 50),
        (13, "ab" * 90),
        (14, "b" + "ab" * 30),
        *excerpt_rows,
    ]
    assert_spans(documents(rows, "spans", "block", "checksum", "offset"), rows)


def test_multiple_runs_ranges_merge_levels_and_segments(
    documents, monkeypatch, as_if_large
):
    for name, value in {
        "PAGE_STRINGS": 7,
        "FAN_IN": 3,
        "RANGE_STRINGS": 1500,
        "_BATCH_STRINGS": 50,
    }.items():
        monkeypatch.setattr(f"newsieve.llm.suffixes.merge_sort.{name}", value)
    monkeypatch.setattr("newsieve.llm.blocks.BLOCK_BYTES", 3000)
    monkeypatch.setattr("newsieve.llm.suffixes.anchors._PART_WINDOWS", 100)
    monkeypatch.setattr("newsieve.llm.suffixes.repeats.SEGMENT_BYTES", 64)
    rng = random.Random(1)
    rows = [
        (rng.randrange(-40, 40), "".join(rng.choices("a\0", k=rng.randrange(300))))
        for _ in range(100)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, 4)} a passage that is in a third of all rows {generate_text(-n, 4)}",
        )
        for n in range(50)
    ]
    assert_spans(documents(rows), rows, length=17)


def test_periodic_texts_with_varying_length_and_context(documents):
    rng = random.Random(2)
    patterns = [
        "-",
        "=-",
        "Der ",
        "tick tock tack ",
        "a unit that is longer than a seed is; ",
    ]
    rows = [
        (
            n,
            "".join(
                rng.choice(patterns) * rng.randrange(70) + str(n % 7) for _ in range(4)
            ),
        )
        for n in range(60)
    ]
    assert_spans(documents(rows), rows)


def test_removal_preserves_columns_and_utf8_boundaries(documents):
    shared = "x" * 25 + "y" * 25
    rows = [
        (1, f"Ā{shared}日"),
        (2, f"a ŀ{shared}旦 b"),
        (3, shared),
        (4, None),
        (5, "short"),
    ]
    cleaned_df = remove_repeats(documents(rows, "spans", "a.b"))
    assert cleaned_df.columns == ["doc_id", "text", "spans", "a.b"]
    assert_rows(
        cleaned_df,
        [
            (*row, "theirs", "theirs")
            for row in (rows[0], (2, "a  b"), (3, ""), *rows[3:])
        ],
    )


def test_empty_input(documents):
    assert_spans(documents([]), [])


def test_rejects_out_of_range_length(documents):
    with pytest.raises(ValueError, match="length"):
        with_repeated_spans(documents([]), 8)
