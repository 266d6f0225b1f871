"""Test encoding, decoding and prefix token counts against the tokenizers library."""

import hashlib
import json
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsieve.llm import reports
from newsieve.llm.ragged import RaggedArray
from newsieve.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from newsieve.llm.tokens.byte_bpe import ByteBpe, read_tokenizer
from newsieve.llm.tokens.coding import decode_ids, encode_texts
from newsieve.llm.tokens.counting import (
    longest_prefix,
    tokens_in_prefix,
    truncate_texts,
    with_prefix_counts,
)
from newsieve.llm.tokens.encoders import LibraryEncoder, WordBpe, load_encoder
from newsieve.llm.tokens.merges import byte_alphabet
from newsieve.llm.tokens.prefixes import PrefixCounter
from tests.llm.corpora import edge_case_rows
from tests.support import assert_rows

TOKENIZER_FILE = resolve_tokenizer_path(BYTE_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *"a the ing r e l 1 23 ² ' 's 're 'll ! ... é e\u0301 ß İ Σ Жук 日本 😀 \0".split(),
    *["<|endoftext|>", "<|startoftext|>", "<|", "|>"],
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "a" * 110,
        "-" * 100,
    ],
]
TEXT = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=8
).map("".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=6)
FUZZ_SETTINGS = settings(database=None, deadline=None, max_examples=150)


@pytest.fixture(scope="module")
def bpe():
    return load_encoder(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def word_bpe():
    return load_encoder(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def counter(bpe):
    return PrefixCounter(bpe)


def listed(rows):
    return [row.tolist() for row in rows]


def prefix_counts(tokenizer, text):
    return [len(tokenizer.encode(text[: end + 1])) for end in range(len(text))]


@FUZZ_SETTINGS
@given(TEXTS)
def test_byte_bpe_matches_library_and_round_trips(bpe, byte_library, texts):
    ids = bpe.encode(pa.array(texts))
    assert listed(ids) == [byte_library.encode(text).ids for text in texts]
    assert bpe.decode(ids).to_pylist() == texts


@FUZZ_SETTINGS
@given(TEXTS)
def test_word_bpe_matches_library(word_bpe, word_library, texts):
    assert isinstance(word_bpe, WordBpe)
    assert listed(word_bpe.encode(pa.array(texts))) == [
        word_library.encode(text).ids for text in texts
    ]


def test_encoders_match_library_on_common_unicode_scripts(
    bpe, word_bpe, byte_library, word_library
):
    texts = [f"a{chr(code_point)}{chr(code_point)}1" for code_point in range(0x2100)]
    for encoder, tokenizer in ((bpe, byte_library), (word_bpe, word_library)):
        assert listed(encoder.encode(pa.array(texts))) == [
            tokenizer.encode(text).ids for text in texts
        ]


@FUZZ_SETTINGS
@given(TEXTS)
def test_prefix_counts_match_encoding_each_prefix_separately(
    counter, byte_library, texts
):
    assert listed(counter.count(pa.array(texts))) == [
        prefix_counts(byte_library, text) for text in texts
    ]


def test_rejects_only_incorrect_speculative_encodings(bpe, sample_texts):
    words = RaggedArray.of_bytes(
        pa.array(
            sorted({f" {word}" for _, text in sample_texts for word in text.split()})
        )
    )
    candidates = bpe.speculate(words)
    mismatches = [
        i
        for i, pair in enumerate(zip(candidates, bpe.merges.merge(words)))
        if not np.array_equal(*pair)
    ]
    assert 0 < len(mismatches) < len(words)
    assert bpe.refuted(candidates).tolist() == mismatches


def test_handles_token_unreachable_by_merges():
    spec = read_tokenizer(TOKENIZER_FILE)
    merges = [["b", "c"], ["a", "b"], ["ab", "c"], ["a", "a"], ["aa", "a"]]
    tokens = byte_alphabet() + ["".join(merge) for merge in merges]
    spec["added_tokens"] = []
    spec["model"] |= {
        "vocab": {token: id_ for id_, token in enumerate(tokens)},
        "merges": merges,
    }
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    texts = list(map("".join, product("abc", repeat=6)))
    assert listed(ByteBpe(spec).encode(pa.array(texts))) == [
        tokenizer.encode(text).ids for text in texts
    ]
    counts = PrefixCounter(ByteBpe(spec)).count(pa.array(texts))
    assert listed(counts) == [prefix_counts(tokenizer, text) for text in texts]


def test_unsupported_tokenizer_falls_back_to_library_encoder(tmp_path, byte_library):
    (tmp_path / "lower.json").write_text(
        json.dumps(
            read_tokenizer(TOKENIZER_FILE) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    encoder = load_encoder(tmp_path / "lower.json")
    assert isinstance(encoder, LibraryEncoder)
    assert listed(encoder.encode(pa.array(["Hello THERE"]))) == [
        byte_library.encode("hello there").ids
    ]


def test_reports_match_library_on_sample_corpus(
    spark, data_dir, sample_texts, byte_library
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, text, byte_library.encode(text).ids) for doc_id, text in sample_texts
    ]
    assert_rows(
        reports.bpe_round_trip(spark, data_dir),
        [
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
            for doc_id, text, ids in encoded
        ],
    )
    assert_rows(
        reports.token_counts(spark, data_dir).drop("fit_chars", "fit_tokens"),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
            for doc_id, text, ids in encoded
        ],
    )


def test_encodes_and_decodes_edge_case_rows(documents, byte_library):
    result_df = decode_ids(
        encode_texts(
            documents(edge_case_rows(), "ids", "decoded", "a.b"), TOKENIZER_FILE
        ),
        TOKENIZER_FILE,
    )
    expected = [
        (*row, byte_library.encode(row[1] or "").ids, row[1] or "", "theirs")
        for row in edge_case_rows()
    ]
    assert_rows(result_df, expected)


def test_decoding_invalid_ids_matches_library(stored, byte_library):
    truncated_ids = byte_library.encode("日本").ids[:-1]
    decoded_df = decode_ids(
        stored(
            [(truncated_ids,), (None,), ([64, None, 99_999, -1, 65],)], "ids array<int>"
        ),
        TOKENIZER_FILE,
    )
    assert_rows(
        decoded_df.select("decoded"),
        [(byte_library.decode(truncated_ids),), ("",), ("ab",)],
    )


def test_precomputed_prefix_counts_support_any_token_budget(documents, byte_library):
    text = "We're   understanding\n\nit<|endoftext|> 日本"
    counts = prefix_counts(byte_library, text)
    counts_df = with_prefix_counts(
        documents([(1, text), (2, None)], "prefix_counts"), TOKENIZER_FILE
    )
    result_df = counts_df.select(
        *(longest_prefix("prefix_counts", budget) for budget in (0, 5, 99)),
        *(tokens_in_prefix("prefix_counts", num_chars) for num_chars in (0, 12, 99)),
    )
    assert_rows(
        result_df,
        [
            (0, len("We're   understanding"), len(text), 0, counts[11], counts[-1]),
            (0,) * 6,
        ],
    )


def test_counts_and_truncates_edge_case_rows(documents, byte_library):
    docs_df = documents(edge_case_rows(), "n_tokens", "over_limit")
    rows = truncate_texts(
        docs_df.withColumn("whole", docs_df["text"]), TOKENIZER_FILE, 20
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        total, counts = len(byte_library.encode(row.whole or "")), prefix_counts(
            byte_library, (row.whole or "")[:150]
        )
        max_chars = max(
            (i + 1 for i, count in enumerate(counts) if count <= 20), default=0
        )
        assert (row.n_tokens, row.over_limit, row.text) == (
            total,
            total > 20,
            row.whole and row.whole[:max_chars],
        )
        assert row.fit_tokens == len(byte_library.encode(row.text or ""))


def test_empty_input_returns_no_rows(documents):
    assert (
        encode_texts(documents([]), TOKENIZER_FILE).collect()
        == truncate_texts(documents([]), TOKENIZER_FILE, 5).collect()
        == []
    )
