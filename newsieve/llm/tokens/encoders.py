"""Select the fastest exact encoder for a ``tokenizers`` file."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import suppress
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from newsieve.llm.ragged import RaggedArray, distinct, split_words
from newsieve.llm.tokens.byte_bpe import (
    ByteBpe,
    has_plain_special_tokens,
    matches_settings,
    read_tokenizer,
)
from newsieve.llm.tokens.merges import MergeTable
from newsieve.llm.tokens.pieces import NUMBER, is_char_start, classify_bytes
from newsieve.sources.files import Location

# Normalisation and pre-tokenization settings of lowercasing tokenizers with end-of-word suffixes (Radford et al. 2021).
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
# Latin, Greek and Cyrillic characters and punctuation that are unchanged by NFC, lowercase to a single character, and
# are neither whitespace nor the start of a contraction or special token.
_PLAIN_WORD_PATTERN = r"^[!-&(-;=-~¡-įı-ſΑ-ΡΣ-ώЀ-џ‐-‧]*$"


class LibraryEncoder:
    """Fallback encoder that supports any tokenizer by delegating to the ``tokenizers`` library."""

    def __init__(self, spec: Mapping[str, Any]):
        self._source = json.dumps({**spec, "truncation": None, "padding": None})

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._source)

    def encode(self, strings: pa.Array) -> RaggedArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings.to_pylist()
        ]
        return RaggedArray.of_lists(pa.array(ids, pa.list_(pa.int32())))


class WordBpe:
    """Lowercasing BPE with end-of-word suffixes. It drops whitespace, so each distinct word is encoded once per batch."""

    def __init__(self, spec: Mapping[str, Any]):
        split_config, byte_level_config = (spec["pre_tokenizer"] or {}).get(
            "pretokenizers", (None, None)
        )
        if not (
            matches_settings(spec["normalizer"], normalizers=_WORD_NORMALIZERS)
            and matches_settings(
                split_config,
                pattern=_WORD_SPLIT_PATTERN,
                behavior="Removed",
                invert=True,
            )
            and matches_settings(
                byte_level_config,
                type="ByteLevel",
                add_prefix_space=False,
                use_regex=False,
            )
            and spec["model"].get("end_of_word_suffix")
            and has_plain_special_tokens(spec)
            and all(
                "<" in token["content"] and len(token["content"].split()) == 1
                for token in spec["added_tokens"]
            )
        ):
            raise ValueError("expected a lower-casing BPE tokenizer with word ends")
        self._merges = MergeTable(spec["model"])
        self._library = LibraryEncoder(spec)

    def _encode_plain(self, words: RaggedArray) -> RaggedArray:
        classes = classify_bytes(words.values)
        is_piece_start = np.ones(len(words.values) + 1, bool)
        is_piece_start[1:-1] = (classes[1:] != classes[:-1]) | (
            (classes == NUMBER) & is_char_start(words.values)
        )[1:]
        is_piece_start[words.offsets] = True
        pieces = RaggedArray(words.values, np.flatnonzero(is_piece_start))
        unique_pieces, piece_indices = distinct(pieces.to_binary())
        piece_bytes = RaggedArray.of_bytes(unique_pieces)
        symbols = piece_bytes.values.astype(np.int32)
        symbols[piece_bytes.ends - 1] += 256
        merged = self._merges.merge(RaggedArray(symbols, piece_bytes.offsets))
        ids = RaggedArray(self._merges.ids[merged.values], merged.offsets)
        return ids.take(piece_indices).joined(
            np.searchsorted(pieces.offsets, words.offsets)
        )

    def encode(self, strings: pa.Array) -> RaggedArray:
        words, word_indices = split_words(strings)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        ids = self._encode_plain(
            RaggedArray.of_bytes(pc.utf8_lower(pc.if_else(is_plain, words, "")))
        )
        fallback_indices = np.flatnonzero(~is_plain.to_numpy(zero_copy_only=False))
        return (
            ids.replaced(
                fallback_indices, self._library.encode(words.take(fallback_indices))
            )
            .take(word_indices.values)
            .joined(word_indices.offsets)
        )


def load_encoder(path: Location) -> ByteBpe | WordBpe | LibraryEncoder:
    """Load an encoder that encodes full texts without adding special tokens, truncating or padding."""
    spec = read_tokenizer(path)
    for encoder_cls in (ByteBpe, WordBpe):
        with suppress(ValueError):
            return encoder_cls(spec)
    return LibraryEncoder(spec)
