"""Byte-level BPE using speculative encoding and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible (Berglund and van der
Merwe 2023). A cheap greedy longest match therefore proposes tokens, all adjacent pairs are verified in one batch, and
only words with an incompatible pair fall back to step-by-step merging.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa

from newsieve.llm.ragged import RaggedArray, distinct, concat_ranges
from newsieve.llm.tokens.lookups import MISSING, ByteTrie
from newsieve.llm.tokens.merges import LOCKSTEP_BYTES, MergeTable, byte_alphabet
from newsieve.llm.tokens.pieces import classify_bytes, piece_start_mask
from newsieve.sources.files import Location


def read_tokenizer(path: Location) -> dict[str, Any]:
    """Read a ``tokenizers`` JSON file from the driver's local filesystem."""
    return json.loads(Path(path).read_text("utf-8"))


def matches_settings(section: Mapping[str, Any] | None, **expected: Any) -> bool:
    """Return whether a section of a tokenizer file has the expected settings."""
    return all((section or {}).get(name) == value for name, value in expected.items())


def has_plain_special_tokens(spec: Mapping[str, Any]) -> bool:
    """Return whether all added tokens are matched literally, with no stripping or word-boundary rules."""
    return all(
        matches_settings(token, single_word=False, lstrip=False, rstrip=False)
        for token in spec["added_tokens"]
    )


class ByteBpe:
    """Byte-level BPE encoder that gives the same ids as ``tokenizers`` and recognises special tokens in the text."""

    @staticmethod
    def supports(spec: Mapping[str, Any]) -> bool:
        is_byte_level = matches_settings(
            spec["pre_tokenizer"],
            type="ByteLevel",
            add_prefix_space=False,
            use_regex=True,
        )
        return (
            is_byte_level
            and spec["normalizer"] is None
            and has_plain_special_tokens(spec)
        )

    def __init__(self, spec: Mapping[str, Any]):
        if not self.supports(spec) or spec["model"].get("end_of_word_suffix"):
            raise ValueError(
                "expected a byte-level BPE tokenizer without a normaliser, prefix space or word ends"
            )
        self.merges = MergeTable(spec["model"])
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        vocabulary = spec["model"]["vocab"]
        id_to_bytes = {
            id_: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, id_ in vocabulary.items()
        }
        symbol_bytes = [id_to_bytes[id_] for id_ in self.merges.ids.tolist()]
        self.symbols = {
            symbol_bytes[symbol]: symbol
            for symbol in np.flatnonzero(self.merges.reachable()).tolist()
        }
        self.symbol_lengths = np.array(list(map(len, symbol_bytes)))
        self._trie = ByteTrie(self.symbols)
        id_to_bytes |= {id_: token for token, id_ in self.specials.items()}
        self.spellings = RaggedArray.of_bytes(
            pa.array([id_to_bytes.get(id_) for id_ in range(max(id_to_bytes) + 1)])
        )

    def find_specials(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the special tokens in the texts."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
        )
        bounds = (
            zip(texts.starts.tolist(), texts.ends.tolist()) if self.specials else ()
        )
        spans = [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(texts.values.data, start, end)
        ]
        return tuple(np.array(spans, np.int64).reshape(-1, 2).T)

    def speculate(self, words: RaggedArray) -> RaggedArray:
        """Propose symbols for each word by greedy longest match. Very long words are matched in parallel chunks."""
        symbols = np.full(len(words.values), MISSING, np.int32)
        num_chunks = -(-words.lengths // LOCKSTEP_BYTES)
        positions = np.repeat(
            words.starts, num_chunks
        ) + LOCKSTEP_BYTES * concat_ranges(np.zeros_like(num_chunks), num_chunks)
        ends = np.minimum(positions + LOCKSTEP_BYTES, np.repeat(words.ends, num_chunks))
        while len(positions):
            longest_matches = np.empty(len(positions), np.int32)
            for indices, matched_symbols in self._trie.matches(
                words.values, positions, ends - positions
            ):
                longest_matches[indices] = matched_symbols
            symbols[positions] = longest_matches
            positions = positions + self.symbol_lengths[longest_matches]
            unfinished = np.flatnonzero(positions < ends)
            positions = positions[unfinished]
            ends = ends[unfinished]
        return RaggedArray(symbols, words.offsets).keep(symbols != MISSING)

    def refuted(self, proposals: RaggedArray) -> np.ndarray:
        """Return the indices of the words whose proposed symbols contain an incompatible adjacent pair."""
        word_indices = proposals.owners
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_compatible = self.merges.compatible(
            proposals.values[pair_starts], proposals.values[pair_starts + 1]
        )
        return np.flatnonzero(np.bincount(word_indices[pair_starts[~is_compatible]]))

    def encode_words(self, words: RaggedArray) -> RaggedArray:
        proposals = self.speculate(words)
        rejected = self.refuted(proposals)
        symbols = proposals.replaced(rejected, self.merges.merge(words.take(rejected)))
        return RaggedArray(self.merges.ids[symbols.values], symbols.offsets)

    def encode(self, strings: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        texts = RaggedArray.of_bytes(strings)
        starts, ends = self.find_specials(texts)
        segments = RaggedArray(
            texts.values, np.sort(np.concatenate([texts.offsets, starts, ends]))
        )
        is_piece_start = piece_start_mask(segments, classify_bytes(texts.values))
        is_piece_start[concat_ranges(starts + 1, ends - starts - 1)] = False
        pieces = RaggedArray(texts.values, np.flatnonzero(is_piece_start))
        words, word_indices = distinct(pieces.to_binary())
        ids = self.encode_words(RaggedArray.of_bytes(words))
        if len(
            special_indices := np.unique(
                word_indices[np.searchsorted(pieces.offsets, starts)]
            )
        ):
            special_ids = np.array(
                [
                    self.specials[word]
                    for word in words.take(special_indices).to_pylist()
                ]
            )
            ids = ids.replaced(
                special_indices,
                RaggedArray(special_ids, np.arange(len(special_indices) + 1)),
            )
        return ids.take(word_indices).joined(
            np.searchsorted(pieces.offsets, texts.offsets)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.spellings))
        ids = ids if in_vocab.all() else ids.keep(in_vocab)
        raw_bytes = self.spellings.take(ids.values).joined(ids.offsets).to_binary()
        try:
            return raw_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in raw_bytes.to_pylist()],
                pa.string(),
            )
