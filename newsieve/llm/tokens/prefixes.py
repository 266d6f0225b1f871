"""Compute the exact token count of every prefix of a text using dynamic programming.

Removing the last token of a BPE encoding leaves the encoding of the remaining prefix. Of all tokens that end at a
given position, exactly one is compatible with the last token of the preceding prefix. That token is the last token at
this position, and the token count is the preceding prefix's count plus one.
"""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsieve.llm.ragged import RaggedArray, distinct, lengths_to_offsets, concat_ranges
from newsieve.llm.tokens.byte_bpe import ByteBpe
from newsieve.llm.tokens.lookups import ByteTrie
from newsieve.llm.tokens.merges import LOCKSTEP_BYTES
from newsieve.llm.tokens.pieces import (
    LETTER,
    is_char_start,
    classify_bytes,
    piece_start_mask,
    find_whitespace_runs,
)


class PrefixCounter:
    """Counts the tokens that ``bpe`` would produce for each prefix if it were encoded on its own."""

    def __init__(self, bpe: ByteBpe):
        self._bpe = bpe
        self._backwards = ByteTrie(
            {
                token_bytes[::-1]: token_id
                for token_bytes, token_id in bpe.symbols.items()
            }
        )

    @cached_property
    def _token_endings(self) -> set[bytes]:
        return {
            token_bytes[start:]
            for token_bytes in self._bpe.symbols
            for start in range(len(token_bytes))
        }

    def _of_long_word(self, word: bytes) -> list[int]:
        vocab = self._bpe.symbols
        suffixes = self._token_endings
        is_compatible = cache(self._bpe.merges.compatible_pair)
        last_tokens, counts = [-1], [0]
        for end in range(1, len(word) + 1):
            start = end - 1
            while start and word[start - 1 : end] in suffixes:
                start -= 1
            while (
                (token_id := vocab.get(word[start:end])) is None
                or start
                and not is_compatible(last_tokens[start], token_id)
            ):
                start += 1
            last_tokens.append(token_id)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _of_sorted_words(self, words: RaggedArray) -> np.ndarray:
        """Return the token count after each byte, vectorized across words. Adjacent words reuse shared prefixes."""
        data = words.values
        reversed_data = words.values[::-1]
        lengths = words.lengths
        last_tokens = np.zeros(len(data), np.int32)
        counts = np.zeros(len(data), np.int32)
        for start, end in zip(
            words.starts[lengths > LOCKSTEP_BYTES], words.ends[lengths > LOCKSTEP_BYTES]
        ):
            counts[start:end] = self._of_long_word(data[start:end].tobytes())
        positions = words.starts[lengths <= LOCKSTEP_BYTES]
        ends = words.ends[lengths <= LOCKSTEP_BYTES]
        prefix_ids = np.zeros(len(positions), np.int64)
        depth = 1
        while len(positions):
            is_new_prefix = np.diff(prefix_ids << 8 | data[positions], prepend=-1) != 0
            prefix_ids = np.cumsum(is_new_prefix) - 1
            prefix_positions = positions[is_new_prefix]
            matches = self._backwards.matches(
                reversed_data,
                len(data) - 1 - prefix_positions,
                np.full(len(prefix_positions), depth),
            )
            matched_prefixes, token_ids = map(np.concatenate, zip(*matches))
            token_lengths = self._bpe.symbol_lengths[token_ids]
            prev_positions = prefix_positions[matched_prefixes] - token_lengths
            is_first = token_lengths == depth
            valid_matches = np.flatnonzero(
                is_first
                | self._bpe.merges.compatible(last_tokens[prev_positions], token_ids)
            )
            selected = np.empty(len(prefix_positions), np.int64)
            selected[matched_prefixes[valid_matches]] = valid_matches
            last_tokens[positions] = token_ids[selected][prefix_ids]
            counts[positions] = np.where(
                is_first[selected], 1, counts[prev_positions[selected]] + 1
            )[prefix_ids]
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            prefix_ids = prefix_ids[active]
            depth = depth + 1
        return counts

    def _growth(self, pieces: RaggedArray) -> RaggedArray:
        """Return the change in each piece's token count after each byte. Deltas can be negative."""
        words, word_indices = distinct(pieces.to_binary())
        order = pc.sort_indices(words).to_numpy()
        sorted_words = RaggedArray.of_bytes(words.take(order))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        counts = self._of_sorted_words(sorted_words)
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[sorted_words.starts] = 1
        return RaggedArray(deltas, sorted_words.offsets).take(rank[word_indices])

    def _of_plain_texts(self, texts: RaggedArray) -> np.ndarray:
        """Return the token count after each byte, treating special tokens as plain text."""
        data = texts.values
        classes = classify_bytes(texts.values)
        is_piece_start = piece_start_mask(texts, classes)
        cumulative = np.zeros(len(data) + 1, np.int32)
        np.cumsum(
            self._growth(RaggedArray(data, np.flatnonzero(is_piece_start))).values,
            out=cumulative[1:],
        )
        counts = cumulative[1:] - np.repeat(cumulative[texts.starts], texts.lengths)
        # A prefix is pre-tokenized differently from the full text in two cases. First, trailing whitespace is one piece.
        starts, ends = find_whitespace_runs(texts, classes)
        run_counts = self._growth(
            RaggedArray(
                data[concat_ranges(starts, ends - starts)],
                lengths_to_offsets(ends - starts),
            )
        ).sums()
        counts[ends - 1] += run_counts.astype(np.int32) - (
            cumulative[ends] - cumulative[starts]
        )
        # Second, a truncated contraction splits into an apostrophe and a letter.
        apostrophes = np.flatnonzero(data[:-2] == ord("'"))
        apostrophes = apostrophes[
            ~is_piece_start[apostrophes + 1]
            & ~is_piece_start[apostrophes + 2]
            & (classes[apostrophes + 1] == LETTER)
        ]
        counts[apostrophes + 1] = counts[apostrophes] + 1
        return counts

    def count(self, strings: pa.Array) -> RaggedArray:
        """Return the token counts of the first 1, 2, 3, ... characters of each text."""
        texts = RaggedArray.of_bytes(strings)
        starts, ends = self._bpe.find_specials(texts)
        # A special token counts as plain text until it is complete, and the text after it is encoded independently.
        segments = RaggedArray(texts.values, np.union1d(texts.offsets, ends))
        counts = self._of_plain_texts(segments)
        if len(ends):
            special_segments = np.searchsorted(segments.ends, ends)
            counts[ends - 1] = (
                np.where(
                    starts > segments.starts[special_segments], counts[starts - 1], 0
                )
                + 1
            )
            global_offsets = lengths_to_offsets(counts[segments.ends - 1])[:-1]
            local_offsets = global_offsets - np.maximum.accumulate(
                np.where(np.isin(segments.starts, texts.starts), global_offsets, 0)
            )
            counts += np.repeat(local_offsets.astype(np.int32), segments.lengths)
        is_char_end = np.roll(is_char_start(texts.values), -1)
        return RaggedArray(
            counts[is_char_end], lengths_to_offsets(pc.utf8_length(strings).to_numpy())
        )
