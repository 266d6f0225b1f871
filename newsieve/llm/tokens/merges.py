"""An array-based BPE vocabulary, with exact merging and a compatibility check for adjacent tokens.

Tokens are numbered as symbols in creation order: the bytes first, then one symbol per merge. A lower symbol therefore
corresponds to a merge that is applied earlier.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np

from newsieve.llm.ragged import RaggedArray
from newsieve.llm.tokens.lookups import MISSING, PairMap

# Words up to this many bytes use the vectorised path. Longer words are rare and are processed individually.
LOCKSTEP_BYTES = 96


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if printable, else the next unused one from U+0100."""
    spare_code_points = iter(range(256, 512))
    return [
        chr(byte if byte > 32 and chr(byte).isprintable() else next(spare_code_points))
        for byte in range(256)
    ]


class MergeTable:
    """Merge rules from a tokenizer's ``model``. With an end-of-word suffix, symbol ``256 + b`` is word-final ``b``."""

    def __init__(self, model: Mapping[str, Any]):
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain byte-pair models are supported")
        base_tokens = byte_alphabet()
        if suffix := model.get("end_of_word_suffix"):
            base_tokens += [token + suffix for token in base_tokens]
        self.first_merge = len(base_tokens)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.names = base_tokens + [left + right for left, right in merges]
        token_to_symbol = {token: symbol for symbol, token in enumerate(self.names)}
        pairs = [(symbol, symbol) for symbol in range(self.first_merge)]
        pairs += [
            (token_to_symbol.get(left, MISSING), token_to_symbol.get(right, MISSING))
            for left, right in merges
        ]
        self.left, self.right = np.array(pairs, np.int32).T.copy()
        is_ordered = (np.maximum(self.left, self.right) <= np.arange(len(pairs))).all()
        if (
            len(token_to_symbol) < len(pairs)
            or not is_ordered
            or not token_to_symbol.keys() <= model["vocab"].keys()
        ):
            raise ValueError(
                "every byte must be a token, and every other token be made once from earlier ones"
            )
        self.ids = np.array([model["vocab"][token] for token in self.names], np.int32)
        self._pairs = PairMap(self._by_parts())

    def _by_parts(self) -> dict[tuple[int, int], int]:
        indexed_pairs = enumerate(zip(self.left.tolist(), self.right.tolist()))
        return {
            pair: symbol for symbol, pair in indexed_pairs if symbol >= self.first_merge
        }

    @cached_property
    def _merge_of(self) -> dict[tuple[int, int], int]:
        return self._by_parts()

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = MISSING,
    ) -> np.ndarray:
        """Return whether the bytes of ``left + right`` encode to these two tokens using merges below ``rank_limit``.

        Each step undoes the more recent merge on either side of the token boundary. The pair is incompatible if, at
        any step, a merge across the boundary would have been applied first.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            merges_across = self._pairs.get(left, right) < rank_limit
            is_compatible[active[merges_across]] = False
            undecided = np.flatnonzero(
                ~merges_across & (np.maximum(left, right) >= self.first_merge)
            )
            active = active[undecided]
            left = left[undecided]
            right = right[undecided]
            # When two merges have the same rank, the left one is applied first.
            rank_limit = np.maximum(left, right + 1)
            undo_left = left > right
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
        return is_compatible

    def compatible_pair(self, left: int, right: int) -> bool:
        """Scalar version of :meth:`compatible`."""
        rank_limit = MISSING
        while self._merge_of.get((left, right), MISSING) >= rank_limit:
            if max(left, right) < self.first_merge:
                return True
            rank_limit = max(left, right + 1)
            left, right = (
                (self.right.item(left), right)
                if left > right
                else (left, self.left.item(right))
            )
        return False

    def reachable(self) -> np.ndarray:
        """Return a mask of the symbols that are the encoding of their own bytes. No other symbol is ever emitted."""
        symbols = np.arange(len(self.ids))
        valid = (symbols < self.first_merge) | self.compatible(
            self.left, self.right, symbols
        )
        while (
            has_invalid_part := valid & ~(valid[self.left] & valid[self.right])
        ).any():
            valid &= ~has_invalid_part
        return valid

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Run exact BPE on words of base symbols, applying the lowest-ranked merge, leftmost first, until none remain.

        Words are rows of a matrix that shrinks by one column per merge. Shorter words are added when it reaches their
        length.
        """
        result = np.full(len(words.values), MISSING, np.int32)
        lengths = words.lengths
        sentinel = len(self.ids)
        for start, end in zip(
            words.starts[lengths > LOCKSTEP_BYTES], words.ends[lengths > LOCKSTEP_BYTES]
        ):
            result[start:end] = self._merge_long(words.values[start:end].tolist())
        max_width = lengths[lengths <= LOCKSTEP_BYTES].max(initial=0)
        starts, symbols = np.empty(0, np.int64), np.empty((0, max_width + 2), np.int32)
        candidates = symbols[:, 1:]
        for width in range(max_width, 0, -1):
            new_starts = words.starts[lengths == width]
            columns = np.arange(width)
            new_rows = np.full((len(new_starts), width + 2), sentinel, np.int32)
            new_rows[:, 1:-1] = words.values[new_starts[:, None] + columns]
            starts, symbols = np.concatenate([starts, new_starts]), np.vstack(
                [symbols, new_rows]
            )
            candidates = np.vstack(
                [candidates, self._pairs.get(new_rows[:, :-1], new_rows[:, 1:])]
            )
            merge_pos = candidates.argmin(axis=1)
            best = candidates[np.arange(len(merge_pos)), merge_pos]
            done, active = np.flatnonzero(best == MISSING), np.flatnonzero(
                best != MISSING
            )
            result[starts[done, None] + columns] = symbols[done, 1:-1]
            starts, symbols, candidates, merge_pos, best = (
                array.take(active, 0)
                for array in (starts, symbols, candidates, merge_pos, best)
            )
            rows = np.arange(len(merge_pos))
            unshifted = np.arange(width + 1) <= merge_pos[:, None]
            symbols = np.where(unshifted, symbols[:, :-1], symbols[:, 1:])
            candidates = np.where(
                unshifted[:, :-1], candidates[:, :-1], candidates[:, 1:]
            )
            symbols[rows, merge_pos] = best
            candidates[rows, merge_pos - 1] = self._pairs.get(
                symbols[rows, merge_pos - 1], best
            )
            candidates[rows, merge_pos] = self._pairs.get(
                best, symbols[rows, merge_pos + 1]
            )
        return RaggedArray(result, words.offsets).keep(result != MISSING)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge a single word using a heap. Positions consumed by a merge are set to ``MISSING``."""
        pair_to_symbol, end = self._merge_of, len(symbols)
        heap = [
            (pair_to_symbol[pair], pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in pair_to_symbol
        ]
        heapq.heapify(heap)
        symbols, next_pos, prev_pos = (
            [*symbols, MISSING],
            [*range(1, end + 1), end],
            [end, *range(end)],
        )
        while heap:
            merged, pos = heapq.heappop(heap)
            if (
                pair_to_symbol.get((symbols[pos], symbols[right := next_pos[pos]]))
                != merged
            ):
                continue
            symbols[pos], symbols[right], next_pos[pos] = (
                merged,
                MISSING,
                next_pos[right],
            )
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if candidate := pair_to_symbol.get(
                    (symbols[left], symbols[next_pos[left]])
                ):
                    heapq.heappush(heap, (candidate, left))
        return symbols[:end]
