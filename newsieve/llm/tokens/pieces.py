"""Pre-tokenization: split UTF-8 into pieces that merges never cross, using per-byte classes instead of a regex."""

from __future__ import annotations

import numpy as np
from tokenizers import Regex, normalizers

from newsieve.llm.ragged import RaggedArray

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes, after the apostrophe, of the English contractions that form their own piece.
CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the ``tokenizers`` library, whose Unicode version may differ from Python's."""
    classes = np.full(len(code_points), OTHER, np.uint8)
    characters = "".join(map(chr, code_points.tolist()))
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}"),
        (NUMBER, r"\P{N}"),
        (SPACE, r"\S"),
    ):
        members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            characters
        )
        classes[np.searchsorted(code_points, list(map(ord, members)))] = char_class
    return classes


def is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. The input must be valid UTF-8."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256)).tobytes()),
        np.uint8,
    )
    if len(non_ascii := np.flatnonzero(data >= 0x80)):
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.int32
        )
        class_lookup = np.bincount(code_points)
        class_lookup[class_lookup > 0] = _classify_code_points(
            np.flatnonzero(class_lookup)
        )
        classes[non_ascii] = class_lookup[code_points][
            np.cumsum(is_char_start(data[non_ascii])) - 1
        ]
    return classes


def find_whitespace_runs(
    texts: RaggedArray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of whitespace runs of two or more bytes, excluding trailing whitespace."""
    is_space = classes == SPACE
    continues_run = np.zeros(len(is_space) + 1, bool)
    continues_run[1:-1] = is_space[1:] & is_space[:-1]
    continues_run[texts.offsets] = False
    starts, inclusive_ends = (
        np.flatnonzero(continues_run[1:] != continues_run[:-1]).reshape(-1, 2).T
    )
    not_trailing = ~np.isin(inclusive_ends + 1, texts.offsets)
    return starts[not_trailing], inclusive_ends[not_trailing] + 1


def piece_start_mask(texts: RaggedArray, classes: np.ndarray) -> np.ndarray:
    """Return a mask of piece starts under the byte-level pre-tokenization of Radford et al. (2019).

    The mask has one entry per byte, plus one for the end. A piece is a contraction, or a run of one character class
    with an optional leading space. The last character of a whitespace run is split off when more text follows.
    """
    data = texts.values
    is_piece_start = np.ones(len(data) + 1, bool)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.offsets] = True
    is_piece_start[1:-1] = (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    is_piece_start |= is_text_start
    last_space_positions = find_whitespace_runs(texts, classes)[1] - 1
    while (is_continuation := ~is_char_start(data[last_space_positions])).any():
        last_space_positions -= is_continuation
    is_piece_start[last_space_positions] = True
    apostrophes = np.flatnonzero((data == ord("'")) & is_piece_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_piece_start
