"""Text analysis: tokenization, stop word removal and stemming.

Intermediate results are single strings in which every word is followed by a space. Each step can therefore run as a
regular expression over the whole text, and rows are not exploded until necessary.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

from newsieve.functions.porter import common_start, stem_words
from newsieve.functions.reuse import built_once

# POSIX classes are ASCII-only in Java. The equivalent [A-Za-z0-9] ran 25 times slower on eight threads of JDK 17.
TOKEN = r"\p{Alnum}+"
SEPARATOR = r"\P{Alnum}+"


def build_trie_regex(words: Iterable[str], max_depth: int = 3) -> str:
    """Build a regex that matches any of the words, structured as a prefix trie so that non-matches fail fast."""
    words = sorted(set(words))
    if max_depth == 0 or len(words) < 2:
        return f"(?:{'|'.join(words)})" if words else "(?!)"
    branches = [
        prefix + build_trie_regex((word[1:] for word in group), max_depth - 1)
        for prefix, group in groupby(words, key=lambda word: word[:1])
    ]
    return f"(?:{'|'.join(branches)})"


def _padded_tokens(text: Column | str) -> Column:
    # Replace separators first: lowercasing would turn a few non-ASCII letters, such as the Kelvin sign, into ASCII.
    return lower(
        regexp_replace(concat_ws("", lit(" "), text, lit(" ")), SEPARATOR, " ")
    )


def _find_words(words: Column | str, pattern: str) -> Column:
    return regexp_extract_all(concat(lit(" "), words), lit(f" ({pattern})(?= )"), 1)


def split_words(words: Column | str) -> Column:
    """Split a space-separated string into an array of words."""
    return array_remove(split(words, " "), "")


def count_words(words: Column | str) -> Column:
    """Count the words in a string in which every word is followed by exactly one space."""
    return (octet_length(words) - octet_length(replace(words, lit(" ")))).cast("long")


@built_once
def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase ASCII alphanumeric tokens, in order. Null input yields an empty array."""
    return split_words(_padded_tokens(text))


@built_once
def stems_among(words: Column | str, vocabulary: Collection[str]) -> Column:
    """Return the stems of ``words`` that are in ``vocabulary``, preserving order and duplicates.

    Words are prefiltered by prefix, so only those that could match a vocabulary stem are stemmed. When the vocabulary
    comes from a query file, this skips stemming for most of the corpus.
    """
    candidates = _find_words(
        words, build_trie_regex(map(common_start, vocabulary)) + r"\p{Alnum}*+"
    )
    stems = stem_words(concat_ws(" ", candidates, lit("")))
    return _find_words(stems, build_trie_regex(vocabulary))


@dataclass(frozen=True)
class Analyzer:
    """Converts text to terms, applying the same analysis to articles and queries.

    Single letters and stop words are dropped and all other tokens are stemmed. Stop words are trimmed of spaces
    and lowercased; those that are not valid tokens are ignored.
    """

    stopwords: Collection[str] = ()

    def __post_init__(self) -> None:
        normalized = (word.strip(" ").lower() for word in self.stopwords)
        valid_stopwords = {
            word for word in normalized if word.isascii() and word.isalnum()
        }
        object.__setattr__(self, "stopwords", tuple(sorted(valid_stopwords)))

    @cached_property
    def _dropped(self) -> str:
        return build_trie_regex([*self.stopwords, *ascii_lowercase])

    def drops(self, token: Column) -> Column:
        """Return whether a token is a stop word or a single letter."""
        return token.rlike(f"^{self._dropped}$")

    @built_once
    def kept_words(self, text: Column | str) -> Column:
        """Return the unstemmed tokens other than stop words and single letters, each followed by one space."""
        return ltrim(regexp_replace(_padded_tokens(text), f" {self._dropped}(?= )", ""))

    @built_once
    def processed(self, text: Column | str) -> Column:
        """Return the terms of a text, each followed by one space, or an empty string if there are none."""
        return stem_words(self.kept_words(text))

    @built_once
    def terms(self, text: Column | str) -> Column:
        """Return the terms of a text as a non-null array, preserving order and duplicates."""
        return split_words(self.processed(text))

    def term(self, token: Column) -> Column:
        """Return the term for a single token, or null if the token is dropped."""
        return get(self.terms(token), 0)
