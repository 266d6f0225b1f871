"""Heuristic quality rules: a table of thresholds, compiled into a single projection of built-in expressions.

The filter uses no shuffle, explode or UDF, so it costs one scan at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from newsieve.functions.arrays import let
from newsieve.llm.columns import text_or_empty, window_starts, with_struct_fields, words
from newsieve.scale.sizing import spread


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule that passes if ``low <= count / per <= high``, where ``count`` and ``per`` are metric names.

    Without ``per``, the raw count is checked. The rule is skipped below ``from_words`` words, where ratios are
    unreliable, and outside ``languages`` if any are given. Rules marked ``base`` also contribute to ``base_failed``.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0
    languages: tuple[str, ...] = ()
    base: bool = False

    def fails(self, metrics: Column, language: Column) -> Column:
        def compare_to(bound: float) -> Column:
            # Use integer arithmetic so that a ratio exactly equal to its bound passes.
            ratio = Fraction(str(bound))
            return (
                metrics[self.count] * ratio.denominator
                - (metrics[self.per] if self.per else 1) * ratio.numerator
            )

        too_low = lit(False) if self.low is None else compare_to(self.low) < 0
        too_high = lit(False) if self.high is None else compare_to(self.high) > 0
        lang_matches = (
            coalesce(language.isin(*self.languages), lit(False))
            if self.languages
            else lit(True)
        )
        return (
            (metrics["n_words"] >= self.from_words)
            & lang_matches
            & (too_low | too_high)
        )


# The most frequent function words in each language.
STOP_WORDS: Mapping[str, str] = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

# Based on Rae et al. (2021) and Penedo et al. (2024), relaxed where short or very long prose would fail.
RULES = (
    QualityRule("too_short", "n_words", low=10, base=True),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", high=0.2, base=True),
    QualityRule("word_length", "word_chars", "n_words", low=2, high=15),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("few_letters", "n_letterless_words", "n_words", high=0.5),
    QualityRule("shouting", "n_upper_words", "n_words", high=0.6),
    QualityRule("stutter", "n_stutter_words", "n_words", high=0.3),
    QualityRule(
        "no_stop_words",
        "n_stop_words",
        "n_words",
        low=0.02,
        from_words=50,
        languages=tuple(STOP_WORDS),
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, from_words=50),
    QualityRule(
        "unfinished_lines", "n_ellipsis_lines", "n_lines", high=0.3, from_words=50
    ),
)

_REPEAT_WIDTH = 5


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Sorting the entries must also order them by key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once.

    Each 5-gram is first packed into a long, with a hash in the high bits and its start index in the low bits. Only
    those with a duplicate hash are compared as text.
    """

    def pack_ngram(first_word: Column, i: Column) -> Column:
        return (
            shiftleft(F.hash(first_word, tokens[i + 2], tokens[i + 4]).cast("long"), 32)
            + i
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        text = concat_ws(
            " ", *(tokens[start + offset] for offset in range(_REPEAT_WIDTH))
        )
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WIDTH)),
        )
        return aggregate(counts, lit(0), lambda acc, x: acc + x)

    packed_ngrams = transform(window_starts(tokens, _REPEAT_WIDTH), pack_ngram)
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda entry: entry["text"]
    )
    return let(sort_array(repeated["start"]), count_covered_words)


def _quality_metrics(text: Column, tokens: Column, lines: Column) -> dict[str, Column]:
    stop_words = sorted(
        {
            form
            for row in STOP_WORDS.values()
            for word in row.split()
            for form in (word, word.title())
        }
    )

    def count_matches(values: Column, pattern: str) -> Column:
        return size(F.filter(values, lambda value: value.rlike(pattern)))

    return {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_stop_words": size(F.filter(tokens, lambda word: word.isin(stop_words))),
        "n_letterless_words": count_matches(tokens, r"^\P{L}++$"),
        "n_upper_words": count_matches(tokens, r"^\P{L}*+\p{Lu}\P{Ll}*+$"),
        "n_stutter_words": size(
            F.filter(tokens, lambda word, i: word.eqNullSafe(get(tokens, i - 1)))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": count_matches(lines, r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }


def _quality_struct(docs: DataFrame, rules: Sequence[QualityRule]) -> Column:
    """Build a struct of all metrics and rule results, splitting the text into words and lines only once."""
    text = text_or_empty()
    language = (
        col("lang").cast("string")
        if "lang" in docs.columns
        else lit(None).cast("string")
    )

    def evaluate(tokens: Column, lines: Column) -> Column:
        counts = _quality_metrics(text, tokens, lines)

        def apply_rules(metrics: Column) -> Column:
            failures = {rule: rule.fails(metrics, language) for rule in rules}
            failed_rules = array_compact(
                array(*(when(failed, rule.name) for rule, failed in failures.items()))
            )
            return struct(
                *(metrics[name].alias(name) for name in counts),
                reduce(
                    or_,
                    (failed for rule, failed in failures.items() if rule.base),
                    lit(False),
                ).alias("base_failed"),
                (size(failed_rules) == 0).alias("kept"),
                failed_rules.cast("array<string>").alias("failed_rules"),
            )

        return let(
            struct(*(count.cast("long").alias(name) for name, count in counts.items())),
            apply_rules,
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return zip_with(array(words(text)), array(non_blank_lines), evaluate)[0]


def assess_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Add the quality metrics for ``text``, plus ``base_failed``, ``kept`` and ``failed_rules`` (the rule names).

    Words are split on ASCII whitespace, and blank lines are not counted. Null or empty text has no words and fails.
    Text is never truncated, and each row is evaluated independently, including duplicates. Language-specific rules are
    skipped when ``lang`` is null or missing. Existing columns with the same names are overwritten. Empty input returns
    no rows.
    """
    return with_struct_fields(spread(docs), _quality_struct(docs, rules))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with the input schema unchanged."""
    return spread(docs).filter(_quality_struct(docs, rules)["kept"])
