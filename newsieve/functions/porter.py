"""Porter's suffix-stripping algorithm (Program 14(3), 1980) as one column expression.

The rules compile to a short chain of ``regexp_replace`` calls, each a single pass over the text. Stemming therefore
stays inside whole-stage codegen and needs no Python worker, explode or vocabulary shuffle, and the same
expression works on a token, a query, an article or a stream.

The replacements run on the reversed text, where a suffix directly follows its word's trailing space. A word that
matches no rule is then skipped after a character or two, and the condition on the stem is a simple lookahead.
"""

from __future__ import annotations

from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, ltrim, regexp_replace, replace, reverse

# While the rules run, a "y" that acts as a consonant is encoded as "Y". Digits count as consonants.
_VOWEL = "[aeiouy]"
_CONSONANT = "[bcdfghjklmnpqrstvwxYz0123456789]"
_SHORT_MARKER = (
    "#"  # appended to words under three characters so that no suffix rule matches
)
_CUT_MARKER = (
    "~"  # placeholder for a removed "ed" or "ing" until the step 1b cleanup rules run
)

# The paper's conditions, matched against the reversed stem; the measure m counts its vowel-consonant sequences.
_VC = f"{_VOWEL}*+{_CONSONANT}++{_VOWEL}"
_NO_CONDITION = ""
_HAS_VOWEL = f"(?={_CONSONANT}*+{_VOWEL})"
_M_ABOVE_0 = f"(?={_VC})"
_M_ABOVE_1 = f"(?={_VC}{_VC})"
_M_IS_1 = f"(?={_VC}(?!{_VC}))"
_CVC = f"[^aeiouywxY ]{_VOWEL}{_CONSONANT}"


class _Rule(NamedTuple):
    condition: str
    suffix: str
    replacement: str

    @property
    def kept(self) -> str:
        """The common prefix of the suffix and its replacement, which is left unchanged."""
        return commonprefix([self.suffix, self.replacement])

    @property
    def added(self) -> str:
        return self.replacement.removeprefix(self.kept)


def _rules(condition: str, spec: str) -> list[_Rule]:
    return [_Rule(condition, *entry.split(">")) for entry in spec.split()]


def _compile_step(rules: list[_Rule]) -> list[tuple[str, str]]:
    """Compile one step into (pattern, replacement) pairs; adjacent rules that append the same letters share a pair.

    Only the longest matching suffix in a step is tried, even if its condition then fails. Rules must be ordered so
    that no replacement produces a suffix that a later pattern in the same step would match.
    """

    def build_pattern(rule: _Rule) -> str:
        longer_suffixes = [
            other.suffix
            for other in rules
            if other.suffix != rule.suffix and other.suffix.endswith(rule.suffix)
        ]
        negative_lookaheads = "".join(
            f"(?!{suffix.removesuffix(rule.suffix)[::-1]})"
            for suffix in longer_suffixes
        )
        removed = rule.suffix.removeprefix(rule.kept)
        return (
            f"{removed[::-1]}(?={rule.kept[::-1]}{negative_lookaheads}{rule.condition})"
        )

    replacements = []
    for added, group in groupby(rules, key=lambda rule: rule.added):
        group = list(group)
        last_letters = "".join(sorted({rule.suffix[-1] for rule in group}))
        replacements.append(
            (
                f" (?=[{last_letters}])(?:{'|'.join(map(build_pattern, group))})",
                f" {added[::-1]}",
            )
        )
    return replacements


def _fuse_replacements(replacements: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Merge adjacent deletion-only replacements into one regex, where each pattern resumes after the previous one."""
    fused = []
    for is_deletion, group in groupby(replacements, key=lambda pair: pair[1] == " "):
        if is_deletion:
            deletions = "".join(
                f"(?:{pattern.removeprefix(' ')})?+" for pattern, _ in group
            )
            fused.append((f" {deletions}(?<! )", " "))
        else:
            fused.extend(group)
    return fused


# The paper's suffix rules for each step, in "suffix>replacement" format.
_STEP_1A = _compile_step(_rules(_NO_CONDITION, "sses>ss ies>i ss>ss s>"))
_STEP_1B = _compile_step(
    _rules(_M_ABOVE_0, "eed>ee")
    + _rules(_HAS_VOWEL, f"ed>{_CUT_MARKER} ing>{_CUT_MARKER}")
)
_RESTORE_E = _compile_step(
    _rules(
        _NO_CONDITION, f"at{_CUT_MARKER}>ate bl{_CUT_MARKER}>ble iz{_CUT_MARKER}>ize"
    )
    + _rules(f"{_M_IS_1}(?={_CVC})", f"{_CUT_MARKER}>e")
)
_UNDOUBLE = [(rf" {_CUT_MARKER}(?:([^aeiouylsz ])(?=\1)|Y(?=y))?", " ")]
_STEP_1C = _compile_step(_rules(_HAS_VOWEL, "y>i Y>i"))
_STEP_2 = _compile_step(
    _rules(
        _M_ABOVE_0,
        """
        ational>ate enci>ence anci>ance abli>able ization>ize ation>ate ator>ate iviti>ive
        biliti>ble
        tional>tion izer>ize alli>al entli>ent eli>e ousli>ous alism>al iveness>ive fulness>ful ousness>ous aliti>al
        """,
    )
)
_STEP_3 = _compile_step(
    _rules(_M_ABOVE_0, "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>")
)
_STEP_4 = _compile_step(
    _rules(
        _M_ABOVE_1,
        "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ou> ism> ate> iti> ous> ive> ize>",
    )
    + _rules(f"(?=[st]){_M_ABOVE_1}", "ion>")
)
_STEP_5A = _compile_step(_rules(f"(?:{_M_ABOVE_1}|{_M_ABOVE_0}(?!{_CVC}))", "e>"))
_STEP_5B = _compile_step(_rules(f"(?=l){_M_ABOVE_1}", "l>"))

_REPLACEMENTS = _fuse_replacements(
    _STEP_1A
    + _STEP_1B
    + _RESTORE_E
    + _UNDOUBLE
    + _STEP_1C
    + _STEP_2
    + _STEP_3
    + _STEP_4
    + _STEP_5A
    + _STEP_5B
)


def stem_words(words: Column) -> Column:
    """Stem every word in a string of lowercase ASCII words, each followed by a single space."""
    marked_text = regexp_replace(concat(lit(" "), words), "([ aeiouy])y", "$1Y")
    reversed_text = regexp_replace(
        reverse(marked_text), " (?=[^ ][^ ]? )", f" {_SHORT_MARKER}"
    )
    for pattern, replacement in _REPLACEMENTS:
        reversed_text = regexp_replace(reversed_text, pattern, replacement)
    return ltrim(
        replace(replace(reverse(reversed_text), lit(_SHORT_MARKER)), lit("Y"), lit("y"))
    )


def common_start(stem: str) -> str:
    """Return a prefix shared by all words with this stem. Only a final e, i or l can have been added by a rule."""
    return stem[:-1] if len(stem) > 1 and stem[-1] in "eil" else stem
