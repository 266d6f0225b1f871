"""Detect PII and secrets in text with a single regular expression."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from newsieve.functions.arrays import let
from newsieve.llm.columns import find_matching_indices, prefix_sums
from newsieve.llm.pii.names import STREET_WORDS
from newsieve.llm.pii.people import (
    CAPITALISED,
    word_list_regex,
    name_candidate_regex,
    extract_name_candidates,
    build_skip_prefix,
)

_WORD_START = r"(?<![\p{L}\p{N}])"
# Numbers may be adjacent to letters, as in scripts without spaces, but not to other digits.
_NUMBER_START = r"(?=[0123456789+(])(?<!\d)(?<!\d\.)"
_NUMBER_END = r"(?!\.?\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUPS = r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4})"
# A Unix timestamp in nanoseconds, or in any unit when it follows a time-related keyword.
_TIMESTAMP = r"""1[4-9]\d{17}|(?<=(?i:time|stamp|epoch|_at)["']?[ :=]{1,3})1[4-9]"""
_CARD = rf"(?!{_TIMESTAMP})\d{{15,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}"
_US_PHONE = r"(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_COUNTRY_CODE = r"\+(?:[17]|\d{3}(?= )|\d\d)[ .-]?"
# Access key prefixes of some widely used services.
_KEY_PREFIX = "gh[opsru]_|sk-|[ps]k_(?:live|test)_|xox[abps]-|AIza|Bearer "
_SECRET_ASSIGNMENT = r"""(?i:api[_-]?key|access[_-]key|secret(?:[_-]key)?|token|passw(?:or)?d)["']? ?[:=] ?["']?"""
_BIRTH_DATE_PREFIX = "(?:[Bb]orn(?: on)?|[Dd]ate of [Bb]irth|DOB|[Gg]eboren am|[Nn]ée? le|[Nn]acid[ao] el):? "
_DATE = r"(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d"
_STREET = {language: word_list_regex(words) for language, words in STREET_WORDS.items()}
_STREET_NAME = rf"(?: {CAPITALISED}){{1,3}}"
_STREET_PREPOSITION = "(?: de la| de[ls]?| du)?"
_NUMBER_AND_STREET = rf"\d{{1,5}}\p{{Alpha}}?(?:{_STREET_NAME} {_STREET['en']}|,? {_STREET['fr']}{_STREET_PREPOSITION}{_STREET_NAME})"
_COMPOUND_STREET = rf"\p{{Lu}}\p{{Ll}}{{2,30}}{_STREET['de']}"
_STREET_AND_NUMBER = rf"(?:{_STREET['es']}{_STREET_PREPOSITION}{_STREET_NAME},?|{_COMPOUND_STREET}) \d{{1,4}}[a-z]?"
# Matches the street type in an address ("Road", "rue"), case-insensitively.
STREET_WORD = rf"(?i){_STREET['en']}$|\b(?:{_STREET['es']}|{_STREET['fr']}){_STREET_PREPOSITION}(?= )|{_STREET['de']}(?= \d)"


@dataclass(frozen=True)
class PiiType:
    """A PII pattern: the prefix ``lead`` followed by ``value``, between the lookarounds ``start`` and ``end``.

    Only the value is replaced. If ``spaced`` is set, separators in the value are treated as formatting, so mentions
    that differ only in their separators map to the same entity.
    """

    name: str
    start: str
    lead: str
    value: str
    end: str = ""
    spaced: bool = False


# Ordered by priority: if two types match at the same position, the first one is used.
PII_TYPES = (
    PiiType(
        "email",
        _WORD_START,
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,63}",
    ),
    PiiType("secret", _WORD_START, "A[KS]IA", r"[\p{Upper}\d]{16,}+"),
    PiiType(
        "secret", _WORD_START, "(?:Bearer )?eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
    ),
    PiiType(
        "secret",
        _WORD_START,
        r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s++",
        r"[\p{Alnum}+/=\r\n]{16,}+",
    ),
    PiiType("secret", _WORD_START, _KEY_PREFIX, r"(?=\S{0,40}\d)[\w-]{16,}+"),
    PiiType(
        "iban",
        _WORD_START,
        "",
        r"\p{Upper}{2}\d\d(?: ?[\p{Upper}\d]{4}){3,7}(?: ?\d{1,3})?",
        r"\b",
        spaced=True,
    ),
    PiiType(
        "ipv6",
        _WORD_START,
        "",
        rf"{_HEX_GROUPS}{{7}}|{_HEX_GROUPS}{{1,5}}::{_HEX_GROUPS}{{0,4}}",
        r"\b",
    ),
    PiiType("mac", _WORD_START, "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}", r"\b"),
    PiiType("birth_date", _WORD_START, _BIRTH_DATE_PREFIX, _DATE, _NUMBER_END),
    PiiType(
        "street",
        _WORD_START,
        "",
        f"{_NUMBER_AND_STREET}|{_STREET_AND_NUMBER}",
        r"(?![\w@]|(?<=\d)[ .:/-]\d)",
    ),
    PiiType("ipv4", _NUMBER_START, "", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _NUMBER_END),
    PiiType("card", _NUMBER_START, "", _CARD, _NUMBER_END, spaced=True),
    PiiType("ssn", _NUMBER_START, "", r"\d{3}-\d\d-\d{4}", _NUMBER_END, spaced=True),
    PiiType(
        "phone", _NUMBER_START, r"(?:\+?1[ .-]?)?", _US_PHONE, _NUMBER_END, spaced=True
    ),
    PiiType(
        "phone",
        _NUMBER_START,
        _COUNTRY_CODE,
        r"\(?\d(?:\)?[ .-]?\d){6,11}",
        _NUMBER_END,
        spaced=True,
    ),
    PiiType(
        "phone",
        _NUMBER_START,
        "0",
        r"[1-9]\d{0,3}[ /-]\d(?:[ -]?\d){6,8}",
        _NUMBER_END,
        spaced=True,
    ),
    PiiType(
        "secret",
        "",
        _SECRET_ASSIGNMENT,
        r"""(?:(?<=["'])|(?=\S{0,40}\d))\p{Alnum}[\w+/@!#$%&*.-]{6,}\p{Alnum}""",
    ),
)
NAME = "name"

_STRUCTURED_PII = "|".join(
    f"{start}(?:{'|'.join(f'(?:{pii_type.lead})(?:{pii_type.value}){pii_type.end}' for pii_type in group)})"
    for start, group in groupby(PII_TYPES, key=lambda pii_type: pii_type.start)
)
# Fast path: most text is plain lowercase words, where only a date of birth or a secret assignment can start.
# The length is capped to avoid quadratic rescans of long runs of letters, which use the normal search instead.
_PLAIN_WORD_TAIL = r"{0,40}+[,.]?+\s(?![:=])"
_BIRTH_DATE_LOOKAHEAD = f"(?=[bdgn])(?={_BIRTH_DATE_PREFIX})"
_PLAIN_WORDS = rf"(?>(?!{_BIRTH_DATE_LOOKAHEAD})\p{{Ll}}{_PLAIN_WORD_TAIL})*+"
_CANDIDATE_PREFILTER = (
    f"(?![{ascii_lowercase}]{_PLAIN_WORD_TAIL})|{_BIRTH_DATE_LOOKAHEAD}"
)
# Matches anything that may need replacing. The pattern is static, so its cost is independent of a text's name count.
CANDIDATE_PATTERN = f"(?:{_CANDIDATE_PREFILTER})(?:{_STRUCTURED_PII}|{name_candidate_regex(unless=_SECRET_ASSIGNMENT)})"


def candidates(text: Column) -> Column:
    """Return all matches of ``CANDIDATE_PATTERN``, in order."""
    return regexp_extract_all(
        text, lit(f"{build_skip_prefix(_PLAIN_WORDS)}({CANDIDATE_PATTERN})"), 1
    )


def is_name_candidate(candidate: Column) -> Column:
    """Check whether a candidate is a word that counts as PII only if its text uses it as a person's name.

    Long access keys can also be all letters, so they are excluded explicitly.
    """
    is_key = (octet_length(candidate) >= 20) & candidate.rlike(
        f"^(?:{_STRUCTURED_PII})"
    )
    return candidate.rlike(r"^[\p{L}\p{M}]++\z") & ~is_key


def _extract_confident_names(text: Column) -> Column:
    """Return the lowercased words identifiable as names from this text alone, without corpus statistics."""
    return transform(
        F.filter(extract_name_candidates(text), lambda token: token["vote"] > 0),
        lambda token: lower(token["word"]),
    )


def find_mention_spans(text: Column) -> Column:
    """Return the UTF-8 byte span of each mention, including its prefix, as ``array<struct<start, end, label>>``.

    Mentions of the same name share a label, since one of them may be the only evidence that the others are names.
    """

    def build_spans(parts: Column) -> Column:
        def build_span(ends: Column, index: Column) -> Column:
            label = when(
                is_name_candidate(parts[index]), lower(parts[index])
            ).otherwise(concat(lit("#"), index.cast("string")))
            fields = (
                ends[index - 1].alias("start"),
                ends[index].alias("end"),
                label.alias("label"),
            )
            return when(index % 2 == 1, struct(*fields))

        end_offsets = prefix_sums(transform(parts, lambda part: octet_length(part)))
        return let(
            end_offsets,
            lambda ends: array_compact(
                transform(parts, lambda _, index: build_span(ends, index))
            ),
        )

    def filter_pii_spans(spans: Column) -> Column:
        pii_labels = concat(
            F.filter(spans["label"], lambda label: label.startswith("#")),
            _extract_confident_names(text),
        )
        return transform(
            find_matching_indices(spans["label"], pii_labels),
            lambda index: spans[index],
        )

    # NUL delimits the candidates, so first replace any NULs in the text with another control character.
    sanitized_text = replace(text, lit("\0"), lit("\1"))
    return let(
        let(
            split(regexp_replace(sanitized_text, CANDIDATE_PATTERN, "\0$0\0"), "\0"),
            build_spans,
        ),
        filter_pii_spans,
    )


def parse_mention(mention: Column) -> Column:
    """Parse a match into ``struct<kind, lead, value, entity>``.

    ``entity`` is the normalized value: lowercased and, for ``spaced`` types, stripped of separators.
    """

    def build_struct(
        kind: str, prefix: Column, value: Column, spaced: bool = False
    ) -> Column:
        entity = lower(regexp_replace(value, r"\P{Alnum}", "") if spaced else value)
        return struct(
            lit(kind).alias("kind"),
            prefix.alias("lead"),
            value.alias("value"),
            entity.alias("entity"),
        )

    def try_parse_as(pii_type: PiiType) -> Column:
        pattern = rf"^({pii_type.lead})({pii_type.value})\z"
        prefix, value = (regexp_extract(mention, pattern, group) for group in (1, 2))
        return when(
            mention.rlike(pattern),
            build_struct(pii_type.name, prefix, value, pii_type.spaced),
        )

    parsed_name = when(is_name_candidate(mention), build_struct(NAME, lit(""), mention))
    return coalesce(
        parsed_name,
        *map(try_parse_as, PII_TYPES),
        build_struct("secret", lit(""), mention),
    )
