"""Distinguish person names from other words using corpus-wide word statistics.

A candidate *occurrence* (the ``sighting`` column) is a name with a title or honorific, or two or more consecutive
capitalised words. Its words are high-confidence names if it has a title or honorific, or from a known given name
onward. Other occurrences are resolved by a per-word vote. A document votes for a word that appears in a high-confidence
name or next to a verb such as "said", and against a word that appears in lowercase or in a non-person context. For
example, "Mr. Kevin Brown" in one document allows "Kevin Oakes" to be detected in all others.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    flatten,
    greatest,
    lead,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from newsieve.functions.arrays import let
from newsieve.llm.pii import names
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import spread

# Weight of a title or honorific relative to a pronoun when inferring gender.
_TITLE_VOTES = 5


def word_list_regex(*word_lists: str) -> str:
    """Build a regex that matches any word in the given whitespace-separated lists."""
    return f"(?:{'|'.join(word for word_list in word_lists for word in word_list.split())})"


def build_skip_prefix(skip_pattern: str) -> str:
    """Build a regex prefix that resumes at the previous match and skips any text matching ``skip_pattern``.

    ``skip_pattern`` must only cover text in which no match can start. Without the prefix, the search restarts at every
    character. The groups are atomic because Java repeats those without consuming stack space.
    """
    return rf"\G(?>{skip_pattern})(?>(?s:.){skip_pattern})*?"


def _lookaround_flag(condition: str) -> str:
    """Build a zero-width capture that is non-empty only if the lookaround ``condition`` holds.

    The group is always set, so it never retains a stale capture.
    """
    return f"(?=({condition}.|))"


# Java checks explicitly listed characters against a bitmap, which is faster than a range.
_NOT_LOWERCASE_OR_SPACE = f"(?![{ascii_lowercase} ])"
_START = r"(?<![\p{L}\p{M}])"
_END = r"(?![\p{L}\p{M}])"
CAPITALISED = r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?(?!\p{L})"
_PLACE_PREFIX = word_list_regex(names.PLACE_PREFIXES)
_TITLE = rf"(?:{word_list_regex(names.SHORT_TITLES)}\.?|{word_list_regex(names.LONG_TITLES)}) "
_LOWER_CASE_INITIALS = "".join(
    title[0]
    for title in f"{names.SHORT_TITLES} {names.LONG_TITLES}".split()
    if title[0].islower()
)
_NON_NAME = rf"{word_list_regex(names.SENTENCE_OPENERS, names.GREETINGS)}{_END}|{_PLACE_PREFIX}[ -]\p{{Lu}}|St\.|{_TITLE}\p{{Lu}}"
_NAME_WORD = rf"(?=\p{{Lu}})(?!{_NON_NAME}){CAPITALISED}"
_NAME_CONNECTOR = (
    rf"(?:\p{{Lu}}\. ){{0,2}}(?:{word_list_regex(names.PARTICLES)} ){{0,2}}"
)
_UNCASED = r"[\p{IsArabic}\p{IsDevanagari}&&\p{L}][\p{Lo}\p{M}]++"
_UNCASED_WORD = rf"(?!{word_list_regex(names.FUNCTION_WORDS)}{_END}){_UNCASED}"
_SURNAME = f"[{names.ONE_CHARACTER_SURNAMES}]"
_SYLLABLE = r"[\p{IsHan}\p{IsHangul}]"
_HONORIFIC = f" ?{word_list_regex(names.HONORIFICS)}"
_NAME_BEFORE_HONORIFIC = rf"(?=\p{{Lo}}){_SURNAME}{_SYLLABLE}{{0,2}}?(?={_HONORIFIC})"
_PRONOUN = (
    rf"[^\p{{Lu}}]{{0,80}}?\b(?i:{word_list_regex(*names.PRONOUNS.values())}){_END}"
)

_MATCH_GROUPS = (
    "article",
    "introduced",
    "title",
    "name",
    "honorific",
    "acting",
    "pronoun",
)
_NAME_OCCURRENCE = "".join(
    (
        build_skip_prefix(f"[{ascii_lowercase} ,.]*"),
        rf"(?=[\p{{Lu}}\p{{Lo}}{_LOWER_CASE_INITIALS}])",
        rf"(?={_START}(?:{_TITLE}|(?={CAPITALISED} {_NAME_CONNECTOR}{_NAME_WORD})(?<!{_PLACE_PREFIX}\.?[ -]))|{_NAME_BEFORE_HONORIFIC})",
        _lookaround_flag(
            rf"(?<={_START}(?i:{word_list_regex(names.NON_PERSON_PRECEDING_WORDS)}) )"
        ),
        _lookaround_flag(
            rf"(?<={_START}{word_list_regex(names.PERSON_VERBS, names.GREETINGS)} )"
        ),
        rf"((?:{_TITLE}){{0,3}}+)",
        rf"({_NAME_CONNECTOR}{_NAME_WORD}(?: {_NAME_CONNECTOR}{_NAME_WORD}){{0,7}}|{_UNCASED_WORD}(?: {_UNCASED_WORD})?|{_NAME_BEFORE_HONORIFIC})",
        rf"(?=({_HONORIFIC}|))",
        _lookaround_flag(rf"(?= {word_list_regex(names.PERSON_VERBS)}{_END}|, \d\d,)"),
        rf"(?=({_PRONOUN}|))",
    )
)
# Matches a word that is lowercase or follows an article, excluding those in email addresses, URLs and paths.
_COMMON_WORD_USE = (
    rf"(?<![\p{{L}}@./_-])(?:\p{{Ll}}|(?=\p{{Lu}})(?<={_START}(?i:{word_list_regex(names.NON_PERSON_PRECEDING_WORDS)}) ).)\p{{Ll}}++"
    r"(?![\p{L}\d@_]|\.\p{Alnum})"
)


def name_candidate_regex(unless: str) -> str:
    """Build a regex for words that could be part of a name, excluding those in which a match of ``unless`` starts.

    In scripts without spaces, it matches from a surname up to an honorific, or else a surname plus two characters.
    """
    capitalised = (
        rf"\p{{Lu}}(?:(?!{unless})[\p{{Lu}}\p{{Ll}}]){{1,63}}+(?![\p{{Lu}}\p{{Ll}}])"
    )
    cjk_name = rf"{_NAME_BEFORE_HONORIFIC}|{_SURNAME}(?:(?!{_SURNAME}){_SYLLABLE}){{2}}"
    return rf"{_NOT_LOWERCASE_OR_SPACE}(?:(?<![\p{{Lu}}\p{{Ll}}]){capitalised}|(?=\p{{Lo}})(?:{_START}{_UNCASED}|{cjk_name}))"


def _to_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _gender_score(text: Column, markers: dict[str, str]) -> Column:
    """Return 1 if the text contains a female marker, -1 if it contains only a male marker, and 0 otherwise."""
    is_female, is_male = (
        text.rlike(f"(?i){_START}{word_list_regex(markers[gender])}{_END}")
        for gender in ("female", "male")
    )
    return when(is_female, 1).when(is_male, -1).otherwise(0)


def _annotate_words(seen: Column) -> Column:
    """Annotate each word of one occurrence, given as ``struct<no, words, parts>`` (index, words and regex groups)."""
    words = seen["words"]
    word_count = size(seen["words"])
    groups = {name: seen["parts"][index] for index, name in enumerate(_MATCH_GROUPS)}
    titles = concat(groups["title"], groups["honorific"])
    given_name_pattern = rf"^{word_list_regex(*names.GIVEN_NAMES.values())}\z"
    known_name_index = array_min(
        transform(
            words,
            lambda word, index: when(
                word.rlike(given_name_pattern) & (index < word_count - 1), index
            ),
        )
    )
    confident_start = when(titles != "", 0).otherwise(
        coalesce(known_name_index, word_count)
    )
    # Before a verb, only the last two words count: earlier ones may be capitalised just because they start a sentence.
    cue_start = (
        when(groups["introduced"] != "", 0)
        .when(groups["acting"] != "", word_count - 2)
        .otherwise(word_count)
    )
    is_non_person = (groups["article"] != "") | groups["name"].rlike(
        f" {word_list_regex(names.ORGANIZATION_WORDS)}{_END}"
    )
    has_given_name = (word_count > 1) | groups["name"].rlike(f"^{_SYLLABLE}{{2}}")
    given_name_index = when(
        has_given_name,
        least(confident_start, cue_start, greatest(word_count - 2, lit(0))),
    )
    gender_score = _TITLE_VOTES * _gender_score(
        titles, names.GENDERED_TITLES
    ) + _gender_score(groups["pronoun"], names.PRONOUNS)

    def annotate_word(context: Column, word: Column, index: Column) -> Column:
        is_confident = index >= context["sure_from"]
        has_cue = index >= context["cued_from"]
        vote = (
            when(is_confident, 1)
            .when(context["thing"], -1)
            .when(has_cue, 1)
            .otherwise(0)
        )
        word_gender_score = when(index == context["given_at"], gender_score).otherwise(
            0
        )
        return _to_struct(
            sighting=seen["no"],
            to_end=word_count - index - 1,
            word=word,
            sure=is_confident,
            vote=vote,
            lean=word_gender_score,
        )

    occurrence_context = _to_struct(
        sure_from=confident_start,
        cued_from=cue_start,
        thing=is_non_person,
        given_at=given_name_index,
    )
    return let(
        occurrence_context,
        lambda context: transform(
            words, lambda word, index: annotate_word(context, word, index)
        ),
    )


def extract_name_candidates(text: Column) -> Column:
    """Extract the words of each candidate occurrence as ``array<struct<sighting, to_end, word, sure, vote, lean>>``.

    ``sighting`` is the occurrence index, ``to_end`` is the number of words remaining in the occurrence, and ``sure``
    marks high-confidence names. ``vote`` is 1 for a person, -1 for a non-person and 0 otherwise. ``lean`` is a gender
    score, positive for a female given name and negative for a male one.
    """

    def parse_occurrence(match: Column, index: Column) -> Column:
        parts = split(match, "\1", len(_MATCH_GROUPS))
        words = regexp_extract_all(
            parts[_MATCH_GROUPS.index("name")],
            lit(r"\p{Lu}\p{L}+|\p{Lo}[\p{Lo}\p{M}]*"),
            0,
        )
        return let(_to_struct(no=index, words=words, parts=parts), _annotate_words)

    # Extract all groups in one pass by wrapping each match in NULs. Existing NULs are first replaced with newlines.
    group_refs = "\1".join(f"${group + 1}" for group in range(len(_MATCH_GROUPS)))
    delimited_text = regexp_replace(
        replace(text, lit("\0"), lit("\n")), _NAME_OCCURRENCE, f"\0{group_refs}\0"
    )
    return flatten(
        transform(
            F.filter(split(delimited_text, "\0"), lambda _, index: index % 2 == 1),
            parse_occurrence,
        )
    )


def _count_common_word_uses(docs: DataFrame) -> DataFrame:
    """Return ``(word, uses)``: the number of documents that use each word as a common word.

    Counts are partially aggregated within each task before any join.
    """
    common_words = array_distinct(regexp_extract_all("text", lit(_COMMON_WORD_USE), 0))
    words_df = (
        spread(docs.select("text"))
        .select(explode_outer(common_words).alias("word"))
        .withColumn("word", lower("word"))
    )
    return words_df.groupBy("word").agg(count("*").alias("uses"))


def learn_names(docs: DataFrame, name_candidates_df: DataFrame) -> DataFrame:
    """Classify each candidate word, returning ``(word, given, family, doubted, gender)``.

    ``name_candidates_df`` is the exploded output of :func:`extract_name_candidates` for ``docs``, with lowercased words
    and each document's ``row`` key. A word is a ``family`` name if more documents vote for it as the last word of a name
    than vote against it, and a ``given`` name if the same holds for earlier positions. It is ``doubted`` if any document
    votes against it. ``gender`` is null unless it can be inferred from the corpus.
    """
    vote = col("vote")
    is_last_word = col("to_end") == 0
    vote_conditions = {
        "given": (vote > 0) & ~is_last_word,
        "family": (vote > 0) & is_last_word,
        "thing": vote < 0,
    }
    gender_score = F.sum("lean").alias("lean")
    doc_votes_df = name_candidates_df.groupBy("row", "word").agg(
        gender_score,
        *(F.max(condition).alias(name) for name, condition in vote_conditions.items()),
    )
    votes_df = materialize(
        doc_votes_df.groupBy("word").agg(
            gender_score, *(count_if(name).alias(name) for name in vote_conditions)
        )
    )
    negative_votes = col("thing") + coalesce("uses", lit(0))
    label_columns = {
        "given": col("given") > negative_votes,
        "family": col("family") > negative_votes,
        "doubted": negative_votes > 0,
        "gender": when(col("lean") > 0, "female").when(col("lean") < 0, "male"),
    }
    counts_df = votes_df.join(
        _count_common_word_uses(docs).hint("merge"), "word", "left"
    )
    return counts_df.withColumns(label_columns).select("word", *label_columns)


def resolve_person_names(
    name_candidates_df: DataFrame, lexicon_df: DataFrame
) -> DataFrame:
    """Return the distinct ``(row, word)`` pairs that are person names, given the materialized :func:`learn_names` output.

    A name extends from its first high-confidence word or given name to the end of the occurrence, so "Brown" after
    "Kevin" is a name no matter how often it is used as a colour. A word with no negative votes also starts a name if it
    precedes a final family name, or if it is the last word and is itself a given or family name.
    """
    occurrence_window = Window.partitionBy("row", "sighting").orderBy(desc("to_end"))
    is_given_name = col("given")
    words_remaining = col("to_end")
    fits_name_position = when(words_remaining == 0, is_given_name | col("family")).when(
        words_remaining == 1, lead("family").over(occurrence_window)
    )
    starts_name = col("sure") | (
        (col("vote") >= 0)
        & (
            (is_given_name & (words_remaining > 0))
            | (fits_name_position & ~col("doubted"))
        )
    )
    flagged_df = skew_aware_join(
        name_candidates_df, lexicon_df, "word", salt_by="row"
    ).withColumn("begins", starts_name)
    return (
        flagged_df.withColumn("named", F.max("begins").over(occurrence_window))
        .filter("named")
        .select("row", "word")
        .distinct()
    )
