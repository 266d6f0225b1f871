"""Tests for tokenization, stop word removal, stemming and per-row term counts."""

import random
from itertools import product

from pyspark.sql.functions import col

from newsieve.functions.arrays import term_counts, term_positions
from newsieve.functions.porter import common_start, stem_words
from newsieve.functions.text import Analyzer, count_words, stems_among, tokens
from newsieve.sources.lines import read_analyzer
from tests.brute_force import text as plain

# Words from Porter's paper with their final stems.
PAPER_EXAMPLES = """
    caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor
    sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz
    failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration digitizer:digit
    vietnamization:vietnam operator:oper feudalism:feudal decisiveness:decis hopefulness:hope sensibiliti:sensibl
    triplicate:triplic formative:form electrical:electr goodness:good revival:reviv allowance:allow airliner:airlin
    replacement:replac adjustment:adjust adoption:adopt communism:commun probate:probat rate:rate cease:ceas
    controll:control roll:roll generalizations:gener oscillators:oscil
"""


def _evaluate(stored, texts, column):
    rows = (
        stored(list(enumerate(texts)), "no long, text string")
        .select("no", column)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.no)]


def _generate_words():
    """Return all short strings over a representative alphabet, plus random stems with up to three suffixes."""
    rng = random.Random(1)
    inflections = "s ies sses ed eed ing y e l ll at bl iz ency bility".split()
    suffixes = [
        *inflections,
        *plain.STEP_2_SUFFIXES,
        *plain.STEP_3_SUFFIXES,
        *plain.STEP_4_SUFFIXES,
    ]
    short_words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("aeydls7", repeat=length)
    ]
    stems = (
        "".join(rng.choices("aeiouyybcltszwx4", k=rng.randint(0, 6)))
        for _ in range(60_000)
    )
    return short_words + [
        stem + "".join(rng.choices(suffixes, k=rng.randint(1, 3))) for stem in stems
    ]


def test_stemmer_matches_porter_paper_examples(stored):
    words, stems = zip(*(example.split(":") for example in PAPER_EXAMPLES.split()))
    assert _evaluate(stored, words, Analyzer().term(col("text"))) == list(stems)
    assert tuple(map(plain.stem, words)) == stems


def test_stemmer_matches_reference_implementation(stored):
    words = _generate_words()
    texts = [
        "".join(f"{word} " for word in words[start : start + 50])
        for start in range(0, len(words), 50)
    ]
    stems = "".join(_evaluate(stored, texts, stem_words(col("text")))).split()
    assert [
        (word, stem)
        for word, stem in zip(words, stems, strict=True)
        if stem != plain.stem(word)
    ] == []


def test_every_word_starts_with_common_prefix_of_its_stem():
    assert [
        word
        for word in _generate_words()
        if not word.startswith(common_start(plain.stem(word)))
    ] == []


def test_long_token_is_stemmed_without_truncation(stored):
    word = "ba" * 100_000 + "tions"
    assert _evaluate(stored, [word], Analyzer().terms("text")) == [[plain.stem(word)]]


def test_tokens_contain_only_ascii_letters_and_digits(stored):
    texts = ["Don't STOP_me, 24/7!", "naïve Kelvin İzmir 🌿", "<b>x</b>", "", None]
    expected = [
        ["don", "t", "stop", "me", "24", "7"],
        ["na", "ve", "elvin", "zmir"],
        ["b", "x", "b"],
        [],
        [],
    ]
    assert _evaluate(stored, texts, tokens("text")) == expected


def test_stopwords_and_single_letters_are_dropped_before_stemming(stored):
    analyzer = Analyzer(["The", " other ", "", "isn't", "a|b", "thereabouts"])
    text = "The other others, THERE: a 5 b the the thereabouts isn't"
    assert _evaluate(stored, [text, None], analyzer.processed("text")) == [
        "other there 5 isn ",
        "",
    ]
    assert _evaluate(
        stored, [text, None], count_words(analyzer.kept_words("text"))
    ) == [4, 0]


def test_stems_are_filtered_by_vocabulary(stored):
    words = "financing financial hoping ponies possibility finances ax axe "
    vocabulary = ["financ", "hope", "poni", "possibl", "ax"]
    assert _evaluate(stored, [words], stems_among("text", vocabulary)) == [
        [*vocabulary[:4], "financ", "ax", "ax"]
    ]
    assert _evaluate(stored, [words], stems_among("text", [])) == [[]]


def test_term_counts_and_positions_per_row(stored):
    texts = ["to be or not to be to", "one", ""]
    assert _evaluate(stored, texts, term_counts(tokens("text"))) == [
        [("be", 2), ("not", 1), ("or", 1), ("to", 3)],
        [("one", 1)],
        [],
    ]
    assert _evaluate(stored, texts, term_positions(tokens("text"))) == [
        [("be", 2, [2, 6]), ("not", 1, [4]), ("or", 1, [3]), ("to", 3, [1, 5, 7])],
        [("one", 1, [1])],
        [],
    ]


def test_read_analyzer_loads_stopwords_from_file_or_defaults(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("The\n\n of \nthe\n")
    assert read_analyzer(spark, tmp_path / "stop.txt") == Analyzer(["of", "the"])
    assert {"the", "of", "how"} <= set(read_analyzer(spark, None).stopwords)
