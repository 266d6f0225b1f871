"""Synthetic text data for the tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ka lo mi ren tus vor el an dri sho pe ü ça".split()


def generate_text(seed, n_words):
    """Generate sentences of random pseudo-words mixed with a few English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0]
        for _ in range(n_words)
    ).strip()


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate texts, rows and ids, and int64 boundary ids."""
    duplicate_text = generate_text(1, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "two WORDS"),
        (6, duplicate_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, generate_text(2, 40)),
        (8, f"{generate_text(3, 30)} {duplicate_text}"),
        (None, duplicate_text),
        (None, generate_text(4, 30)),
        (None, None),
        (
            -(2**63),
            f"{generate_text(5, 30)} 日本語の文 😀 İ no break \x00 <|endoftext|> it's",
        ),
        (2**63 - 1, f"{generate_text(5, 30)} 日本語の本"),
        (9, generate_text(6, 20_000)),
        (10, "a" * 5000),
    ]
