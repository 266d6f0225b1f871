"""Pure-Python reference implementations of tokenization, stemming and edit distance."""

import re
from functools import cache

# Suffix tables from Porter's 1980 paper.
STEP_2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _cv_pattern(word):
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word):
    return _cv_pattern(word).count("vc")


def _ends_cvc(word):
    return _cv_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word, replacements, condition):
    suffix = max(
        (suffix for suffix in replacements if word.endswith(suffix)),
        key=len,
        default="",
    )
    base = word.removesuffix(suffix)
    return base + replacements[suffix] if suffix and condition(base, suffix) else word


def _strip_participle(word):
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    base = _replace_suffix(
        word, {"ed": "", "ing": ""}, lambda base, _: "v" in _cv_pattern(base)
    )
    if base == word:
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] == base[-1] * 2 and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _measure(base) == 1 and _ends_cvc(base) else base


@cache
def stem(word):
    if len(word) < 3:
        return word
    word = _strip_participle(
        _replace_suffix(
            word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, lambda *_: True
        )
    )
    word = _replace_suffix(word, {"y": "i"}, lambda base, _: "v" in _cv_pattern(base))
    word = _replace_suffix(word, STEP_2_SUFFIXES, lambda base, _: _measure(base) > 0)
    word = _replace_suffix(word, STEP_3_SUFFIXES, lambda base, _: _measure(base) > 0)
    word = _replace_suffix(
        word,
        STEP_4_SUFFIXES,
        lambda base, suffix: _measure(base) > 1
        and (suffix != "ion" or base[-1] in "st"),
    )
    word = _replace_suffix(
        word,
        {"e": ""},
        lambda base, _: _measure(base) > 1
        or (_measure(base) == 1 and not _ends_cvc(base)),
    )
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def tokens(text):
    return [token.lower() for token in re.findall("[A-Za-z0-9]+", text or "")]


@cache
def edits(a, b):
    """Return the Levenshtein distance, using the bit-parallel algorithm of Myers (1999)."""
    if not a:
        return len(b)
    char_masks = {}
    for i, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    mask = (1 << len(a)) - 1
    high_bit = 1 << len(a) - 1
    vert_pos, vert_neg, dist = mask, 0, len(a)
    for char in b:
        matches = char_masks.get(char, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        dist += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        horiz_pos = horiz_pos << 1 | 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero & mask
    return dist


def distance(a, b):
    return edits(a, b) / max(len(a), len(b)) if a or b else None


def redundant(a, b, threshold_pct=50):
    return 100 * edits(a, b) < threshold_pct * max(len(a), len(b))
