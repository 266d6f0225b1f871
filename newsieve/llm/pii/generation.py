"""Generate keyed, format-preserving surrogates that keep the original's PII type, script, gender and case."""

from __future__ import annotations

import hmac
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    get,
    greatest,
    instr,
    left,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    repeat,
    reverse,
    right,
    sha2,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from newsieve.functions.arrays import let
from newsieve.llm.pii.detection import PII_TYPES, NAME, STREET_WORD
from newsieve.llm.pii.names import ALPHABETS, GENDERED_ENDINGS, GIVEN_NAMES, NAME_SHAPES

# A format can run out of unused values. After this many attempts, surrogates other than dates may grow longer.
STRICT_ATTEMPTS = 12
_LOCAL_PART_WORD = r"\p{L}{2,}"


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _seeded_randint(seed: Column, salt: Column, upper_bound: Column | int) -> Column:
    return pmod(xxhash64(seed, salt), lit(upper_bound)).cast("int")


def _randomize_characters(
    text: Column, seed: Column, hexadecimal: Column | bool = False
) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same class, leaving other characters unchanged."""

    def randomize_char(char: Column, index: Column, params: Column) -> Column:
        choices = coalesce(
            when(params["hexadecimal"] & char.between("a", "f"), "abcdef"),
            *(when(char.rlike(pattern), alphabet) for pattern, alphabet in ALPHABETS),
            char,
        )
        return let(
            choices,
            lambda pool: substring(
                pool, _seeded_randint(params["seed"], index, F.length(pool)) + 1, 1
            ),
        )

    return let(
        struct(seed.alias("seed"), lit(hexadecimal).alias("hexadecimal")),
        lambda params: concat_ws(
            "",
            transform(
                _split_characters(text),
                lambda char, index: randomize_char(char, index, params),
            ),
        ),
    )


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "123456789", "246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(_split_characters(reverse(number)), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(number, pmod(-total, lit(10)).cast("string"))


def _with_iban_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ip_address(
    entity: Column, seed: Column, allow_any_width: Column
) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        min_value = (
            when(allow_any_width | (F.length(original) == 1), 1)
            .when(F.length(original) == 2, 10)
            .otherwise(100)
        )
        max_value = when(allow_any_width | (F.length(original) == 3), 254).otherwise(
            min_value * 10 - 1
        )
        return (
            min_value + _seeded_randint(seed, index, max_value - min_value + 1)
        ).cast("string")

    return concat_ws(".", transform(split(entity, r"\."), generate_octet))


def _generate_date(entity: Column, seed: Column) -> Column:
    """Generate a date that is valid regardless of day/month order: only an unambiguous day field can exceed 12."""

    def generate_field(original: Column, index: Column) -> Column:
        number = original.try_cast("int")
        width = F.length(original)
        year = 1930 + _seeded_randint(seed, index, 80)
        day_or_month = 1 + _seeded_randint(
            seed, index, when(width == 1, 9).otherwise(12)
        )
        new_value = (
            when(width == 4, year)
            .when(number > 12, 13 + _seeded_randint(seed, index, 16))
            .otherwise(day_or_month)
        )
        return when(number.isNull(), original).otherwise(
            lpad(new_value.cast("string"), width, lit("0"))
        )

    return concat_ws(
        "", transform(regexp_extract_all(entity, lit(r"\d+|\D"), 0), generate_field)
    )


def _generate_name(
    entity: Column, gender: Column, seed: Column, extra_length: Column
) -> Column:
    """Generate a name with the original's script, a gender-matching suffix and about ``extra_length`` more characters."""

    def template_for_script(
        script: str, syllable: str, female_suffixes: str, male_suffixes: str
    ) -> Column:
        suffixes = when(gender == "female", female_suffixes).when(
            gender == "male", male_suffixes
        )
        return when(entity.rlike(rf"^\p{{Is{script}}}"), array(lit(syllable), suffixes))

    def build_name(template: Column) -> Column:
        syllable = template[0]
        suffixes = split(template[1], " ")
        original_suffix = regexp_extract(
            entity, f"^.{{2,}}?({'|'.join(GENDERED_ENDINGS.split())}|)$", 1
        )
        suffix = coalesce(
            get(suffixes, _seeded_randint(seed, lit(-1), F.size(suffixes))),
            original_suffix,
        )
        length = greatest(F.length(entity) - F.length(suffix), lit(1)) + extra_length
        # Extend the stem if needed so that the suffix follows a consonant.
        length += when(suffix != "", (length + 1) % F.length(syllable)).otherwise(0)
        return concat(
            _randomize_characters(left(repeat(syllable, length), length), seed), suffix
        )

    templates = (
        template_for_script(script, *parts) for script, parts in NAME_SHAPES.items()
    )
    return let(coalesce(*templates, array(left(entity, lit(1)), lit(None))), build_name)


def build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each given name to another of the same script and gender, using a keyed cyclic permutation.

    The mapping is one-to-one, and no name maps to itself.
    """
    mapping = {}
    for name_list in GIVEN_NAMES.values():
        cycle = sorted(
            name_list.lower().split(),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping


def keyed_hash(secret: str, *parts: Column) -> Column:
    """Return a SHA-256 digest of the string columns ``parts`` that cannot be computed without ``secret``."""
    inner_hash = sha2(concat_ws("\n", lit(secret), *parts), 256)
    return sha2(concat_ws("\n", lit(secret), inner_hash), 256)


def _encipher_local_part(local_part: Column, seed: Column) -> Column:
    """Shift each ASCII letter and digit within its alphabet by an offset derived from the preceding characters.

    Distinct inputs never collide.
    """

    def shift_char(char: Column, index: Column) -> Column:
        def shift_within(alphabet: str) -> Column:
            position = instr(lit(alphabet), char)
            size = len(alphabet)
            offset = _seeded_randint(seed, lower(left(local_part, index)), size - 1)
            return when(
                position > 0,
                substring(lit(alphabet), (position + offset) % size + 1, 1),
            )

        return coalesce(
            *map(shift_within, (digits, ascii_lowercase, ascii_uppercase)), char
        )

    return concat_ws("", transform(_split_characters(local_part), shift_char))


def split_mention(mention: Column, secret: str) -> Column:
    """Split a parsed mention into parts that each get a surrogate. The parts have the same schema as the mention.

    Only email addresses have multiple parts. Words in the local part are treated as names, so they get the same
    surrogates as the person's name, and the domain is a separate entity. Initials and digits between the words are
    enciphered here and stored in ``lead``.
    """

    def build_part(kind: str, prefix: Column, value: Column) -> Column:
        fields = (
            lit(kind).alias("kind"),
            prefix.alias("lead"),
            value.alias("value"),
            lower(value).alias("entity"),
        )
        return struct(*fields)

    def build_email_part(separator: Column, word: Column) -> Column:
        domain_part = build_part("domain", concat(separator, lit("@")), domain)
        return when(word.isNull(), domain_part).otherwise(
            build_part(NAME, separator, word)
        )

    local_part, domain = (
        substring_index(mention["value"], "@", side) for side in (1, -1)
    )
    separators = split(
        let(
            keyed_hash(secret, lower(domain)),
            lambda seed: _encipher_local_part(local_part, seed),
        ),
        _LOCAL_PART_WORD,
    )
    parts = zip_with(
        separators,
        regexp_extract_all(local_part, lit(_LOCAL_PART_WORD), 0),
        build_email_part,
    )
    return when(mention["kind"] == "email", parts).otherwise(array(mention))


def generate_surrogate(
    kind: Column, entity: Column, gender: Column, attempt: Column, secret: str
) -> Column:
    """Generate an entity's proposed surrogate for a zero-based ``attempt``, in the same normalized form as the entity."""

    def generate_from_seed(seed: Column) -> Column:
        extra_length = greatest(attempt - STRICT_ATTEMPTS + 1, lit(0))

        def pad_and_randomize(
            part: Column, hexadecimal: Column | bool = False
        ) -> Column:
            pad_char = regexp_extract(
                concat(lit("0"), part), r"(?s)^.*([\p{L}\p{N}])", 1
            )
            return _randomize_characters(
                concat(part, repeat(pad_char, extra_length)), seed, hexadecimal
            )

        domain_labels, tld = (
            regexp_extract(entity, r"^(.*)(\..*)", group) for group in (1, 2)
        )
        given_name_map = create_map(
            *map(lit, chain.from_iterable(build_given_name_mapping(secret).items()))
        )
        card_payload = concat(
            left(entity, lit(1)),
            pad_and_randomize(substring(entity, 2, F.length(entity) - 2)),
        )
        country = left(entity, lit(2))
        account = pad_and_randomize(substr(entity, lit(5)))
        street_type_match = regexp_extract(entity, STREET_WORD, 0), regexp_instr(
            entity, lit(STREET_WORD)
        )
        return (
            when(kind == "domain", concat(pad_and_randomize(domain_labels), tld))
            .when(
                kind == NAME,
                coalesce(
                    try_element_at(given_name_map, entity),
                    _generate_name(entity, gender, seed, attempt),
                ),
            )
            .when(kind == "card", let(card_payload, _with_luhn_digit))
            .when(
                kind == "iban",
                let(account, lambda bban: _with_iban_digits(country, bban)),
            )
            .when(kind == "ipv4", _generate_ip_address(entity, seed, extra_length > 0))
            .when(kind == "birth_date", _generate_date(entity, seed))
            .when(
                kind == "street", overlay(pad_and_randomize(entity), *street_type_match)
            )
            .otherwise(pad_and_randomize(entity, entity.rlike(r"^[\p{XDigit}:-]++$")))
        )

    return let(
        keyed_hash(secret, kind, entity, attempt.cast("string")), generate_from_seed
    )


def apply_original_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators and letter case of a mention's original ``value`` to its surrogate."""

    def insert_separators(separators: Column) -> Column:
        interleaved = transform(
            separators,
            lambda separator, index: concat(
                separator, substring(surrogate, index + 1, 1)
            ),
        )
        return concat_ws("", interleaved, substr(surrogate, F.size(separators) + 1))

    def match_case(new_char: Column, original_char: Column) -> Column:
        original_char = coalesce(original_char, right(value, lit(1)))
        return when(original_char != lower(original_char), upper(new_char)).otherwise(
            new_char
        )

    is_spaced = kind.isin([pii_type.name for pii_type in PII_TYPES if pii_type.spaced])
    formatted = when(
        is_spaced, let(split(value, r"\p{Alnum}"), insert_separators)
    ).otherwise(surrogate)
    return concat_ws(
        "", zip_with(_split_characters(formatted), _split_characters(value), match_case)
    )
