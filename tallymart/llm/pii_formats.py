"""Structured PII formats: detection patterns and seeded, format-preserving surrogate generators."""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallymart.llm.frames import let

# Replacement alphabet for each character class: lowercase letters in three scripts, and digits.
_ALPHABETS = {
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{L}": string.ascii_lowercase,
    r"\p{N}": string.digits,
}
_HEX_ALPHABETS = {r"\p{L}": "abcdef", r"\p{N}": string.digits}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"\p{XDigit}{1,4}"
_COUNTRY_CODE = r"^(?:\+\d{1,3}(?=[ .(-])|\+\d{1,3}?(?=\d{10}$)|\+)?"

# Well-known access key prefixes, and keywords that precede credentials.
_KEY_PREFIX = "AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-"
_CREDENTIAL_KEYWORDS = "password|passwd|pwd|secret|token|api_key|apikey"


class PiiFormat(NamedTuple):
    pattern: str
    # Generates a canonical surrogate from a canonical value and a seed.
    draw: Callable[[Column, Column], Column]
    # Normalizes a mention to the canonical value shared by all its formatting variants.
    canonical: Callable[[Column], Column] = lambda mention: mention
    # Applies a mention's formatting to a canonical surrogate.
    spell: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate


def _randomize_chars(
    value: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Randomize each letter and digit, preserving script and case. Other characters are unchanged."""

    def replace_char(character: Column, index: Column) -> Column:
        candidates = (
            when(
                character.rlike(pattern),
                substr(
                    lit(alphabet),
                    _seeded_randint(seed, index, len(alphabet)) + 1,
                    lit(1),
                ),
            )
            for pattern, alphabet in alphabets.items()
        )
        return _match_char_case(character, coalesce(*candidates, character))

    return array_join(transform(split(value, ""), replace_char), "")


def _seeded_randint(seed: Column, index: Column, upper_bound: int | Column) -> Column:
    return pmod(xxhash64(seed, index), lit(upper_bound)).cast("int")


def _match_char_case(model: Column, character: Column) -> Column:
    return when(model != lower(model), upper(character)).otherwise(character)


def _prefix_preserving_randomizer(
    prefix_pattern: str,
) -> Callable[[Column, Column], Column]:
    """Return a randomizer that preserves a prefix identifying the value's type but not its owner."""
    return lambda value, seed: concat(
        regexp_extract(value, f"^(?:{prefix_pattern})", 0),
        _randomize_chars(regexp_replace(value, f"^(?:{prefix_pattern})", ""), seed),
    )


def _normalize_number(mention: Column) -> Column:
    return regexp_replace(regexp_replace(mention, _COUNTRY_CODE, ""), r"\P{Alnum}", "")


def _match_layout(mention: Column, surrogate: Column) -> Column:
    """Format the surrogate with the mention's country code and separators."""
    separators = split(regexp_replace(mention, _COUNTRY_CODE, ""), r"\p{Alnum}")
    parts = zip_with(
        separators,
        split(surrogate, ""),
        lambda separator, digit: concat_ws("", separator, digit),
    )
    return concat(regexp_extract(mention, _COUNTRY_CODE, 0), array_join(parts, ""))


def _match_case(mention: Column, surrogate: Column) -> Column:
    return array_join(
        zip_with(split(mention, ""), split(surrogate, ""), _match_char_case), ""
    )


def _generate_email(value: Column, seed: Column) -> Column:
    return concat(
        _randomize_chars(regexp_replace(value, "[^.]+$", ""), seed),
        substring_index(value, ".", -1),
    )


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same network digit and Luhn validity as the original."""

    def luhn_sum(number: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 1, translate(digit, string.digits, "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        return aggregate(
            transform(split(reverse(number), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            pmod(luhn_sum(value) - luhn_sum(concat(payload, lit("0"))), lit(10)).cast(
                "string"
            ),
        )

    return let(
        _prefix_preserving_randomizer(r"\d")(regexp_replace(value, ".$", ""), seed),
        append_check_digit,
    )


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(value, lit(2))

    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            split(concat(account, country, lit("00")), ""), lit(0), mod97_step
        )
        return concat(country, format_string("%02d", 98 - remainder), account)

    return let(_randomize_chars(substr(value, lit(5)), seed), build_iban)


def _generate_ipv4(value: Column, seed: Column) -> Column:
    octets = (
        _seeded_randint(seed, lit(index), 223 if index == 0 else 254) + 1
        for index in range(4)
    )
    return format_string("%d.%d.%d.%d", *octets)


def _generate_secret(value: Column, seed: Column) -> Column:
    hex_surrogate = _randomize_chars(value, seed, _HEX_ALPHABETS)
    return when(value.rlike(r"^\p{XDigit}+$"), hex_surrogate).otherwise(
        _prefix_preserving_randomizer(_KEY_PREFIX)(value, seed)
    )


# Listed in order of precedence. Patterns are only matched at the start of a word.
FORMATS = {
    "email": PiiFormat(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
        _generate_email,
        lower,
        _match_case,
    ),
    "ipv4": PiiFormat(
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)", _generate_ipv4
    ),
    "ipv6": PiiFormat(
        rf"(?:(?:{_IPV6_GROUP}:){{7}}{_IPV6_GROUP}|(?:{_IPV6_GROUP}:){{2,6}}(?::{_IPV6_GROUP}){{1,5}})(?!\p{{Alnum}})",
        lambda value, seed: _randomize_chars(value, seed, _HEX_ALPHABETS),
        lower,
        _match_case,
    ),
    "card": PiiFormat(
        r"(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
        _generate_card_number,
        _normalize_number,
        _match_layout,
    ),
    "ssn": PiiFormat(
        r"\d{3}-\d\d-\d{4}(?!\d)", _randomize_chars, _normalize_number, _match_layout
    ),
    "phone": PiiFormat(
        r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12})(?!\d)",
        _randomize_chars,
        _normalize_number,
        _match_layout,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?!\p{Alnum})",
        _generate_iban,
        _normalize_number,
        _match_layout,
    ),
    "secret": PiiFormat(
        rf"(?:{_KEY_PREFIX})[\w-]{{16,}}+"
        rf"""|(?<=[="']|[=:] )(?<=(?i:{_CREDENTIAL_KEYWORDS})["']? ?(?:= ?["']?|: ?["']))"""
        r"""(?=\S{0,8}\w)[^\s"',;]{5,}[^\s"',;.]""",
        _generate_secret,
    ),
}
