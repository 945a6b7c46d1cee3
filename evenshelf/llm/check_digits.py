"""Checksums and range checks of written identifiers, as built-in expressions.

Each takes the text as it was matched, separators included.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    substr,
    transform,
    when,
)

# The check letter of a Spanish identity number for each remainder of 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(written: Column) -> Column:
    """The ASCII digits alone."""
    return regexp_replace(written, "[^0-9]+", "")


def has_digit_count_between(written: Column, fewest: int, most: int) -> Column:
    """Whether the number of digits lies within the limits, which are included."""
    return octet_length(extract_digits(written)).between(fewest, most)


def passes_luhn(written: Column) -> Column:
    """Whether the digits sum to a multiple of ten once every second from the right is doubled."""

    def worth(digit: Column, place: Column) -> Column:
        doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
        return when(place % 2 == 1, doubled).otherwise(digit)

    worths = transform(_parse_base36_digits(reverse(written), "[0-9]"), worth)
    return aggregate(worths, lit(0), lambda so_far, value: (so_far + value) % 10) == 0


def passes_iban_check(written: Column) -> Column:
    """ISO 7064 mod 97-10, with the country and check digits moved to the end."""
    rotated = concat(substr(written, lit(5)), left(written, lit(4)))
    return _alphanumeric_mod(rotated, 97) == 1


def passes_nir_check(written: Column) -> Column:
    """A French social security number ends in 97 less the remainder of its first 13 digits."""
    digits = extract_digits(written)
    number = left(digits, lit(13))
    key = right(digits, lit(2))
    return _alphanumeric_mod(key, 100) == 97 - _alphanumeric_mod(number, 97)


def passes_dni_check(written: Column) -> Column:
    """A Spanish identity number ends in the letter for its remainder of 23."""
    letter = substr(
        lit(_DNI_LETTERS), _alphanumeric_mod(extract_digits(written), 23) + 1, lit(1)
    )
    return right(written, lit(1)) == letter


def is_issuable_ssn(written: Column) -> Column:
    """No US social security number has a part of zeros, or an area of 666 or from 900."""
    return ~written.rlike("^(?:000|666|9)|-00-|-0000$")


def has_byte_parts(written: Column) -> Column:
    """Whether every number between the dots is at most 255."""
    parts = split(written, r"\.")
    return forall(parts, lambda part: (part.try_cast("int") <= 255).eqNullSafe(True))


def _alphanumeric_mod(written: Column, divisor: int) -> Column:
    """Of a number of any length in which the letters A to Z stand for 10 to 35."""

    def append(so_far: Column, value: Column) -> Column:
        return (so_far * when(value > 9, 100).otherwise(10) + value) % divisor

    return aggregate(_parse_base36_digits(written, "[0-9A-Z]"), lit(0), append)


def _parse_base36_digits(written: Column, character: str) -> Column:
    characters = regexp_extract_all(written, lit(character), 0)
    return transform(characters, lambda one: conv(one, 36, 10).cast("int"))
