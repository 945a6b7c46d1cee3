"""Finding and redacting personal data, in built-in expressions only.

A regular expression proposes spans, a validator confirms them, and words nearby raise or lower
their score. Nothing is shuffled and no Python runs on executors. The patterns neither recurse nor
rescan, so the work stays near linear in a text of any length and with any number of spans.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from evenshelf.functions.binding import let
from evenshelf.llm import check_digits as checks
from evenshelf.llm.columns import whole_text, with_struct_fields

THRESHOLD = 0.5
SUPPORT, DOUBT = 0.3, 0.2
CHARS_BEFORE, CHARS_AFTER = 40, 20


class Recognizer(NamedTuple):
    """One kind of personal data.

    A match of ``pattern`` that ``is_valid`` has ``score``, plus ``SUPPORT`` if a word of
    ``supporting`` is near and less ``DOUBT`` if one of ``doubting`` is. Those are separated by
    spaces and match in any case. A text without the string ``clue`` is not searched.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = lambda written: lit(True)
    supporting: str = ""
    doubting: str = ""
    clue: str = ""


# The countries whose international bank account numbers have each length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# Words that announce each kind of number, in English, German, French and Spanish.
_CARD_CONTEXT_WORDS = (
    "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax telefon handy téléphone teléfono móvil"
)
_ORDER_CONTEXT_WORDS = (
    "order invoice serial tracking isbn sku bestellung rechnung commande pedido factura"
)

_BOUNDARY_TEMPLATE = r"(?<![\w+-])(?:{})(?!\w|-[0-9])"
_LOCAL_PHONE = (
    r"(?<![0-9)][ .])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,8}+){1,4}+"
)

# These score at least the threshold in any context. An address can begin only where a run of its
# characters begins or the last address ended, and a run of under 16 digits holds no card.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        supporting="email mail contact write kontakt courriel correo",
        doubting="ssh scp git npm",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        checks.has_byte_parts,
        supporting="ip address host server client login adresse dirección",
        doubting="version release build section chapter versión",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        0.8,
        lambda written: checks.has_digit_count_between(written, 16, 19)
        & checks.passes_luhn(written),
        _CARD_CONTEXT_WORDS,
        _ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        lambda written: checks.has_digit_count_between(written, 8, 15),
        _PHONE_CONTEXT_WORDS,
        _ORDER_CONTEXT_WORDS,
        clue="+",
    ),
)

# A strong checksum suffices unless the context speaks against it. A weak one needs support.
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        "(?=[A-Z]{2}[0-9])" + _BOUNDARY_TEMPLATE.format(_IBAN),
        0.8,
        checks.passes_iban_check,
        "iban bank account transfer konto compte cuenta",
    ),
    Recognizer(
        "short_card",
        r"3(?<![\w.+-]3)(?<![0-9] 3)[04-9](?:[\x20-]?[0-9]){12,13}+(?!\w|[\x20-][0-9])",
        0.4,
        checks.passes_luhn,
        _CARD_CONTEXT_WORDS,
        _ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        "(?=[(0-9])" + _BOUNDARY_TEMPLATE.format(_LOCAL_PHONE),
        0.3,
        lambda written: checks.has_digit_count_between(written, 9, 12),
        _PHONE_CONTEXT_WORDS,
        _ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        "us_ssn",
        "(?=[0-9])" + _BOUNDARY_TEMPLATE.format("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.4,
        checks.is_issuable_ssn,
        "ssn social security taxpayer",
        _ORDER_CONTEXT_WORDS,
        clue="-",
    ),
    Recognizer(
        "fr_nir",
        "(?=[12])"
        + _BOUNDARY_TEMPLATE.format("[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}"),
        0.6,
        checks.passes_nir_check,
        "nir insee sécurité sociale",
        _ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        "es_dni",
        "(?=[0-9])" + _BOUNDARY_TEMPLATE.format("[0-9]{8}-?[A-Z]"),
        0.6,
        checks.passes_dni_check,
        "dni nif identidad",
        _ORDER_CONTEXT_WORDS,
    ),
)

_SPAN_SCHEMA = "struct<start int, end int, first_byte int, end_byte int, kind string, score double>"


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``personal_data``: the spans that score at least ``threshold``, from 0 to 1.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and its ``score``.
    Spans are listed by recognizer and then by start. Each recognizer takes the leftmost matches
    that do not overlap, and one that fails is not tried in parts. Different kinds may overlap.

    A null or empty text has no spans, and a long one is searched whole. Each row is handled alone,
    so repeated rows repeat their spans and an empty table gives no rows. Other columns pass
    through; one named like the result is replaced.
    """

    def outline(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    found = let(
        whole_text(text), lambda whole: _find_spans(whole, recognizers, threshold)
    )
    return with_struct_fields(
        docs, struct(transform(found, outline).alias("personal_data"))
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Replace what ``find_personal_data`` finds by its kind, as in ``[EMAIL]``.

    Overlapping spans become one placeholder, named after the one that starts first, then ends
    first, then is first by name. A null text stays null, and other columns are unchanged.
    """

    def redacted(whole: Column) -> Column:
        ordered = sort_array(_find_spans(whole, recognizers, threshold))
        return let(
            whole.cast("binary"), lambda raw: let(ordered, lambda s: _replace(raw, s))
        )

    return docs.withColumn(
        text, when(col(text).isNotNull(), let(whole_text(text), redacted))
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    by_kind = array(
        *(_find_recognizer_spans(text, recognizer) for recognizer in recognizers)
    )
    confirmed = flatten(array_compact(by_kind.cast(f"array<array<{_SPAN_SCHEMA}>>")))
    return F.filter(confirmed, lambda span: span["score"] >= threshold)


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """A recognizer's matches with their places, of which only the valid have a score; or null."""

    def placed(matches: Column, gaps: Column) -> Column:
        def span(end: Column, number: Column) -> Column:
            start = end - _pack_char_and_byte_lengths(matches[number])
            score = _score_with_context(recognizer, gaps[number], gaps[number + 1])
            return struct(
                *(shiftright(place, 32) for place in (start, end)),
                *(place.bitwiseAND(2**32 - 1) for place in (start, end)),
                lit(recognizer.kind),
                when(recognizer.is_valid(matches[number]), score),
            )

        strides = transform(
            matches,
            lambda match, number: _pack_char_and_byte_lengths(gaps[number])
            + _pack_char_and_byte_lengths(match),
        )
        return transform(_prefix_scan(strides, lambda a, b: a + b), span).cast(
            f"array<{_SPAN_SCHEMA}>"
        )

    def if_any(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0, let(gaps, lambda between: placed(matches, between))
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(text.contains(recognizer.clue), let(matches, if_any))


def _pack_char_and_byte_lengths(piece: Column) -> Column:
    """Code points above bytes in one number, so that one running sum gives both positions."""
    return shiftleft(F.length(piece).cast("long"), 32) + octet_length(piece)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    nearby = right(before, lit(CHARS_BEFORE)), left(after, lit(CHARS_AFTER))
    context = concat_ws(" ", *nearby)
    score = lit(float(recognizer.score))
    for words, change in (
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ):
        if words:
            any_word = "|".join(map(re.escape, words.split()))
            is_near = context.rlike(rf"(?iu)(?<!\p{{L}})(?:{any_word})(?!\p{{L}})")
            score += when(is_near, change).otherwise(0.0)
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _replace(raw: Column, spans: Column) -> Column:
    """Cuts by bytes, because finding a code point means walking the text from its beginning."""

    def rebuilt(covered: Column) -> Column:
        def up_to(span: Column, number: Column) -> Column:
            done = coalesce(get(covered, number - 1), lit(0))
            between = substring(raw, done + 1, span["first_byte"] - done).cast("string")
            piece = concat(between, lit("["), upper(span["kind"]), lit("]"))
            return when(span["first_byte"] >= done, piece)

        rest = substr(raw, coalesce(array_max(covered), lit(0)) + 1).cast("string")
        return concat(array_join(transform(spans, up_to), ""), rest)

    return let(_prefix_scan(spans["end_byte"], greatest), rebuilt)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Every prefix of an array combined, in passes of doubling reach that cost n log n in all."""

    def extend(so_far: Column, power: Column) -> Column:
        reach = call_function("shiftleft", lit(1), power)
        return transform(
            so_far,
            lambda own, i: when(i < reach, own).otherwise(
                combine(so_far[i - reach], own)
            ),
        )

    last_power = log2(size(values) + 1).cast("int")
    return aggregate(sequence(lit(0), last_power), values, extend)
