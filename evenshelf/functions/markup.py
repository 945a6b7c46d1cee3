"""Reading the anchors of an HTML page with built-in expressions.

This is not a parser: broken markup is skipped, not repaired. Repetitions are possessive, so very
long pages neither backtrack nor overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    create_map,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from evenshelf.functions.binding import let

# Named entities that are decoded, and the characters they stand for.
NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": "\xa0",
}

# HTML elements that never have content or an end tag.
VOID_ELEMENTS = "area base br col embed hr img input link meta source track wbr".split()

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_REST = rf"(?:=\s*+{_QUOTED}|[^>=]++|=)*+>"
_TAG = rf"</?[A-Za-z]{_TAG_REST}"
_COMMENT_OR_SCRIPT = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script(?=[\s/>]).*?(?:</script\s*+>|\z))"
)
_ANCHOR_START = rf"<a(?=[\s/>]){_TAG_REST}"
_ANCHOR_END = r"</a\s*+>"
_ATTRIBUTE_VALUE = rf"(?:{_QUOTED}|[^\s>]*+)"
_ENTITY = rf"\A&(#[0-9]++|#[xX][0-9A-Fa-f]++|{'|'.join(NAMED_ENTITIES)});"
_REPLACEMENT_CHARACTER = 0xFFFD


def extract_anchors(html: Column) -> Column:
    """Each closed anchor outside comments and scripts, as its start tag and inner markup."""
    visible = regexp_replace(html, _COMMENT_OR_SCRIPT, "")
    # An unclosed anchor swallows the rest of the page and captures nothing, in a single scan.
    closed_or_rest = rf"(?is)(?=<a[\s/>])(?:({_ANCHOR_START}.*?){_ANCHOR_END}|.*)"
    return array_remove(regexp_extract_all(visible, lit(closed_or_rest), 1), "")


def extract_attribute(anchor: Column, name: str) -> Column:
    """The decoded value of an anchor's attribute, in any case and quoting; null when missing."""
    other_attribute = (
        rf"[\s/]*+(?!{name}\s*+=)[^\s=/>]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
    )
    wanted = (
        rf"(?i)\A<a(?:{other_attribute})*+[\s/]*+{name}\s*+=\s*+({_ATTRIBUTE_VALUE})"
    )
    value = get(regexp_extract_all(anchor, lit(wanted), 1), 0)
    return decode_entities(regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2"))


def extract_first_child_text(anchor: Column) -> Column:
    """The decoded text of an anchor's first child: empty for an image, null without children."""

    def child_text(inner: Column) -> Column:
        return (
            when(inner == "", lit(None))
            .when(
                inner.rlike(rf"\A<[A-Za-z]{_TAG_REST}"),
                _extract_leading_element_text(inner),
            )
            .otherwise(split(inner, _TAG, 2)[0])
        )

    return decode_entities(
        let(regexp_replace(anchor, rf"(?i)\A{_ANCHOR_START}", ""), child_text)
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities once. Unknown names stay as written."""

    def decode_piece(piece: Column) -> Column:
        name = regexp_extract(piece, _ENTITY, 1)
        rest = substr(piece, length(name) + 3)
        return when(name == "", piece).otherwise(
            concat(let(name, _decode_entity), rest)
        )

    def decode(value: Column) -> Column:
        pieces = transform(split(value, "(?=&)"), decode_piece)
        return when(value.contains("&"), array_join(pieces, "")).otherwise(value)

    return let(text, decode)


def _decode_entity(name: Column) -> Column:
    named = create_map(*(lit(part) for pair in NAMED_ENTITIES.items() for part in pair))
    hexadecimal = conv(
        regexp_extract(name, r"\A#[xX]0*([0-9A-Fa-f]{1,6})\z", 1), 16, 10
    )
    code = coalesce(hexadecimal, substr(name, lit(2))).try_cast("int")
    is_character = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    code_point = when(is_character, code).otherwise(_REPLACEMENT_CHARACTER)
    # The leading space keeps the decoder from taking U+FEFF for a byte order mark.
    encoded = unhex(format_string("%08x%08x", lit(ord(" ")), code_point))
    numbered = substr(F.decode(encoded, "UTF-32"), lit(2))
    return coalesce(try_element_at(named, name), numbered)


def _extract_leading_element_text(markup: Column) -> Column:
    """All text inside the element that ``markup`` begins with, however deeply nested."""
    name = regexp_extract(markup, r"\A<([A-Za-z][A-Za-z0-9:-]*+)", 1)
    own_tag = concat(lit(r"(?i)\A</?"), name, lit(r"[\s/>]"))

    def step(state: Column, piece: Column) -> Column:
        nesting = (
            when(piece.startswith("</"), -1).when(piece.endswith("/>"), 0).otherwise(1)
        )
        depth = state["depth"] + when(regexp_like(piece, own_tag), nesting).otherwise(0)
        text = concat(state["text"], regexp_replace(piece, _TAG, ""))
        inside = struct(depth.alias("depth"), text.alias("text"))
        return when(state["depth"] > 0, inside).otherwise(state)

    after_start_tag = split(markup, _TAG, 2)[1]
    pieces = regexp_extract_all(after_start_tag, lit(rf"{_TAG}|[^<]++|<"), 0)
    opened = struct(lit(1).alias("depth"), lit("").alias("text"))
    childless = rf"(?i)\A<(?:(?:{'|'.join(VOID_ELEMENTS)})[\s/>]|{_TAG_REST}(?<=/>))"
    return when(markup.rlike(childless), "").otherwise(
        aggregate(pieces, opened, step)["text"]
    )
