"""Text processing configuration: stop words and the start and end markers of a book's body."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from evenshelf.functions.text import (
    STOP_WORDS,
    extract_body_lines,
    decode_utf8,
    strip_boilerplate,
)

# Rules become literals in the query plan, so their number must be bounded.
MAX_RULES = 100_000
_RULE_KINDS = ("stop_word", "start_marker", "end_marker")


@dataclass(frozen=True)
class TextRules:
    """Stop words and body markers. A marker is a literal, case-sensitive line prefix."""

    stop_words: tuple[str, ...] = STOP_WORDS
    start_markers: tuple[str, ...] = ("*** START OF", "***START OF")
    end_markers: tuple[str, ...] = ("*** END OF", "***END OF")

    @classmethod
    def from_table(cls, df: DataFrame) -> "TextRules":
        """Load rules from ``rule_kind`` and ``rule_text`` columns, ignoring unknown kinds."""
        valid_df = df.where(
            col("rule_kind").isin(*_RULE_KINDS) & col("rule_text").isNotNull()
        )
        rows = valid_df.take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(f"there are more than {MAX_RULES} text rules")
        by_kind = (
            {row.rule_text for row in rows if row.rule_kind == kind}
            for kind in _RULE_KINDS
        )
        return cls(*(tuple(sorted(texts)) for texts in by_kind))

    def strip(self, raw_bytes: Column) -> Column:
        """Decode a book and strip its boilerplate. Return a struct of body, has_start, has_end."""
        return strip_boilerplate(
            decode_utf8(raw_bytes), self.start_markers, self.end_markers
        )

    def text_to_index(self, raw_bytes: Column) -> Column:
        """Return text with the same terms as the body, without the cost of joining its lines."""
        return extract_body_lines(
            decode_utf8(raw_bytes), self.start_markers, self.end_markers
        )
