"""Text helpers as Java-regex column expressions.

Java's ``\\s`` and ``\\b`` are ASCII-only, so white space and word boundaries are
spelled out here to follow Unicode rules instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the characters Python's str.isspace() accepts (tab to CR,
# the four information separators U+001C-U+001F, space, NEL, no-break space,
# ogham space, the U+2000 spaces, line and paragraph separators, narrow no-break,
# medium mathematical and ideographic space).
WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Line breaks: CRLF first, then LF, VT, FF, CR, the separators U+001C-U+001E,
# NEL and the line and paragraph separators.
LINE_BREAK = r"\r\n|[\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]"

# A word character: any Unicode letter or digit, or '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"


def word(pattern: str) -> str:
    """Regex for ``pattern`` as a whole word: not next to a letter, digit or '_'."""
    return rf"(?<!{WORD_CHAR})(?:{pattern})(?!{WORD_CHAR})"


def strip(col: Column) -> Column:
    """Removes leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+\z", "")


def collapse_ws(col: Column) -> Column:
    """Turns every run of Unicode white space into one space."""
    return F.regexp_replace(col, rf"{WS}+", " ")


def is_blank(col: Column) -> Column:
    """True when NULL, empty or only Unicode white space."""
    return col.isNull() | F.coalesce(col, F.lit("")).rlike(rf"^{WS}*\z")
