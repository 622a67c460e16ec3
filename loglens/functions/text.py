"""Whitespace handling and field splitting for raw log lines.

A raw line is nine whitespace-separated fixed fields followed by free text.
"Whitespace" is the set Python's ``str.split()`` breaks on; every function
here is a native Spark expression so that tokenizing runs inside whole-stage
code generation, never in a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate tokens: space, tab, LF, VT, FF, CR, the
# information separators U+001C-U+001F, NEL, no-break space, ogham space mark,
# the en/em space block U+2000-U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
#
# Java's Unicode White_Space property (``\s`` under the ``(?U)`` flag) is
# exactly that set apart from U+001C-U+001F, which are added as a range.  A
# single property test per character runs several times faster than a class
# listing every code point.
WHITESPACE_CLASS = r"(?U)[\s\x1C-\x1F]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# Number of fixed fields before the free-text message.
FIXED_FIELDS = 9
# Lines with fewer tokens than this carry no usable entry.
MIN_TOKENS = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every whitespace run by one space and strip both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def split_fields(collapsed: Column | str) -> Column:
    """Split a collapsed line into at most ten pieces.

    The first nine are the fixed fields; the tenth, when present, is the
    message with its words already joined by single spaces.  A blank line
    gives an empty array.
    """
    c = _col(collapsed)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.split(c, " ", FIXED_FIELDS + 1)
    )


def token_count(c: Column | str) -> Column:
    """Exact number of whitespace-separated tokens (0 for a blank line)."""
    collapsed = collapse_whitespace(c)
    return F.when(collapsed == "", F.lit(0)).otherwise(F.size(F.split(collapsed, " ")))


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(_col(fields), i)


def last_token(text: Column | str) -> Column:
    """Last space-separated token of a collapsed text."""
    return F.substring_index(_col(text), " ", -1)


def second_to_last_token(text: Column | str) -> Column:
    """Second-to-last space-separated token of a collapsed text, or null."""
    c = _col(text)
    parts = F.split(c, " ")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))
