"""Row predicates over typed entries and over raw line text.

Entry predicates follow the log's report rules: levels and phrases match
case-sensitively unless stated, and messages are already
whitespace-collapsed by the parser, so a phrase written with several spaces
in the raw line still matches.

``raw_may_match`` builds a cheap necessary condition on the raw ``value``
column.  Applied before tokenizing, it lets a selective report skip the
regular-expression work for the bulk of lines that cannot match; it is
never sufficient, so the exact entry predicate always runs afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import WHITESPACE_RUN, _col, last_token


def level_is(level: str, c: Column | str = "level") -> Column:
    """Level equals ``level`` exactly (null levels never match)."""
    return _col(c) == F.lit(level)


def message_has(phrase: str, c: Column | str = "message") -> Column:
    """Case-sensitive substring test on the collapsed message."""
    return _col(c).contains(phrase)


def message_has_ci(phrase: str, c: Column | str = "message") -> Column:
    """Substring test on the lower-cased message."""
    return F.lower(_col(c)).contains(phrase.lower())


def flag_has(text: str, c: Column | str = "alert_flag") -> Column:
    """The alert flag contains ``text`` (``KERNRTSP2`` contains ``KERNRTSP``)."""
    return _col(c).contains(text)


def is_alert(c: Column | str = "alert_flag") -> Column:
    """The entry carries an alert category (its flag is not ``-``)."""
    return _col(c) != F.lit("-")


def last_token_has(unit: str, c: Column | str = "message") -> Column:
    """The message's last token contains ``unit``."""
    return last_token(c).contains(unit)


def raw_may_match(*words: str, case_insensitive: bool = False, c: Column | str = "value") -> Column:
    """Necessary condition on raw text: every word of every phrase appears.

    A phrase split over several whitespace characters in the raw line still
    contains each of its words, so the test never drops a line the exact
    predicate would keep.
    """
    raw = _col(c)
    if case_insensitive:
        raw = F.lower(raw)
    cond = F.lit(True)
    for phrase in words:
        for word in phrase.split():
            cond = cond & raw.contains(word.lower() if case_insensitive else word)
    return cond


__all__ = [
    "WHITESPACE_RUN",
    "flag_has",
    "is_alert",
    "last_token_has",
    "level_is",
    "message_has",
    "message_has_ci",
    "raw_may_match",
]
