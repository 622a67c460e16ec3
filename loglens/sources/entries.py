"""Turning raw log lines into typed entries (the structuring job).

``parse_lines`` is a single narrow projection: it tokenizes each delivered
line once and keeps those with at least eight tokens.  It does not remove
replayed copies, because that needs a shuffle on ``line_id``.  Reports
filter and narrow the parsed rows first and remove copies afterwards
(``operators.dedupe.distinct_lines``), so the shuffle carries only the few
columns a report needs instead of whole message texts.  ``structure`` does
both steps for callers that want the whole entry table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.parse import parse_integer, parse_local_ts, parse_log_date
from loglens.functions.text import MIN_TOKENS, collapse_whitespace, field, split_fields
from loglens.operators.dedupe import SAMPLED, distinct_lines
from loglens.schema import ENTRY_COLUMNS

COLLAPSED = "_collapsed"
TOKENS = "_tokens"


def parse_lines(
    lines: DataFrame, keep: list[str] | None = None, with_raw_time: bool = False
) -> DataFrame:
    """Typed entries of every delivered line with at least eight tokens.

    ``lines`` needs ``line_id`` and ``value``; columns named in ``keep``
    (such as ``received_at``) are carried along, and ``with_raw_time`` adds
    the wall-clock field as written (``date_time``).  Replayed copies stay.
    """
    keep = [c for c in (keep or []) if c not in ("line_id", "value")]
    f = F.col(TOKENS)
    return split_lines(lines, keep).where(F.size(f) >= MIN_TOKENS).select(
        "line_id", *entry_fields(f), *keep, *([field(f, 4).alias("date_time")] if with_raw_time else [])
    )


def split_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """``line_id``, ``keep`` and the token fields of every delivered line, short ones too."""
    # The generator keeps the split array a single evaluated column: filters on
    # the fields cannot be rewritten into fresh copies of the tokenizer.
    # It evaluates its input once for every mention, so whitespace is collapsed before it.
    collapsed = lines.select("line_id", *keep, collapse_whitespace("value").alias(COLLAPSED))
    return collapsed.select("line_id", *keep, F.explode(F.array(split_fields(COLLAPSED))).alias(TOKENS))


def entry_fields(tokens: Column) -> list[Column]:
    """The ten typed fields of a split line."""
    return [
        field(tokens, 0).alias("alert_flag"),
        parse_integer(field(tokens, 1)).alias("epoch_s"),
        parse_log_date(field(tokens, 2)).alias("log_date"),
        field(tokens, 3).alias("node"),
        parse_local_ts(field(tokens, 4)).alias("local_ts"),
        field(tokens, 5).alias("node_repeated"),
        field(tokens, 6).alias("message_type"),
        field(tokens, 7).alias("component"),
        field(tokens, 8).alias("level"),
        F.coalesce(field(tokens, 9), F.lit("")).alias("message"),
    ]


def structure(lines: DataFrame, by: str | None = None) -> DataFrame:
    """The typed entry table: one row per distinct line_id, long enough lines only.

    With ``by``, entries come out in the order and tasks in which a table partitioned by that column is written.
    """
    entries = parse_lines(lines)
    sample = parse_lines(lines.sample(SAMPLED, seed=1)) if by else None
    return distinct_lines(entries, by=by, sample=sample).select(*ENTRY_COLUMNS)
