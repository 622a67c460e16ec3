"""SQL over registered views: the library's statements for ad hoc questions.

Views are registered per session under a name of the caller's choice, and
statements take their literals as named parameters, never by pasting text
into the SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Entries of a level whose message contains a phrase, projected to a few columns.
ENTRIES_BY_PHRASE_SQL = """
SELECT line_id, log_date, node, component, message
FROM {view}
WHERE level = :level AND instr(message, :phrase) > 0
"""

# Latest date of entries of a level whose message contains a phrase; one row, null when none match.
LATEST_FAULT_SQL = """
SELECT max(log_date) FILTER (WHERE level = :level AND contains(message, :phrase)) AS latest_date
FROM {view}
"""


def register_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as a temporary view ``name`` and return the name."""
    df.createOrReplaceTempView(name)
    return name
