"""Declared schemas of the log tables.

Schemas are always declared, never inferred: inference costs an extra pass
over the data and can guess differently from one file to the next.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw log text as collected: one row per delivered line.  A replayed line
# repeats its line_id, and copies agree in every column.
RAW_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("source", StringType(), False),
        StructField("received_at", TimestampNTZType(), False),
        StructField("value", StringType(), False),
    ]
)

# Lines of the legacy CSV export: the first nine spaces became commas.
CSV_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("value", StringType(), False),
    ]
)

# The ten entry fields in the order the log writes them.
ENTRY_FIELDS = StructType(
    [
        StructField("alert_flag", StringType()),
        StructField("epoch_s", LongType()),
        StructField("log_date", DateType()),
        StructField("node", StringType()),
        StructField("local_ts", TimestampNTZType()),
        StructField("node_repeated", StringType()),
        StructField("message_type", StringType()),
        StructField("component", StringType()),
        StructField("level", StringType()),
        StructField("message", StringType()),
    ]
)

# A typed log entry, keyed by the line it came from.
ENTRY_SCHEMA = StructType([StructField("line_id", LongType())] + ENTRY_FIELDS.fields)

ENTRY_COLUMNS = [f.name for f in ENTRY_SCHEMA.fields]

# The typed archive: the date-time stays unparsed text.
ARCHIVE_SCHEMA = StructType(
    [
        StructField("alert_flag", StringType()),
        StructField("epoch_s", LongType()),
        StructField("log_date", DateType()),
        StructField("node", StringType()),
        StructField("date_time", StringType()),
        StructField("node_repeated", StringType()),
        StructField("message_type", StringType()),
        StructField("component", StringType()),
        StructField("level", StringType()),
        StructField("message", StringType()),
    ]
)

ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]
