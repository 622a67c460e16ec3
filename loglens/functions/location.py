"""Where on the machine a node is.

A location code such as ``R37-M0-N3-C:J12-U11`` names rack ``R37`` and midplane ``R37-M0``;
other node texts lie in ``other``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import _col

OTHER = "other"


def _prefix(node: Column | str, length: int) -> Column:
    return F.when(_col(node).rlike(r"^R..-M."), F.substring(_col(node), 1, length)).otherwise(F.lit(OTHER))


def rack_of(node: Column | str) -> Column:
    return _prefix(node, 3)


def midplane_of(node: Column | str) -> Column:
    return _prefix(node, 6)
