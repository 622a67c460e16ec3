"""DuckDB statements of what each job returns, used to test the Spark plans.

Each ``sql/NAME.sql`` file states, in plain SQL over the stored tables
(registered as views under their table names), the result of job ``NAME``.
Most build on the shared ``entries`` definition in ``sql/entries.sql``: those
files continue its ``WITH`` list (starting with ``,``) or start with
``SELECT``.  Files that begin with ``WITH`` stand alone.  A first line
``-- from TABLE`` names another table of raw lines than the log.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _text(name)
    code = [ln for ln in body.splitlines() if ln.strip() and not ln.lstrip().startswith("--")]
    if code and code[0].lstrip().upper().startswith("WITH"):
        return body
    table = body.removeprefix("-- from ").split("\n")[0] if body.startswith("-- from ") else "log_lines"
    return _text("entries").replace("log_lines", table) + "\n" + body


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "entries")
