"""All six reports on a plain text log, with other questions than the default ones."""

import datetime as dt
import os

from loglens.plans import jobs


def _line(flag, when, node, level, message):
    day, stamp = when.strftime("%Y.%m.%d"), when.strftime("%Y-%m-%d-%H.%M.%S.%f")
    return f"{flag} {int(when.timestamp())} {day} {node} {stamp} {node} RAS KERNEL {level} {message}"


# Log lines made up for this test.
TUESDAY, WEDNESDAY = dt.datetime(2005, 6, 7, 9, 30), dt.datetime(2005, 6, 8, 17, 5)
LINES = [
    _line("-", TUESDAY, "R01", "SEVERE", "fan stopped in cabinet"),
    _line("FANFAIL", TUESDAY, "R01", "SEVERE", "fan  stopped again"),
    _line("FANFAIL", TUESDAY, "R01", "INFO", "fan swap took 6 minutes"),
    _line("FANFAIL", WEDNESDAY, "R02", "SEVERE", "Fan stopped"),
    _line("-", WEDNESDAY, "R02", "SEVERE", "fan stopped"),
    _line("-", TUESDAY, "R02", "INFO", "fan swap took 9 minutes"),
    "",
    "not a log line",
]


def test_reports_on_a_text_log(spark, tmp_path):
    log, out = tmp_path / "machine.log", str(tmp_path / "reports")
    log.write_text("\n".join(LINES))
    counts = jobs.text_log_reports(
        spark, str(log), out, weekday="Tuesday", level="SEVERE", fault_phrase="fan stopped",
        resynch_phrase="fan swap", unit="minutes", k=1, flag="FANFAIL",
        prefix_phrase="fan stopped", error_phrase="fan stopped",
    )
    assert counts.count() == 6

    def saved(name):
        return [tuple(r) for r in spark.read.parquet(os.path.join(out, name)).collect()]

    assert saved("monday_machine_check_count") == [(2,)]
    assert saved("resynch_mean_by_weekday") == [("Tuesday", 7.5)]
    assert saved("busiest_hours_top5") == [(9, 4)]
    assert saved("least_kernrtsp_nodes") == [("R02", 1)]
    assert saved("latest_prefix_error_date") == [(WEDNESDAY.date(),)]
    assert sorted(saved("fatal_errors_by_node")) == [("R01", 2), ("R02", 2)]
