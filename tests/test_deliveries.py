"""Strict loading and incremental reports: stopped runs, repeated runs and any split into deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import duck, duck_rows, spark_rows
from loglens.plans import jobs, refresh, withdrawal
from loglens.plans.reference_sql import reference_sql
from loglens.plans.totals import Questions
from loglens.schema import RAW_LINE_SCHEMA
from loglens.sources import strict


def _line(day, flag="-", node="R01", level="INFO", message="up", epoch="1", stamp=None):
    return f"{flag} {epoch} 2005.07.{day:02} {node} {stamp or f'2005-07-{day:02}-10.00.00.000000'} {node} RAS KERNEL {level} {message}"


# Log lines made up for the tests in this file; 2005-07-04 is a Monday.
FILES = {
    "good": [_line(4), "too short", _line(5, level="FATAL", message="x")],
    "bad": [_line(4), _line(5, epoch="soon", stamp="never"), _line(6, stamp="never")],
    "short": ["only three tokens"],
}


def _lines(spark, files):
    rows = [(10 * k + i, source, dt.datetime(2005, 7, 8), value) for k, (source, values) in enumerate(files.items()) for i, value in enumerate(values)]
    return spark.createDataFrame(rows + rows[:2], RAW_LINE_SCHEMA)  # two lines are delivered twice


def test_a_refused_file_is_never_readable(spark, tmp_path, monkeypatch):
    store, lines = str(tmp_path), _lines(spark, FILES)
    with monkeypatch.context() as stopped:
        stopped.setattr(strict, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped before the commit")))
        with pytest.raises(RuntimeError):
            strict.load_files(lines, store, "first")
    assert strict.loaded_entries(spark, store).count() == 0
    verdicts = {r.source: tuple(r)[1:] for r in strict.load_files(lines, store, "first").collect()}
    assert verdicts == {
        "good": (True, 3, 2, 0, None, None),
        "bad": (False, 3, 3, 2, 11, "epoch_s"),
        "short": (True, 1, 0, 0, None, None),
    }
    assert sorted(r.line_id for r in strict.loaded_entries(spark, store).collect()) == [0, 2]


def test_a_finished_delivery_is_not_loaded_again(spark, tmp_path):
    store = str(tmp_path)
    strict.load_files(_lines(spark, FILES), store, "first")
    again = strict.load_files(_lines(spark, {"other": [_line(4)]}), store, "first")
    assert {r.source for r in again.collect()} == set(FILES)
    strict.load_files(_lines(spark, {"other": [_line(4)]}), store, "second")
    assert strict.loaded_entries(spark, store).count() == 3


FAULT = "machine check interrupt error"
DAYS = [
    (1, _line(4, level="FATAL", message=FAULT)), (2, _line(4, node="R02", level="FATAL", message=FAULT)),
    (3, _line(5, flag="KERNRTSP", level="FATAL", message="Error reading message prefix")), (4, _line(6, flag="KERNRTSP", node="R02")),
    (5, _line(7, flag="KERNRTSP2", node="R02")), (6, _line(4, message="re-synch state event 10 seconds")),
    (7, _line(11, message="re-synch state event 20 seconds")), (8, _line(9, stamp="never")),
]
REPORTS = {
    ("monday_machine_check_count", "Monday", 2.0), ("resynch_mean_by_weekday", "Monday", 15.0), ("busiest_hours_top5", "10", 7.0),
    ("least_kernrtsp_nodes", "R01", 1.0), ("latest_prefix_error_date", "2005-07-05", None),
    ("fatal_errors_by_node", "R01", 2.0), ("fatal_errors_by_node", "R02", 1.0),
}


def _deliver(spark, store, name, ids):
    rows = [(i, "s", dt.datetime(2005, 7, 12 + i), value) for i, value in DAYS if i in ids]
    return {tuple(r) for r in refresh.refresh_reports(spark.createDataFrame(rows, RAW_LINE_SCHEMA), store, name).collect()}


@pytest.mark.parametrize("split", [[[1, 2, 3, 4], [4, 3, 5, 6, 7, 8]], [[8, 7], [1, 7], [6, 5, 4, 3, 2, 1]]])
def test_any_split_gives_the_same_reports(spark, tmp_path, split):
    for number, ids in enumerate(split):
        reports = _deliver(spark, str(tmp_path), f"d{number}", ids)
    assert reports == REPORTS
    assert _deliver(spark, str(tmp_path), "d0", [1, 2, 3]) == REPORTS  # a finished delivery counts once


def test_a_stopped_delivery_counts_for_nothing(spark, tmp_path, monkeypatch):
    store = str(tmp_path)
    _deliver(spark, store, "a", [1, 3, 5])
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped before the commit")))
        with pytest.raises(RuntimeError):
            _deliver(spark, store, "b", [2, 4, 6, 7, 8])
    assert ("monday_machine_check_count", "Monday", 1.0) in {tuple(r) for r in refresh.current_reports(spark, store).collect()}
    assert _deliver(spark, store, "b", [2, 4, 6, 7, 8]) == REPORTS


def test_reports_without_any_match(spark, tmp_path):
    lines = spark.createDataFrame([(1, "s", None, "short")], "line_id long, source string, received_at timestamp_ntz, value string")
    rows = {tuple(r) for r in refresh.refresh_reports(lines, str(tmp_path), "a").collect()}
    assert rows == {("monday_machine_check_count", "Monday", 0.0), ("latest_prefix_error_date", None, None)}
    with pytest.raises(ValueError, match="other questions"):
        refresh.refresh_reports(lines, str(tmp_path), "b", Questions(weekday="Friday"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawn_files_change_the_reports_as_if_never_loaded(spark, data_root, folder):
    con, sql = duck(f"{data_root}/{folder}"), reference_sql("incremental_report_refresh")
    before = {row[:2]: row[2] for row in duck_rows(con, sql)[1]}
    without = sql.replace("FROM log_lines GROUP BY", "FROM log_lines WHERE NOT starts_with(source, 'spool/c3/') GROUP BY")
    after = {row[:2]: row[2] for row in duck_rows(con, without)[1]}
    want = [(*key, "gone" if key not in after else "new" if key not in before else "changed", before.get(key), after.get(key))
            for key in before.keys() | after.keys() if key not in before or key not in after or before[key] != after[key]]
    assert want and sorted(spark_rows(jobs.withdraw_spool_files(spark, f"{data_root}/{folder}")), key=str) == sorted(want, key=str)


def test_withdrawing_twice_and_unknown_files(spark, tmp_path):
    store = str(tmp_path / "store")
    withdrawal.load_lines(_lines(spark, FILES), store)
    withdrawal.load_lines(_lines(spark, {"later": [_line(7)]}), store)
    names = spark.createDataFrame([("good",), ("never delivered",)], "source string")
    for _ in range(2):
        withdrawal.withdraw_files(names, store)
        assert {r.log_date.day for r in withdrawal.current_entries(spark, store).collect()} == {4, 5, 6, 7}
        assert withdrawal.current_entries(spark, store).count() == 4


def test_all_new_months_are_read_together(spark, tmp_path):
    """One pass parses the lines of every new month; finished months are not parsed again."""
    parsed = spark.sparkContext.accumulator(0)
    read = F.udf(lambda value: parsed.add(1) or value)

    def refreshed(ids):
        rows = [(i, "s", dt.datetime(2005, i, 12), value) for i, value in DAYS if i in ids]
        lines = spark.createDataFrame(rows, RAW_LINE_SCHEMA).withColumn("value", read("value"))
        return {tuple(r) for r in refresh.refresh_by_month(lines, str(tmp_path)).collect()}

    refreshed([1, 2, 3, 4])
    assert parsed.value == 4
    assert refreshed([1, 2, 3, 4, 5, 6, 7, 8]) == REPORTS
    assert parsed.value == 8
