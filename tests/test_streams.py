"""Streams over files that arrive in any order, with restarts and a failure in between."""

import datetime as dt
import random

import pytest

from loglens.schema import RAW_LINE_SCHEMA
from loglens.streaming import current, jobs
from loglens.streaming.jobs import alert_minutes, bursts_of_minutes, merged_minutes, summed, window_entries
from loglens.streaming.runner import read_line_stream

START = dt.datetime(2005, 7, 4, 23, 50)


@pytest.fixture(scope="module")
def alerts():
    """Made-up alert lines of three nodes around midnight: line_id, node, time."""
    rng = random.Random(4)
    found = [(i, f"R0{rng.randrange(3)}", START + dt.timedelta(seconds=rng.randrange(3000))) for i in range(120)]
    return found + [(200, "R00", START), (201, "R00", START + dt.timedelta(seconds=60)), (202, "R00", START + dt.timedelta(seconds=60))]


def _arrive(spark, folder, rows):
    lines = [(i, "s", at + dt.timedelta(minutes=5), f"FAN 1 {at:%Y.%m.%d} {node} {at:%Y-%m-%d-%H.%M.%S.%f} {node} RAS KERNEL FATAL hot") for i, node, at in rows]
    spark.createDataFrame(lines, RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _expected(rows, gap=60):
    bursts = []
    for node in sorted({node for _, node, _ in rows}):
        times = sorted(at for _, n, at in rows if n == node)
        for k, at in enumerate(times):
            if k and (at - times[k - 1]).total_seconds() <= gap:
                bursts[-1][3:] = [at, bursts[-1][4] + 1]
            else:
                bursts.append(["log", node, at, at, 1])
    return sorted(map(tuple, bursts))


@pytest.mark.parametrize("seed", [1, 2])
def test_bursts_for_any_order_of_arrival(spark, tmp_path, alerts, seed, monkeypatch):
    folder, table, checkpoint = (str(tmp_path / name) for name in ("lines", "table", "checkpoint"))
    rows = random.Random(seed).sample(alerts, len(alerts))

    def run():
        stream = alert_minutes({"log": read_line_stream(spark, folder, files_per_batch=1)})
        current.keep_current(stream, "first", merged_minutes, table, checkpoint)
        return stream.schema

    _arrive(spark, folder, rows[:40])
    _arrive(spark, folder, rows[30:60])  # some lines are delivered again
    run()
    _arrive(spark, folder, rows[60:])
    if seed == 2:  # the results of a batch are committed, but the stream fails before it notes that
        commit = current.commit
        with monkeypatch.context() as failing:
            failing.setattr(current, "commit", lambda *a: (commit(*a), 1 / 0))
            with pytest.raises(Exception):
                run()
    schema = run()
    bursts = bursts_of_minutes(current.read_current(spark, table, schema)).collect()
    assert sorted(map(tuple, bursts)) == _expected(alerts)


def test_on_time_entries_count_in_files_read_late(spark, tmp_path, alerts):
    folder, table, checkpoint = (str(tmp_path / name) for name in ("lines", "table", "checkpoint"))
    later = [(i + 1000, node, at + dt.timedelta(days=9)) for i, node, at in alerts]
    for rows in (later, alerts):  # the older file comes last
        _arrive(spark, folder, rows)
        stream = window_entries(read_line_stream(spark, folder), 600, 300)
        current.keep_current(stream, "window_start", summed, table, checkpoint)
    counts = {r.window_start: r.n for r in current.read_current(spark, table, stream.schema).collect()}
    times = [at for _, _, at in later + alerts]
    inside = lambda start: sum(start <= at < start + dt.timedelta(minutes=10) for at in times)
    assert counts == {start: inside(start) for start in counts}
    assert sum(counts.values()) == 2 * len(times)


def test_a_current_table_has_few_files_for_each_day(spark, tmp_path):
    """Each task writes a range of time, not a file for every day."""
    folder, table, checkpoint = (str(tmp_path / name) for name in ("lines", "table", "checkpoint"))
    _arrive(spark, folder, [(i, f"R{i % 7:02}", START + dt.timedelta(hours=i)) for i in range(24 * 40)])
    stream = window_entries(read_line_stream(spark, folder), 600, by=("node",))
    current.keep_current(stream, "window_start", summed, table, checkpoint)
    rows = current.read_current(spark, table, stream.schema)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.count() == 24 * 40
    assert len(rows.inputFiles()) <= 41 + tasks


def test_first_fatal_entries_split_only_lines_that_may_be_fatal(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "_current", lambda spark, job, out_dir, stream, merge: stream)
    stream = jobs.stream_first_fatal_per_node(spark, sf001)
    plan = spark._jvm.PythonSQLUtils.explainString(stream._jdf.queryExecution(), "simple")
    assert plan.index("Generate explode") < plan.index("Contains(value#")


def test_first_fatal_entries_of_odd_lines(spark, tmp_path):
    # All lines are made up for this test.
    line = lambda node, time, rest: f"- 1120435200 2005.07.04 {node} 2005-07-04-{time} {node} RAS KERNEL{rest}"
    texts = [
        line("A", "05.00.00.5", " FATAL late"),
        line("A", "03.00.00.5", "\t FATAL"),
        line("A", "03.00.00.5", " FATAL same time"),
        line("A", "01.00.00.5", " INFO not FATAL"),
        line("A", "01.00.00.5", " FATALLY"),
        line("B", "31.00.00.5", " FATAL no such hour"),
        line("C", "01.00.00.5", " fatal"),
        line("D", "01.00.00.5", ""),
        "FATAL",
        "",
    ]
    rows = [(9 - i, "s", START, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows + rows[:3], RAW_LINE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "log_lines.parquet"))
    found = jobs.stream_first_fatal_per_node(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("A", dt.datetime(2005, 7, 4, 3, 0, 0, 500000), 7)]
