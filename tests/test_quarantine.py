"""Every line lands in exactly one of the two tables, and valid ones as the structuring job types them."""

import os

from loglens.plans import jobs
from loglens.sources import tables
from loglens.sources.entries import structure


def test_valid_entries_and_quarantine(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    bad = {r.line_id for r in jobs.quarantine_bad_lines(spark, data_dir, out_dir=str(tmp_path)).collect()}
    valid = spark.read.parquet(str(tmp_path / "loglens" / "quarantine_bad_lines" / "*" / "entries"))
    lines = {r.line_id for r in tables.log_lines(spark, data_dir).select("line_id").distinct().collect()}
    entries = structure(tables.log_lines(spark, data_dir)).where("log_date IS NOT NULL AND local_ts IS NOT NULL AND epoch_s IS NOT NULL")
    assert valid.count() == entries.count() == len(lines) - len(bad)
    assert valid.exceptAll(entries).isEmpty()
    assert not bad & {r.line_id for r in valid.collect()}
