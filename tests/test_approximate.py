"""Approximate reports against exact counts, within their promised errors; merging into the archive twice."""

from pyspark.sql import functions as F

from loglens.operators.count_min import counters, estimates
from loglens.plans import jobs
from loglens.sources import tables
from loglens.sources.archive import current_version
from loglens.sources.entries import structure


def _entries(spark, data_dir):
    return structure(tables.log_lines(spark, data_dir)).cache()


def test_counts_of_many_keys_are_never_too_low(spark):
    events = spark.range(60_000).select((F.sqrt("id") * 40).cast("int").alias("key"))
    true = {r.key: r["count"] for r in events.groupBy("key").count().collect()}
    found = {r.key: r.n_est for r in estimates(events.distinct(), "key", counters(events, "key")).collect()}
    assert found.keys() == true.keys()
    over = [found[key] - true[key] for key in true]
    assert min(over) >= 0
    assert sum(extra > 60 for extra in over) <= 0.01 * len(over)


def test_fatal_counts_by_node(spark, sf001):
    true = {r.node: r["count"] for r in _entries(spark, sf001).where("level = 'FATAL'").groupBy("node").count().collect()}
    found = {r.node: r.n_est for r in jobs.approx_fatal_counts_by_node(spark, sf001).collect()}
    assert found.keys() == true.keys()
    assert all(found[node] >= true[node] for node in true)
    assert sum(found[node] - true[node] > 0.001 * sum(true.values()) for node in true) <= 0.01 * len(true)


def test_heavy_templates(spark, sf001):
    counts = _entries(spark, sf001).groupBy(F.regexp_replace("message", "[0-9]+", "#").alias("template")).count().collect()
    true = {r.template: r["count"] for r in counts}
    found = {r.template: r.count_est for r in jobs.approx_heavy_message_templates(spark, sf001).collect()}
    assert sorted(found.values(), reverse=True) == sorted(true.values(), reverse=True)[:20]
    assert all(found[template] == true[template] for template in found)


def test_distinct_counts_and_quantiles(spark, sf001):
    entries = _entries(spark, sf001)
    nodes = {r.log_date: r.nodes for r in entries.where("log_date IS NOT NULL").groupBy("log_date").agg(F.count_distinct("node").alias("nodes")).collect()}
    found = {r[0]: r[1] for r in jobs.approx_distinct_nodes_per_day(spark, sf001).collect()}
    assert found.keys() == nodes.keys()
    assert all(abs(found[day] - nodes[day]) <= max(1, 0.05 * nodes[day]) for day in nodes)
    messages = entries.select("message").distinct().count()
    assert abs(jobs.approx_distinct_messages(spark, sf001).first()[0] - messages) <= 0.05 * messages
    exact = {r.weekday: r for r in jobs.resynch_duration_stats_by_weekday(spark, sf001).collect()}
    for row in jobs.approx_resynch_quantiles(spark, sf001).collect():
        assert row.n == exact[row.weekday].n
        assert exact[row.weekday].min_seconds <= row.p50 <= row.p95 <= exact[row.weekday].max_seconds


def test_sampled_hours_add_up(spark, sf001):
    every = {r.hour: r.n_est for r in jobs.sampled_hour_counts(spark, sf001, fraction=1.0).collect()}
    true = {r.hour: r["count"] for r in _entries(spark, sf001).where("local_ts IS NOT NULL").groupBy(F.hour("local_ts").alias("hour")).count().collect()}
    assert every == true
    half = sum(r.n_est for r in jobs.sampled_hour_counts(spark, sf001, fraction=0.5).collect())
    assert abs(half - sum(true.values())) < 0.1 * sum(true.values())


def test_merging_again_adds_nothing(spark, sf001, tmp_path):
    archive = str(tmp_path / "archive")
    first = jobs.merge_into_archive(spark, sf001, archive=archive)
    live, rows = current_version(spark, archive), first.count()
    again = jobs.merge_into_archive(spark, sf001, archive=archive)
    assert current_version(spark, archive) != live
    assert again.count() == rows
    assert again.exceptAll(first).isEmpty()
