"""Brute-force checks of the custom operators on small hand-built rows."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from loglens.learn.ranking_quality import ranking_quality
from loglens.operators.components import component_labels
from loglens.operators.precedence import precedence
from loglens.operators.sessions import sessions
from loglens.plans.sequences import fatal_propagation_groups

T0 = dt.datetime(2005, 7, 18, 10, 0, 0)


def _ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _brute_sessions(rows, gap):
    out = []
    for key, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        times = [t for _, t in grp]
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((key, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force_across_bucket_borders(spark):
    # Times chosen to straddle minute buckets, repeat exactly, and sit exactly on the gap.
    offsets = {"a": [0, 30, 59.9, 60.1, 119, 300, 360, 360, 420.000001], "b": [5, 70, 200, 259, 259.5]}
    rows = [(k, _ts(s)) for k, v in offsets.items() for s in v]
    df = spark.createDataFrame(rows, "node string, ts timestamp_ntz")
    for bucket in (1, 60, 3600):
        got = sessions(df, ["node"], "ts", 60, bucket_s=bucket).select("node", "start", "end", "n")
        assert sorted(tuple(r) for r in got.collect()) == _brute_sessions(rows, 60)
        together = sessions(df, [], "ts", 60, bucket_s=bucket).select(F.lit("all"), "start", "end", "n")
        assert sorted(tuple(r) for r in together.collect()) == _brute_sessions([("all", t) for _, t in rows], 60)


def test_component_labels_follow_long_chains(spark):
    # A chain m0-m1-...-m9 through shared groups, plus a separate pair.
    edges = [(f"m{i}", f"g{i}") for i in range(10)] + [(f"m{i + 1}", f"g{i}") for i in range(9)]
    edges += [("x", "gx"), ("y", "gx")]
    labels = component_labels(spark.createDataFrame(edges, "member string, grp string"), "member", "grp")
    got = dict(labels.collect())
    assert all(got[f"m{i}"] == "m0" for i in range(10))
    assert got["x"] == got["y"] == "x"


def test_fatal_propagation_groups_match_pairwise_links(spark):
    # Made-up fatal entries: A-B within a second, B-C within a second (so A, B, C
    # form one group through B), D alone, E-F linked exactly one second apart.
    entries = [
        (1, "A", _ts(0.0)), (2, "B", _ts(0.9)), (3, "C", _ts(1.8)), (4, "D", _ts(10.0)),
        (5, "E", _ts(20.0)), (6, "F", _ts(21.0)), (7, "E", _ts(40.0)), (8, "E", _ts(40.5)),
    ]
    df = spark.createDataFrame(entries, "line_id long, node string, local_ts timestamp_ntz").select(
        "line_id", "node", "local_ts", F.lit("FATAL").alias("level")
    )
    parent = {n: n for _, n, _ in entries}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (_, a, ta), (_, b, tb) in itertools.combinations(entries, 2):
        if a != b and abs((ta - tb).total_seconds()) <= 1:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), set()).add(n)
    want = sorted((n, min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g)
    got = sorted(tuple(r) for r in fatal_propagation_groups(df).collect())
    assert got == want


def test_precedence_matches_all_pairs(spark):
    rng = random.Random(2)
    # Times on whole and half seconds, so that some lie exactly on the limit or repeat.
    events = [(rng.choice("pq"), rng.choice("xyz"), _ts(rng.randrange(120) / 2)) for _ in range(60)] + [("p", None, T0), (None, "x", T0)]
    known = [e for e in events if None not in e]
    want = []
    for sign, fault in itertools.permutations("xyz", 2):
        pairs = [(i, j, (b[2] - a[2]).total_seconds()) for i, a in enumerate(known) for j, b in enumerate(known)
                 if (a[1], b[1]) == (sign, fault) and a[0] == b[0] and 0 < (b[2] - a[2]).total_seconds() <= 5]
        leads = {j: max(lead for _, k, lead in pairs if k == j) for _, j, _ in pairs}
        total = lambda kind: sum(e[1] == kind for e in known)
        want.append((sign, fault, total(sign), len({i for i, _, _ in pairs}), total(fault), len(leads), round(sum(leads.values()) / len(leads), 9)))
    found = precedence(spark.createDataFrame(events, "place string, kind string, ts timestamp_ntz"), "place", "kind", "ts", 5).collect()
    assert sorted((*r[:6], round(r.mean_lead_s, 9)) for r in found) == sorted(want)


def test_ranking_quality_matches_all_pairs(spark):
    rng = random.Random(3)
    rows = [(group, rng.random() < 0.4, rng.randrange(40) / 40) for group in "ab" for _ in range(300)] + [("c", True, 0.5)]
    got = {r.grp: r.auc for r in ranking_quality(spark.createDataFrame(rows, "grp string, hit boolean, score double"), ["grp"], "hit", "score").collect()}
    assert got.pop("c") is None
    for group, auc in got.items():
        hits, others = ([s for g, h, s in rows if g == group and h == kind] for kind in (True, False))
        assert auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in hits for b in others) / len(hits) / len(others), abs=1e-12)
