"""Run-log analytics against brute-force Python over a small made-up log."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from tillroll.operators import runlog

# A made-up run log: (run, target, user, label, started_at, elapsed_ms, success, bytes).
START = dt.datetime(2024, 3, 1, 9, 0, 0)
LOG = [
    (1, "loaded", 10, "q1", START, 100.0, True, 1024),
    (1, "files", 11, "q1", START + dt.timedelta(minutes=5), 300.0, True, 2048),
    (1, "loaded", 10, "q2", START + dt.timedelta(minutes=20), 50.0, False, 0),
    (2, "files", None, "q2", START + dt.timedelta(hours=1, minutes=1), 70.0, True, 4096),
    (2, "files", 12, "q2", START + dt.timedelta(hours=1, minutes=2), 70.0, True, 4096),
    (2, "loaded", 12, "q1", START + dt.timedelta(hours=2), 250.0, True, 512),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, runlog.RUN_LOG_DDL)


def _rank_value(values, p):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(p * len(ordered))) - 1]


def test_latency_summary(log):
    got = {r.label: r for r in runlog.latency_summary(log).collect()}
    for label, rows in [("q1", [x for x in LOG if x[3] == "q1"]), ("q2", [x for x in LOG if x[3] == "q2"]),
                        ("TOTAL", LOG)]:
        r = got[label]
        ms = [x[5] for x in rows]
        assert r.samples == len(rows)
        assert r.mean_ms == pytest.approx(statistics.fmean(ms))
        assert r.stddev_ms == pytest.approx(statistics.pstdev(ms))
        assert (r.min_ms, r.max_ms) == (min(ms), max(ms))
        assert r.median_ms == _rank_value(ms, 0.5) and r.p99_ms == _rank_value(ms, 0.99)
        assert r.error_rate == pytest.approx(sum(not x[6] for x in rows) / len(rows))
        span = max((x[4] - START).total_seconds() + x[5] / 1000 for x in rows) - min(
            (x[4] - START).total_seconds() for x in rows)
        assert r.throughput_per_s == pytest.approx(len(rows) / span)
        assert r.avg_bytes == pytest.approx(statistics.fmean(x[7] for x in rows))


def test_hourly_throughput(log):
    got = {r.interval_start: r for r in runlog.hourly_throughput(log).collect()}
    assert sorted(got) == [START, START + dt.timedelta(hours=1), START + dt.timedelta(hours=2)]
    first = got[START]
    assert (first.queries, first.active_users, first.failed) == (3, 2, 1)
    assert first.time_per_user_ms == pytest.approx(450.0 / 2)
    second = got[START + dt.timedelta(hours=1)]
    assert (second.queries, second.active_users) == (2, 1)


def test_compare_targets(log):
    got = {r.label: r for r in runlog.compare_targets(log).collect()}
    assert (got["q1"].loaded_runs, got["q1"].files_runs) == (2, 1)
    assert got["q1"].ratio == pytest.approx(175.0 / 300.0)
    assert got["q2"].loaded_runs == 0 and got["q2"].loaded_mean_ms is None and got["q2"].ratio is None


def test_cost_rollup(spark, log):
    got = {(r.run, r.label, r.level): r for r in runlog.cost_rollup(spark, log).collect()}
    total = got[(None, None, 2)]
    compute = sum(x[5] / 3_600_000 * (12.0 if x[1] == "loaded" else 0.0) for x in LOG)
    scan = sum(x[7] / 2 ** 30 * (5.0 if x[1] == "files" else 0.0) for x in LOG)
    assert total.samples == len(LOG)
    assert total.compute_cost == pytest.approx(compute) and total.scan_cost == pytest.approx(scan)
    assert total.total_cost == pytest.approx(compute + scan)
    assert got[(1, None, 1)].samples == 3 and got[(2, "q2", 0)].samples == 2


def test_concurrency_against_every_moment(spark):
    """Samples of a made-up log that overlap, touch and start together, across slices."""
    r = random.Random(7)
    rows = [(t, START + dt.timedelta(seconds=r.randint(0, 200)), float(r.choice([0, 1, 5, 60, 150]) * 1000)) for t in "ab" for _ in range(40)]
    rows += rows[:3] + [("a", None, 5.0), ("b", START, None), ("b", START, float("nan")), ("b", START, float("inf"))]
    got = {(x.target, x.in_flight): (x.seconds, x.queries, x.mean_ms)
           for x in runlog.concurrency(spark.createDataFrame(rows, "target string, started_at timestamp, elapsed_ms double"), 30).collect()}
    want = {}
    for t in "ab":
        ran = [(int((s - START).total_seconds()), int(e / 1000)) for x, s, e in rows if x == t and s and e and 0 < e < math.inf]
        level = [sum(s <= k < s + e for s, e in ran) for k in range(400)]
        for n in set(level) - {0}:
            met = [e * 1000.0 for s, e in ran if level[s] == n]
            want[t, n] = (float(level.count(n)), len(met), statistics.fmean(met) if met else None)
    assert got.keys() == want.keys()
    for k, (seconds, queries, mean) in want.items():
        assert got[k][:2] == (seconds, queries) and (got[k][2] == mean or math.isclose(got[k][2], mean)), k
