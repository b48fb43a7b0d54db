"""Live hourly throughput over a run-log folder that grows between triggers."""

from __future__ import annotations

import datetime as dt
import os

from tillroll.operators.runlog import RUN_LOG_DDL
from tillroll.streaming.throughput import advance_hourly_figures, start_throughput

# A made-up run log written in two drops.
START = dt.datetime(2024, 3, 1, 9, 0, 0)


def _drop(spark, folder, rows):
    spark.createDataFrame(rows, RUN_LOG_DDL).coalesce(1).write.mode("append").parquet(folder)


def test_finished_hours_are_emitted_once(spark, scratch):
    log_dir, out, ckpt = (os.path.join(scratch, "stream", x) for x in ("log", "out", "ckpt"))
    _drop(spark, log_dir, [(1, "files", 1, "q1", START + dt.timedelta(minutes=m), 10.0, m != 30, 0)
                           for m in (0, 10, 30)] + [(1, "files", 2, "q2", START + dt.timedelta(hours=1), 20.0, True, 0)])
    query = start_throughput(spark, log_dir, out, ckpt, lateness="1 hour")
    try:
        query.processAllAvailable()
        # A later drop moves the watermark past the first two hours.
        _drop(spark, log_dir, [(2, "files", 3, "q1", START + dt.timedelta(hours=5), 5.0, True, 0)])
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    rows = {r.interval_start: r for r in spark.read.parquet(out).collect()}
    assert sorted(rows) == [START, START + dt.timedelta(hours=1)]
    first = rows[START]
    assert (first.queries, first.failed, first.active_users) == (3, 1, 1)
    assert first.time_per_user_ms == 30.0


def test_hourly_figures_count_late_rows_and_go_on_after_a_stop(spark, scratch):
    log_dir, work = (os.path.join(scratch, "live", x) for x in ("log", "work"))
    at = lambda hours: START + dt.timedelta(hours=hours)
    _drop(spark, log_dir, [(1, "files", 1, "q1", at(5), 1.0, True, 0), (1, "files", None, "q1", at(5), 1.0, False, 0)])
    figures = lambda: {r.interval_start: (r.queries, r.active_users, r.failed) for r in advance_hourly_figures(spark, log_dir, work).collect()}
    assert figures() == {at(5): (2, 1, 1)} == figures()  # no new file, no change
    _drop(spark, log_dir, [(1, "files", u, "q2", at(h), 1.0, True, 0) for u, h in ((1, 5), (2, 5), (2, 0), (2, 0))])
    assert figures() == {at(0): (2, 1, 0), at(5): (4, 2, 1)}
