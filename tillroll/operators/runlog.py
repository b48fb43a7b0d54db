"""Analytics over a query run log: latency summaries, hourly throughput, target
comparison and cost roll-ups.

A run log has one row per executed query:
``run, target, user, label, started_at, elapsed_ms, success, bytes``
(``target`` is ``'loaded'`` for serving tables or ``'files'`` for direct reads).
``run_report_suite`` appends such rows; any load-test log with these columns works.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillroll.functions.arith import conform, dratio

RUN_LOG_DDL = ("run bigint, target string, user bigint, label string, started_at timestamp, elapsed_ms double, "
               "success boolean, bytes bigint")

# Relative accuracy of the approximate percentiles: ranks are within 1/10000 of the
# sample count of the exact rank, with memory bounded per group.
PERCENTILE_ACCURACY = 10000


def _epoch_micros(df: DataFrame, col: str):
    """Microseconds since 1970 of a timestamp column, independent of the session time
    zone (wall-clock timestamps are measured from a wall-clock epoch)."""
    if isinstance(df.schema[col].dataType, TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    return F.unix_micros(F.col(col))


def _epoch_seconds(df: DataFrame, col: str):
    return _epoch_micros(df, col) / 1e6


def latency_summary(log: DataFrame, total_label: str = "TOTAL") -> DataFrame:
    """Per label and overall: count, mean, median and tail percentiles, min, max,
    population deviation, error rate, throughput (samples per second of wall time
    from the first start to the last finish) and mean bytes."""
    start_s = _epoch_seconds(log, "started_at")
    end_s = start_s + F.col("elapsed_ms") / 1000.0
    pct = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.95, 0.99], PERCENTILE_ACCURACY)
    rolled = log.rollup("label").agg(
        F.grouping("label").alias("_total"),
        F.count(F.lit(1)).alias("samples"),
        F.avg("elapsed_ms").alias("mean_ms"),
        pct.alias("_pct"),
        F.min("elapsed_ms").alias("min_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        F.stddev_pop("elapsed_ms").alias("stddev_ms"),
        F.count(F.when(~F.col("success"), 1)).alias("_failed"),
        (F.max(end_s) - F.min(start_s)).alias("_span_s"),
        F.avg("bytes").alias("avg_bytes"),
    )
    df = rolled.select(
        F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col("label")).alias("label"),
        "samples", "mean_ms",
        F.col("_pct")[0].alias("median_ms"), F.col("_pct")[1].alias("p90_ms"), F.col("_pct")[2].alias("p95_ms"),
        F.col("_pct")[3].alias("p99_ms"),
        "min_ms", "max_ms", "stddev_ms",
        dratio("_failed", "samples").alias("error_rate"),
        dratio("samples", "_span_s").alias("throughput_per_s"),
        "avg_bytes",
    )
    return conform(df, "label string, samples bigint, mean_ms double, median_ms double, p90_ms double, p95_ms double, "
                       "p99_ms double, min_ms double, max_ms double, stddev_ms double, error_rate double, "
                       "throughput_per_s double, avg_bytes double")


def hourly_throughput(log: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Per tumbling interval of start times: queries started, distinct active users,
    failures and query time per active user."""
    df = (log.groupBy(F.window("started_at", interval).alias("w"))
          .agg(F.count(F.lit(1)).alias("queries"), F.count_distinct("user").alias("active_users"),
               F.count(F.when(~F.col("success"), 1)).alias("failed"), F.sum("elapsed_ms").alias("_time"))
          .select(F.col("w.start").alias("interval_start"), "queries", "active_users", "failed",
                  dratio("_time", "active_users").alias("time_per_user_ms")))
    return conform(df, "interval_start timestamp, queries bigint, active_users bigint, failed bigint, "
                       "time_per_user_ms double")


def compare_targets(log: DataFrame, a: str = "loaded", b: str = "files") -> DataFrame:
    """Per label with any successful sample: successful runs and mean time on target
    ``a`` and ``b``, and the ratio of the means."""
    ok = log.filter(F.col("success"))
    is_a, is_b = F.col("target") == a, F.col("target") == b
    df = (ok.groupBy("label")
          .agg(F.count(F.when(is_a, 1)).alias(f"{a}_runs"), F.count(F.when(is_b, 1)).alias(f"{b}_runs"),
               F.avg(F.when(is_a, F.col("elapsed_ms"))).alias(f"{a}_mean_ms"),
               F.avg(F.when(is_b, F.col("elapsed_ms"))).alias(f"{b}_mean_ms"))
          .withColumn("ratio", dratio(f"{a}_mean_ms", f"{b}_mean_ms")))
    return conform(df, f"label string, {a}_runs bigint, {b}_runs bigint, {a}_mean_ms double, {b}_mean_ms double, "
                       "ratio double")


# Default rates: hourly compute price per target and scan price per GiB read.
HOURLY_RATES = {"loaded": 12.0, "files": 0.0}
SCAN_RATES = {"loaded": 0.0, "files": 5.0}


def _rate(rates: Mapping[str, float]):
    """The caller's rate for each row's target (0 for targets without a rate)."""
    expr = F.lit(0.0)
    for target, value in rates.items():
        expr = F.when(F.col("target") == target, F.lit(float(value))).otherwise(expr)
    return expr


def cost_rollup(spark: SparkSession, log: DataFrame, hourly: Mapping[str, float] = HOURLY_RATES,
                per_gib: Mapping[str, float] = SCAN_RATES) -> DataFrame:
    """Compute and scan cost per (run, label), with a subtotal per run and a grand
    total (``level`` 0, 1, 2). Rates are caller-supplied per target and become a
    column expression, so pricing needs no join."""
    priced = (log.withColumn("compute_cost", F.col("elapsed_ms") / 3_600_000.0 * _rate(hourly))
              .withColumn("scan_cost", F.col("bytes") / float(2 ** 30) * _rate(per_gib)))
    df = (priced.rollup("run", "label")
          .agg((F.grouping("run") + F.grouping("label")).cast("int").alias("level"),
               F.count(F.lit(1)).alias("samples"), F.sum("compute_cost").alias("compute_cost"),
               F.sum("scan_cost").alias("scan_cost"))
          .withColumn("total_cost", F.col("compute_cost") + F.col("scan_cost")))
    return conform(df, "run bigint, label string, level int, samples bigint, compute_cost double, scan_cost double, "
                       "total_cost double")


def concurrency(log: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """Per target and number of queries in flight: how long exactly that many ran, how
    many started at that level, and their mean time.

    A query is in flight from its start until just before its end; those without a
    time above zero are left out. Starts and ends are summed per instant, then carried
    over slices of ``slice_seconds``, so no task holds a target's whole history.
    """
    micros = F.round(F.col("elapsed_ms") * 1000).cast("bigint")
    timed = (log.filter(F.col("started_at").isNotNull() & (F.abs("elapsed_ms") < float("inf")))
             .select("target", _epoch_micros(log, "started_at").alias("start"), micros.alias("took")).filter("took > 0"))
    edges = timed.select("target", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), F.col("took")),
        F.struct((F.col("start") + F.col("took")).alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("bigint").alias("took")),
    )).alias("e")).select("target", "e.*")
    instants = (edges.groupBy("target", "at").agg(F.sum("step").alias("step"), F.count(F.when(F.col("step") > 0, 1)).alias("started"),
                                                  F.sum("took").alias("took"))
                .withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000))))
    by_slice = Window.partitionBy("target").orderBy("slice")
    slices = (instants.groupBy("target", "slice").agg(F.sum("step").alias("step"), F.min("at").alias("first"))
              .select("target", "slice", (F.sum("step").over(by_slice) - F.col("step")).alias("before"),
                      F.lead("first").over(by_slice).alias("next_slice")))
    in_slice = Window.partitionBy("target", "slice").orderBy("at")
    levels = instants.join(slices, ["target", "slice"]).select(
        "target", (F.col("before") + F.sum("step").over(in_slice)).alias("in_flight"), "started", "took",
        (F.coalesce(F.lead("at").over(in_slice), "next_slice") - F.col("at")).alias("lasted"))
    df = (levels.filter("in_flight > 0").groupBy("target", "in_flight")
          .agg((F.sum("lasted") / 1e6).alias("seconds"), F.sum("started").alias("queries"), F.sum("took").alias("_took"))
          .withColumn("mean_ms", F.try_divide(F.col("_took") / 1000, F.col("queries").cast("double"))))
    return conform(df, "target string, in_flight bigint, seconds double, queries bigint, mean_ms double")
