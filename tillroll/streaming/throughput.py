"""Live hourly throughput over a run log that grows while reports run.

``run_report_suite`` appends run-log rows to a Parquet folder. This module reads
that folder as a stream and keeps per-hour query counts, failures and total query
time, with a watermark so late rows are still counted within ``lateness`` and
finished hours are emitted once. Distinct users are counted approximately here
(exact distinct counts are not supported on streams); the batch
``hourly_throughput`` gives the exact figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.runlog import RUN_LOG_DDL


def throughput_stream(spark: SparkSession, log_dir: str, interval: str = "1 hour", lateness: str = "2 hours") -> DataFrame:
    """Streaming DataFrame of per-interval throughput over new files in ``log_dir``."""
    log = spark.readStream.schema(StructType.fromDDL(RUN_LOG_DDL)).parquet(log_dir)
    return (log.withWatermark("started_at", lateness)
            .groupBy(F.window("started_at", interval).alias("w"))
            .agg(F.count(F.lit(1)).alias("queries"), F.approx_count_distinct("user").alias("active_users"),
                 F.count(F.when(~F.col("success"), 1)).alias("failed"), F.sum("elapsed_ms").alias("total_ms"))
            .select(F.col("w.start").alias("interval_start"), "queries", "active_users", "failed",
                    F.try_divide(F.col("total_ms"), F.col("active_users").cast("double")).alias("time_per_user_ms")))


def start_throughput(spark: SparkSession, log_dir: str, out_dir: str, checkpoint_dir: str,
                     interval: str = "1 hour", lateness: str = "2 hours") -> StreamingQuery:
    """Start the stream, appending finished intervals to Parquet under ``out_dir``.
    The checkpoint folder makes the query restartable after a failure."""
    return (throughput_stream(spark, log_dir, interval, lateness).writeStream
            .outputMode("append").format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir).start())


def advance_hourly_figures(spark: SparkSession, log_dir: str, work_dir: str) -> DataFrame:
    """Read the files that ``log_dir`` gained since the last call with ``work_dir`` and
    return the exact figures of every hour so far.

    The stream keeps one state entry per hour and user, without expiry, so a row
    counts in its own hour however late its file arrives, and distinct users are
    exact. A call after a stop goes on where the last one ended: each batch writes its
    changed entries to a folder of its own, and writes the same ones when repeated.
    """
    log = spark.readStream.schema(StructType.fromDDL(RUN_LOG_DDL)).parquet(log_dir)
    entries = (log.filter(F.col("started_at").isNotNull())
               .groupBy(F.window("started_at", "1 hour").start.alias("interval_start"), "user")
               .agg(F.count(F.lit(1)).alias("queries"), F.count(F.when(~F.col("success"), 1)).alias("failed")))
    query = (entries.writeStream.outputMode("update").trigger(availableNow=True)
             .option("checkpointLocation", f"{work_dir}/state")
             .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{work_dir}/entries/batch={batch}"))
             .start())
    query.awaitTermination()
    written = spark.read.schema(entries.schema.add("batch", "long")).parquet(f"{work_dir}/entries")
    latest = written.groupBy("interval_start", "user").agg(F.max_by(F.struct("queries", "failed"), "batch").alias("e"))
    return latest.groupBy("interval_start").agg(F.sum("e.queries").alias("queries"), F.count("user").alias("active_users"),
                                                F.sum("e.failed").alias("failed"))
