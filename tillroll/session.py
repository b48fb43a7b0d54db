"""SparkSession settings the reports are tuned for.

On a cluster the session comes from the platform; ``configure`` only sets the
options the reports depend on when they are not set already. ``local_session``
builds a small local session for tests and command-line runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Options the report plans assume. Adaptive execution re-plans joins from runtime
# sizes (a shuffled side that turns out small becomes a broadcast), coalesces small
# shuffle partitions and splits skewed ones.
REPORT_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Loaded facts are bucketed on the item key. Joins on (ticket or order, item) can
# reuse that layout without a shuffle when this option is set, but then a hot item
# is joined by the single task of its bucket, where adaptive execution cannot
# split it. It is therefore left to the caller: enable it where no item is hot.
CO_PARTITIONED_JOINS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the report options that the session leaves unset."""
    for key, value in REPORT_OPTIONS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """A local session for tests and small runs (UI off, few shuffle partitions)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in REPORT_OPTIONS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
