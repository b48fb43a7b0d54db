"""Running totals of two series per key, and where one leads the other
(cumulative_crossover).

Both series are reduced to one row per (key, date) before the running windows,
so each window partition holds one row per date of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(daily: DataFrame, key: str, date: str, value: str, name: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(key, date, F.sum(value).over(w).alias(name))


def cumulative_crossover(a: DataFrame, b: DataFrame, key: str, date: str, value: str,
                         a_name: str = "a", b_name: str = "b") -> DataFrame:
    """Dates per key where the running total of ``a`` exceeds that of ``b``.

    ``a_name``/``b_name`` hold each side's running total on dates it has rows
    (NULL otherwise); ``<name>_cumulative`` is the running maximum of those totals,
    which carries the last known total across dates without rows."""
    ra = running_total(a.groupBy(key, date).agg(F.sum(value).alias("_daily")), key, date, "_daily", a_name)
    rb = running_total(b.groupBy(key, date).agg(F.sum(value).alias("_daily")), key, date, "_daily", b_name)
    both = ra.join(rb, [key, date], "full")
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn(f"{a_name}_cumulative", F.max(a_name).over(w))
            .withColumn(f"{b_name}_cumulative", F.max(b_name).over(w))
            .filter(F.col(f"{a_name}_cumulative") > F.col(f"{b_name}_cumulative")))
