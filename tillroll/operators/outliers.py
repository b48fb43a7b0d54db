"""Periods whose total is far from the mean of their group, optionally with the
previous and next observed period (period_outliers).

All windows run over per-period totals, so each window partition holds one row
per period of one group, however many fact rows fed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.peers import COUNT, exact


def with_group_mean(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the mean of ``value`` over rows with the same ``group`` (NULL keys form a group),
    with the sum and count that ``deviates`` compares exactly."""
    w = Window.partitionBy(*group)
    return (df.withColumn(name, F.avg(value).over(w)).withColumn(f"{name}_sum", F.sum(value).over(w))
            .withColumn(f"{name}_count", F.count(value).over(w).cast(COUNT)))


def with_neighbours(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                    prev: str = "psum", nxt: str = "nsum") -> DataFrame:
    """Add ``value`` of the previous and next observed period within ``group``, and
    keep only rows that have both neighbours."""
    w = Window.partitionBy(*group).orderBy(*order)
    marker = F.lit(1)
    return (df.withColumn(prev, F.lag(value).over(w)).withColumn(nxt, F.lead(value).over(w))
            .withColumn("_has_prev", F.lag(marker).over(w)).withColumn("_has_next", F.lead(marker).over(w))
            .filter(F.col("_has_prev").isNotNull() & F.col("_has_next").isNotNull())
            .drop("_has_prev", "_has_next"))


def deviates(value: str, mean: str, tolerance: float = 0.1) -> Column:
    """``|value - mean| / mean > tolerance`` for a ``mean`` added by ``with_group_mean``.

    Never true for a mean of 0 or less. Multiplied out, so decimals compare exactly."""
    total, count = F.col(f"{mean}_sum"), F.col(f"{mean}_count")
    return (total > 0) & (F.abs(F.col(value) * count - total) > total * exact(tolerance))
