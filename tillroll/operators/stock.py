"""Stock snapshot analytics: availability, variation and shortfall
(in_stock, stock_volatility, stock_shortfall)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.arith import int_div


def in_stock(items: DataFrame, readings: DataFrame, item_col: str = "inv_item_sk",
             quantity: tuple[int, int] | None = None) -> DataFrame:
    """Item rows having a stock reading (optionally with quantity on hand in range)."""
    if quantity is not None:
        readings = readings.filter(F.col("inv_quantity_on_hand").between(*quantity))
    return items.join(readings.select(item_col), items.i_item_sk == F.col(item_col), "left_semi")


def stock_volatility(readings: DataFrame, keys: Sequence[str], period: str, periods: Sequence[int]) -> DataFrame:
    """Per ``keys``, for each listed period: readings count ``rows<n>``, integer mean
    ``mean<n>`` of the quantity on hand, sample deviation ``stdev<n>`` and
    coefficient of variation ``cov<n>`` (NULL when the mean is 0). One conditional
    aggregation covers every period, so periods line up without a self-join."""
    q = F.col("inv_quantity_on_hand").cast("bigint")
    aggs = []
    for n, p in enumerate(periods, 1):
        qp = F.when(F.col(period) == p, q)
        aggs += [F.count(F.when(F.col(period) == p, 1)).alias(f"rows{n}"),
                 int_div(F.sum(qp), F.count(qp)).alias(f"mean{n}"), F.stddev_samp(qp).alias(f"stdev{n}")]
    out = readings.groupBy(*keys).agg(*aggs)
    for n in range(1, len(periods) + 1):
        out = out.withColumn(f"cov{n}", F.when(F.col(f"mean{n}") != 0, F.col(f"stdev{n}") / F.col(f"mean{n}")))
    return out


def stock_shortfall(lines: DataFrame, readings: DataFrame, item: str, week: str, quantity: str, sums: Sequence[str],
                    reading_week: str = "inv_week") -> DataFrame:
    """Stock readings that fall short of some line of their item and week, each with the
    totals of ``sums`` over the lines that ordered more than it shows.

    Lines are totalled per ordered quantity first, and the few quantities of an item and
    week travel as one row. So a reading meets one row, however many lines it fails."""
    ordered = lines.groupBy(item, week, quantity).agg(*[F.sum(c).alias(c) for c in sums])
    ordered = ordered.groupBy(item, week).agg(F.collect_list(F.struct(F.col(quantity).alias("ordered"), *sums)).alias("_ordered"))
    met = readings.join(ordered, (readings["inv_item_sk"] == ordered[item]) & (readings[reading_week] == ordered[week]))
    unmet = F.filter("_ordered", lambda o: o["ordered"] > F.col("inv_quantity_on_hand"))
    met = met.withColumn("_unmet", unmet).filter(F.size("_unmet") > 0)
    totals = [F.expr(f"aggregate(_unmet, 0L, (total, o) -> total + o.{c})").alias(c) for c in sums]
    return met.select(*readings.columns, item, week, *totals)
