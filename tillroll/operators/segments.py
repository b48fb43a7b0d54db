"""Customers selected or binned by spend (top_spenders, value_segments)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_spenders(lines: DataFrame, customer: str, spend: Column, within: Column, fraction: float, known: DataFrame) -> DataFrame:
    """Customers whose total ``spend`` exceeds ``fraction`` of the largest customer
    total over lines meeting ``within``. One aggregation gives both totals per
    customer; the maximum is a one-row aggregate of those. Only customers in ``known``
    (one column) take part; they are looked up by total, not by line."""
    per = lines.groupBy(customer).agg(F.sum(spend).alias("_all"), F.sum(F.when(within, spend)).alias("_within"))
    # Neither use of the totals misses a customer without any. As the condition names both
    # totals, both uses need the same columns, and the lines are read and summed once.
    per = (per.filter(F.coalesce("_all", "_within").isNotNull())
           .join(known, per[customer] == known[known.columns[0]], "left_semi"))
    top = per.agg(F.max("_within").alias("_top"))
    return (per.crossJoin(F.broadcast(top)).filter(F.col("_all") > F.lit(Decimal(str(fraction))) * F.col("_top"))
            .select(customer))


def value_segments(revenue: DataFrame, value: str, width: int) -> DataFrame:
    """Customers per segment of ``value`` in steps of ``width`` (truncated toward zero)."""
    segments = revenue.select((F.col(value) / width).cast("int").alias("segment"))
    return (segments.groupBy("segment").agg(F.count(F.lit(1)).alias("num_customers"))
            .withColumn("segment_base", F.col("segment") * width))
