"""A sale, its return and a later purchase of the same item by the same customer
(return_and_rebuy).

Every matching (sale, return, re-buy) triple counts as a row. The re-buy side is
first reduced to one row per (customer, item) with its line count and sums, so a
customer or item with many re-buys adds one row to the join instead of one row
per triple; measures of the sale and return sides are weighted by that count.
Statistics of the quantities come from exact integer moments (count, sum, sum of
squares), which add up across the weighting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.arith import int_div


def rebuy_totals(rebuys: DataFrame, keys: Sequence[str], sums: Mapping[str, Column],
                 moments: Mapping[str, Column] | None = None) -> DataFrame:
    """Per ``keys`` (rows with a NULL key dropped): ``n_rebuys`` lines, the ``sums``
    and, for each ``moments`` value, ``<name>_n``/``_s``/``_q`` (count, sum and sum
    of squares as exact decimals)."""
    aggs = [F.count(F.lit(1)).alias("n_rebuys")] + [F.sum(v).alias(k) for k, v in sums.items()]
    for name, value in (moments or {}).items():
        v = value.cast("decimal(38,0)")
        aggs += [F.count(v).alias(f"{name}_n"), F.sum(v).alias(f"{name}_s"), F.sum(v * v).alias(f"{name}_q")]
    out = rebuys
    for k in keys:
        out = out.filter(F.col(k).isNotNull())
    return out.groupBy(*keys).agg(*aggs)


def weighted_moments(name: str, value: Column, weight: Column) -> list[Column]:
    """Aggregates: count, sum and sum of squares of ``value`` with each row counted
    ``weight`` times (NULL values count nowhere)."""
    v, w = value.cast("decimal(38,0)"), weight.cast("decimal(38,0)")
    return [F.sum(F.when(v.isNotNull(), w)).alias(f"{name}_n"), F.sum(v * w).alias(f"{name}_s"),
            F.sum(v * v * w).alias(f"{name}_q")]


def summed_moments(name: str) -> list[Column]:
    """Aggregates adding up moments already reduced per row (``<name>_n/_s/_q``)."""
    return [F.sum(f"{name}_{x}").alias(f"{name}_{x}") for x in ("n", "s", "q")]


def moment_stats(df: DataFrame, name: str, prefix: str) -> DataFrame:
    """From moments: ``<prefix>count``, integer mean ``<prefix>ave``, sample deviation
    ``<prefix>stdev`` (NULL for fewer than two values) and ``<prefix>cov`` =
    deviation / integer mean (NULL when the mean is 0)."""
    n, s, q = F.col(f"{name}_n"), F.col(f"{name}_s"), F.col(f"{name}_q")
    var = F.when(n > 1, (n * q - s * s).cast("double") / (n.cast("double") * (n - 1).cast("double")))
    return (df.withColumn(f"{prefix}count", F.coalesce(n, F.lit(0)).cast("bigint"))
            .withColumn(f"{prefix}ave", int_div(s.cast("bigint"), n.cast("bigint")))
            .withColumn(f"{prefix}stdev", F.when(var.isNotNull(), F.sqrt(F.greatest(var, F.lit(0.0)))))
            .withColumn(f"{prefix}cov", F.when(F.col(f"{prefix}ave") != 0,
                                               F.col(f"{prefix}stdev") / F.col(f"{prefix}ave"))))
