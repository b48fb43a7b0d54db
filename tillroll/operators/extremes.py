"""Ranks over all rows, ties kept, without gathering the rows in one task
(ranked, rank_extremes, rank_overall)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values that ``rank_overall`` ranks apart from each other.
RANGES = 32


def ranked(df: DataFrame, name: str, order: Column, partition: Sequence[str]) -> DataFrame:
    """Add rank (with gaps) ``name`` by ``order`` within ``partition``."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition).orderBy(order)))


def rank_overall(df: DataFrame, ranks: Mapping[str, str], within: Sequence[str]) -> DataFrame:
    """Add one rank (with gaps) per entry of ``ranks`` (rank column -> value column,
    ascending, NULLs first) over all rows that agree in ``within``.

    For few and large groups: values are dealt into ranges at approximate percentiles, and
    a row's rank is the number of its group's rows in lower ranges plus its rank in its
    own. Each range is ranked by a task of its own. Equal values share one: ties are exact."""
    shares = [k / RANGES for k in range(1, RANGES)]
    cuts = df.agg(*[F.percentile_approx(F.col(value).cast("double"), shares).alias(f"_cuts_{name}") for name, value in ranks.items()])
    placed = df.crossJoin(F.broadcast(cuts)).select(*df.columns, *[
        F.expr(f"size(filter(_cuts_{name}, cut -> cut < cast({value} AS DOUBLE)))").alias(f"_range_{name}") for name, value in ranks.items()])
    held = placed.groupBy(*within, *[f"_range_{name}" for name in ranks]).agg(F.count(F.lit(1)).alias("_n"))
    out = placed
    for name, value in ranks.items():
        part = [*within, f"_range_{name}"]
        lower = Window.partitionBy(*within).orderBy(part[-1]).rowsBetween(Window.unboundedPreceding, -1)
        below = held.groupBy(*part).agg(F.sum("_n").alias("_n")).select(*part, F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_below"))
        out = (ranked(out, name, F.col(value).asc_nulls_first(), part).join(F.broadcast(below), part)
               .withColumn(name, F.col(name) + F.col("_below")).drop("_below"))
    return out.select(*df.columns, *ranks)


def rank_extremes(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Entities ranked 1..``k`` from the bottom and from the top of ``value``,
    paired by rank: ``rnk``, ``low_<key>`` (ascending side), ``high_<key>``.
    Tied ranks multiply pairs; a rank present on one side only has no pair.

    A value's rank is its first place among the ``k`` outermost values in order; one that
    isn't among them ranks beyond ``k``. Those values are found by a heap in each task."""
    def side(ascending: bool, name: str) -> DataFrame:
        order = F.col(value).asc() if ascending else F.col(value).desc()
        outermost = (df.filter(F.col(value).isNotNull()).select(value).orderBy(order).limit(k)
                     .agg(F.sort_array(F.collect_list(value), ascending).alias("_outermost")))
        return (df.crossJoin(F.broadcast(outermost)).select(F.array_position("_outermost", F.col(value)).alias("rnk"), F.col(key).alias(name))
                .filter("rnk > 0"))

    return side(True, f"low_{key}").join(side(False, f"high_{key}"), "rnk")
