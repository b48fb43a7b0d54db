"""Subtotals over a hierarchy of levels, the level number of each row and its
rank within the parent subtotal (hierarchy_report).

Sums are decomposable, so the input is first aggregated at the finest level
(one partial-aggregated shuffle) and the rollup runs over that result: the
grouping-set expansion then multiplies groups, not fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rollup_sums(df: DataFrame, levels: Sequence[str], sums: Mapping[str, Column]) -> DataFrame:
    """Rollup of ``sums`` over ``levels`` with ``g_<level>`` flags (1 = rolled up)
    and ``lochierarchy`` = number of rolled-up levels.

    ``sums`` maps an output name to a per-row expression to be summed; counts are
    expressed as sums of 1.
    """
    finest = df.groupBy(*levels).agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
    rolled = finest.rollup(*levels).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.grouping(level).cast("int").alias(f"g_{level}") for level in levels],
    )
    return rolled.withColumn("lochierarchy", sum((F.col(f"g_{level}") for level in levels), F.lit(0)))


def rank_within_parent(df: DataFrame, levels: Sequence[str], by: str, ascending: bool = True,
                       name: str = "rank_within_parent") -> DataFrame:
    """Rank (with gaps) of ``by`` among rows of the same level and, for detail rows,
    the same parent levels. Runs over rolled-up groups, never over fact rows."""
    last = levels[-1]
    parents = [F.when(F.col(f"g_{last}") == 0, F.col(level)) for level in levels[:-1]]
    order = F.col(by).asc() if ascending else F.col(by).desc()
    w = Window.partitionBy(F.col("lochierarchy"), *parents).orderBy(order)
    return df.withColumn(name, F.rank().over(w))


def hierarchy_order(levels: Sequence[str]) -> list[Column]:
    """Output order of a ranked hierarchy: deepest subtotals first, detail rows
    by parent, then rank."""
    first = levels[0]
    return [F.col("lochierarchy").desc_nulls_first(),
            F.when(F.col("lochierarchy") == 0, F.col(first)).asc_nulls_first(),
            F.col("rank_within_parent").asc_nulls_first()]
