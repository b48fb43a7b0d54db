"""One measure in several periods side by side (compare_periods).

Instead of one aggregate per period joined back on the keys, every period is a
conditional sum of a single aggregation, so the periods line up on the keys with
one shuffle and no self-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_sums(periods: Mapping[str, Column], value: str | Column, counts: bool = True) -> list[Column]:
    """Aggregate expressions: ``<name>`` = sum of ``value`` over rows where
    ``periods[name]`` holds (NULL when no row or only NULL values) and, with
    ``counts``, ``n_<name>`` = rows in that period, which tells an absent period
    from a NULL sum."""
    v = F.col(value) if isinstance(value, str) else value
    aggs = []
    for name, cond in periods.items():
        aggs.append(F.sum(F.when(cond, v)).alias(name))
        if counts:
            aggs.append(F.count(F.when(cond, 1)).alias(f"n_{name}"))
    return aggs


def period_totals(df: DataFrame, keys: Sequence[str | Column], periods: Mapping[str, Column], value: str | Column,
                  counts: bool = True) -> DataFrame:
    """Per ``keys``, the ``period_sums`` of one measure."""
    return df.groupBy(*keys).agg(*period_sums(periods, value, counts))


def present_in_all(names: Sequence[str]) -> Column:
    """Rows of ``period_totals`` with at least one row in every named period."""
    cond = None
    for name in names:
        c = F.col(f"n_{name}") > 0
        cond = c if cond is None else cond & c
    return cond


def growth(new: str, old: str) -> Column:
    """``new / old`` when ``old > 0``, else NULL (exact decimal division)."""
    return F.when(F.col(old) > 0, F.col(new) / F.col(old))
