"""Many conditional measures in one scan (banded_measures), ageing histograms
(lag_buckets) and totals either side of a pivot date (before_after).

Each helper returns aggregate expressions for one ``agg`` call, so a report
reads its fact once however many bands it reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (days) of the ageing buckets and their output names.
LAG_EDGES = (30, 60, 90, 120)
LAG_NAMES = ("days_30", "days_31_60", "days_61_90", "days_91_120", "days_over_120")


def lag_buckets(lag: Column, edges: Sequence[int] = LAG_EDGES, names: Sequence[str] = LAG_NAMES) -> list[Column]:
    """Counts of ``lag`` in ``(-inf, e0], (e0, e1], ..., (e_last, inf)``; NULL lags count nowhere."""
    out = []
    lower = None
    for edge, name in zip(list(edges) + [None], names):
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (lag > lower)
        if edge is not None:
            cond = cond & (lag <= edge)
        out.append(F.sum(F.when(lag.isNotNull() & cond, 1).otherwise(0)).cast("bigint").alias(name))
        lower = edge
    return out


def count_where(cond: Column, name: str) -> Column:
    return F.count(F.when(cond, F.lit(1))).alias(name)


def sum_where(cond: Column, value: Column, name: str, zero: bool = False) -> Column:
    """``sum(value)`` over rows meeting ``cond``; NULL (or 0 with ``zero``) if none."""
    other = F.lit(0) if zero else F.lit(None)
    return F.sum(F.when(cond, value).otherwise(other)).alias(name)


def mean_where(cond: Column, value: Column, name: str) -> Column:
    """Mean of ``value`` over rows meeting ``cond``, as double (exact sum, one division)."""
    picked = F.when(cond, value)
    return F.try_divide(F.sum(picked).cast("double"), F.count(picked).cast("double")).alias(name)


def before_after(day: Column, pivot: Column, value: Column, before: str, after: str, zero: bool = True) -> list[Column]:
    """Sums of ``value`` on days before ``pivot`` and from ``pivot`` on."""
    return [sum_where(day < pivot, value, before, zero), sum_where(day >= pivot, value, after, zero)]
