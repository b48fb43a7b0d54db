"""Peer comparisons: rows against their peer group's mean or total.

``versus_peer_mean`` and ``share_of_group`` aggregate the peer statistic per peer
key first and join it back, rather than using a window partitioned by the peer
key. The aggregate is combined map-side and has one row per peer, so a peer
group holding a large share of the rows never has to be sorted or held by a
single task, as a window over that partition would require.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact(x: float | int | Decimal) -> Column:
    """A decimal literal, so comparisons with decimal measures stay exact."""
    return F.lit(Decimal(str(x)))


#: Counts in exact comparisons: wide enough for any group, narrow enough that products with money keep all digits.
COUNT = "decimal(13,0)"


def versus_peer_mean(
    df: DataFrame,
    peers: Sequence[str],
    value: str,
    factor: float | Decimal = 1,
    side: str = ">",
    name: str = "peer_mean",
) -> DataFrame:
    """Rows whose ``value`` is above (``side='>'``), at most (``'<='``) etc. ``factor``
    times the mean of ``value`` over rows with the same non-NULL ``peers``.

    With no peer keys the mean is one scalar over all rows (a one-row cross join).
    """
    stats = [F.avg(value).alias(name), F.sum(value).alias("_peer_sum"), F.count(value).cast(COUNT).alias("_peer_count")]
    if peers:
        known = df
        for p in peers:
            known = known.filter(F.col(p).isNotNull())
        out = df.join(known.groupBy(*peers).agg(*stats), list(peers))
    else:
        out = df.crossJoin(F.broadcast(df.agg(*stats)))
    # A mean is rounded; value * count against factor * sum compares exactly.
    own, bound = F.col(value) * F.col("_peer_count"), F.col("_peer_sum") * exact(factor)
    cond = {">": own > bound, ">=": own >= bound, "<": own < bound, "<=": own <= bound}[side]
    return out.filter(cond).drop("_peer_sum", "_peer_count")


def share_of_group(df: DataFrame, group: Sequence[str], value: str, name: str = "share", scale: int = 100) -> DataFrame:
    """Add ``value * scale / sum(value) over group`` as a double (NULL when the
    group total is 0 or NULL). Rows with a NULL group key share one group."""
    totals = df.groupBy(*group).agg(F.sum(value).alias("_group_total"))
    cond = [df[g].eqNullSafe(totals[g]) for g in group]
    out = df.join(totals, cond).drop(*[totals[g] for g in group])
    return out.withColumn(
        name, F.try_divide(F.col(value) * F.lit(scale), F.col("_group_total")).cast("double")
    ).drop("_group_total")
