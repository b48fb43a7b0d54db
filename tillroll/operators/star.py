"""Star joins: a fact filtered by calendar and dimension predicates, then
aggregated or listed (the shape of most single-channel reports).

Dimension filters are applied before the join so that only qualifying keys
travel. The calendar is a fixed-size table (one row per day), so it is always
broadcast; other dimensions grow with the data and are left to the planner,
whose size estimate and adaptive re-planning choose broadcast only when the
filtered side is actually small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import in_keys


def calendar(date_dim: DataFrame, where: Column | None = None, cols: Sequence[str] = ()) -> DataFrame:
    """Filtered, projected calendar rows, marked for broadcast (bounded size)."""
    d = date_dim if where is None else date_dim.filter(where)
    keep = ["d_date_sk", *[c for c in cols if c != "d_date_sk"]]
    return F.broadcast(d.select(*keep))


def dated(
    fact: DataFrame,
    date_dim: DataFrame,
    date_col: str,
    where: Column | None = None,
    keys: tuple[int, int] | None = None,
    cols: Sequence[str] = (),
) -> DataFrame:
    """Inner-join ``fact`` to the calendar rows matching ``where``.

    ``keys`` is the Julian key range that ``where`` implies; it is applied to the
    fact's own date column as well, so the scan skips row groups or partitions
    outside it. The calendar join still decides membership exactly.
    """
    if keys is not None:
        fact = fact.filter(in_keys(date_col, keys))
    d = calendar(date_dim, where, cols)
    return fact.join(d, fact[date_col] == d["d_date_sk"]).drop("d_date_sk")


def join_dim(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner") -> DataFrame:
    """Join a dimension on a single key (NULL keys never match)."""
    return fact.join(dim, fact[fact_key] == dim[dim_key], how)


def name_totals(totals: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    """``join_dim`` for totals that are also compared with each other.

    A plain join tells Spark to skip facts without a key, but only for this use of the
    totals: it would read and sum the facts once more for the comparison, in which
    those count. The null-safe join leaves both uses alike, so they share one pass."""
    known = dim.filter(F.col(dim_key).isNotNull())
    return totals.join(known, F.col(key).eqNullSafe(F.col(dim_key)))


def star_report(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, str, str]],
    by: Sequence[str],
    measures: Sequence[Column],
    where: Column | None = None,
) -> DataFrame:
    """Filter dimensions, join them to the fact, apply a cross-table ``where`` and
    aggregate ``measures`` per ``by`` (partial aggregation happens map-side)."""
    out = fact
    for dim, fact_key, dim_key in dims:
        out = join_dim(out, dim, fact_key, dim_key)
    if where is not None:
        out = out.filter(where)
    return out.groupBy(*by).agg(*measures)


def restrict(facts: DataFrame, dim: DataFrame | None, fact_key: str, dim_key: str) -> DataFrame:
    """Keep fact rows whose key is in ``dim`` (a left semi join), or all rows when
    the dimension is not available."""
    if dim is None:
        return facts
    return facts.join(dim, facts[fact_key] == dim[dim_key], "left_semi")


def in_places(dim: DataFrame, column: str, places: Sequence[str] | str | int | None) -> DataFrame:
    """Rows whose ``column`` is one of the named ``places``; given a number, one of that many
    values that the most rows have (of equally common ones the first by name). None keeps all."""
    if places is None:
        return dim
    if not isinstance(places, int):
        return dim.filter(F.col(column).isin(*([places] if isinstance(places, str) else places)))
    common = (dim.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_place")).agg(F.count(F.lit(1)).alias("_rows"))
              .orderBy(F.desc("_rows"), "_place").limit(places))
    return restrict(dim, common, column, "_place")
