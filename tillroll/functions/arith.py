"""Column helpers shared by the reports: integer means, guarded ratios,
output typing and deterministic top-k.

Warehouse SQL truncates ``int / int`` and ``avg(int)``; Spark gives doubles. The
helpers here spell out the truncating forms, and return NULL instead of failing
where a divisor may be zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(n: str | Column, d: str | Column) -> Column:
    """Integer quotient truncated toward zero; NULL when ``d`` is 0 or NULL."""
    return F.call_function("div", _col(n).cast("bigint"), F.nullif(_col(d).cast("bigint"), F.lit(0)))


def int_mean(c: str | Column) -> Column:
    """Aggregate: ``sum(c) div count(c)`` over 64-bit values; NULL with no values."""
    c = _col(c).cast("bigint")
    return int_div(F.sum(c), F.count(c))


def ratio(n: str | Column, d: str | Column) -> Column:
    """``n / d`` as double, NULL when ``d`` is 0 or NULL (exact decimal division first)."""
    return F.try_divide(_col(n), _col(d)).cast("double")


def dratio(n: str | Column, d: str | Column) -> Column:
    """``n / d`` computed in double; NULL when ``d`` is 0 or NULL."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))


def mean_double(c: str | Column) -> Column:
    """Aggregate mean as double (exact sum, one division)."""
    c = _col(c)
    return dratio(F.sum(c), F.count(c))


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast ``df`` to the output schema given as a DDL string."""
    fields = StructType.fromDDL(ddl).fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def _order_col(spec: str | Column) -> Column:
    if isinstance(spec, Column):
        return spec
    parts = spec.split()
    name = parts[0]
    if len(parts) > 1 and parts[1].lower() == "desc":
        return F.col(name).desc_nulls_first()
    return F.col(name).asc_nulls_first()


def ordered(df: DataFrame, order: Sequence[str | Column], complete: bool = True) -> DataFrame:
    """Sort by ``order`` (``"col"`` or ``"col desc"``), NULLs first, then by the
    remaining output columns ascending so that ties break the same way on any
    partitioning."""
    cols = [_order_col(s) for s in order]
    if complete:
        named = {s.split()[0] for s in order if isinstance(s, str)}
        cols += [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    return df.orderBy(*cols)


def top(df: DataFrame, order: Sequence[str | Column], n: int = 100) -> DataFrame:
    """Deterministic top-``n``: a full, tie-broken sort followed by a limit, which
    Spark plans as one ``TakeOrderedAndProject`` (a per-partition heap of ``n`` rows)."""
    return ordered(df, order).limit(n)
