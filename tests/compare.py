"""Result comparison between a Spark DataFrame and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def _key(row):
    return tuple((v is not None, round(v, 4) if isinstance(v, float) else v) for v in row)


def rows_match(spark_rows, duck_rows, ordered: bool = False) -> tuple[bool, str]:
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}\n{a[:5]}\n{b[:5]}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"row {i} differs:\n spark  {ra}\n duckdb {rb}"
    return True, ""


def check(df, con, sql: str, ordered: bool = False, min_rows: int = 0):
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = con.execute(sql).fetchall()
    ok, msg = rows_match(spark_rows, duck_rows, ordered)
    assert ok, msg
    assert len(spark_rows) >= min_rows
    return spark_rows
