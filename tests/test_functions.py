"""Calendar keys, integer arithmetic, output typing and deterministic top-k."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, int_div, int_mean, top


def test_julian_keys_match_the_calendar_table(spark, sf001):
    dd = spark.read.parquet(f"{sf001}/date_dim.parquet")
    rows = dd.filter(F.col("d_date").isin(F.lit("1995-01-01").cast("date"), F.lit("2000-03-11").cast("date"))).collect()
    for r in rows:
        assert cal.julian(r["d_date"]) == r["d_date_sk"]
    assert cal.julian("1995-01-01") == 2449719
    assert cal.date_of(2449719) == dt.date(1995, 1, 1)


def test_key_ranges_cover_exactly_the_period(spark, sf001):
    dd = spark.read.parquet(f"{sf001}/date_dim.parquet")
    for where, keys in [
        ((F.col("d_year") == 2000), cal.year_keys(2000)),
        ((F.col("d_year") == 1998) & (F.col("d_moy") == 12), cal.month_keys(1998, 12)),
        (F.col("d_month_seq").between(1200, 1211), cal.month_seq_keys(1200, 1211)),
        ((F.col("d_year") == 2001) & F.col("d_qoy").between(1, 3), cal.quarter_keys(2001, 1, 3)),
    ]:
        got = dd.filter(where).agg(F.min("d_date_sk"), F.max("d_date_sk")).first()
        assert (got[0], got[1]) == keys


def test_week_keys_cover_the_calendar_week(spark, sf001):
    dd = spark.read.parquet(f"{sf001}/date_dim.parquet")
    for day in ["2000-01-03", "2000-12-11", "1999-12-11", "2000-06-30"]:
        wk = dd.filter(F.col("d_date") == F.lit(day).cast("date")).first()["d_week_seq"]
        got = dd.filter(F.col("d_week_seq") == wk).agg(F.min("d_date_sk"), F.max("d_date_sk")).first()
        lo, hi = cal.week_keys(day)
        assert lo <= got[0] and got[1] <= hi


def test_integer_division_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (5, 0), (None, 3), (19, 10), (9, 10)], "n long, d long")
    got = [r[0] for r in df.select(int_div("n", "d")).collect()]
    assert got == [3, -3, -3, None, None, 1, 0]


def test_integer_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "q int")
    assert df.agg(int_mean("q")).first()[0] == 1
    empty = spark.createDataFrame([(None,)], "q int")
    assert empty.agg(int_mean("q")).first()[0] is None


def test_conform_casts_and_orders_columns(spark):
    df = spark.createDataFrame([(1, "a")], "x long, y string")
    out = conform(df, "y string, x int")
    assert out.columns == ["y", "x"] and dict(out.dtypes)["x"] == "int"


def test_top_breaks_ties_the_same_way_on_any_partitioning(spark):
    # 101 rows tied on the sort key: the kept 100 must not depend on the layout.
    rows = [(1, f"k{i:03d}") for i in range(101)]
    a = spark.createDataFrame(rows, "v int, k string").repartition(7)
    b = spark.createDataFrame(list(reversed(rows)), "v int, k string").repartition(3)
    ta = [tuple(r) for r in top(a, ["v"]).collect()]
    tb = [tuple(r) for r in top(b, ["v"]).collect()]
    assert ta == tb and len(ta) == 100 and ta[-1][1] == "k099"


def test_descending_order_puts_nulls_first(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert [r[0] for r in top(df, ["v desc"]).collect()] == [None, 3, 1]
