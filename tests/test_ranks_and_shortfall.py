"""Ranks without a task that holds all rows, and stock readings short of orders, against plain loops. Tables are made up for the test."""

from __future__ import annotations

import random

import pytest

from tables_by_hand import made_tables
from tillroll.functions.calendar import julian
from tillroll.operators.extremes import rank_extremes, rank_overall
from tillroll.operators.overlap import count_in_all, count_only_first
from tillroll.operators.stock import stock_shortfall
from tillroll.plans import chains, channels


@pytest.fixture(scope="module")
def calendar(spark, sf001):
    return spark.read.parquet(f"{sf001}/date_dim.parquet").cache()


def test_ranks_over_all_rows_keep_ties(spark):
    r = random.Random(1)
    rows = [(k, r.choice("ab"), None if k % 50 == 0 else r.choice([0, 0, 1, r.randint(0, 300)]), r.random()) for k in range(700)]
    df = spark.createDataFrame(rows, "k int, side string, x int, y double").repartition(5)
    found = {f.k: (f.rx, f.ry) for f in rank_overall(df, {"rx": "x", "ry": "y"}, ["side"]).collect()}
    low = lambda v: (v is not None, v)
    assert found == {k: (1 + sum(low(o[2]) < low(x) for o in rows if o[1] == side), 1 + sum(o[3] < y for o in rows if o[1] == side)) for k, side, x, y in rows}


def test_outermost_ranks_multiply_ties(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", 5), ("e", 5), ("f", None)], "name string, v int")
    pairs = sorted((p.rnk, p.low_name, p.high_name) for p in rank_extremes(df, "name", "v", 3).collect())
    assert pairs == [(1, "a", "d"), (1, "a", "e"), (1, "b", "d"), (1, "b", "e"), (3, "c", "c")]


def test_means_that_agree_in_six_decimals_rank_apart(spark, calendar):
    """One cent over 3,000 lines is more than one cent over 3,100."""
    sales = [{"ss_store_sk": 4, "ss_item_sk": 1, "ss_net_profit": -1}]
    sales += [{"ss_store_sk": 4, "ss_item_sk": item, "ss_addr_sk": 9, "ss_net_profit": 0.01 if k == 0 else 0} for item, n in ((2, 3000), (3, 3100)) for k in range(n)]
    t = made_tables(spark, calendar, store_sales=sales, item=[{"i_item_sk": k, "i_product_name": name} for k, name in ((1, "one"), (2, "two"), (3, "three"))])
    assert [tuple(x) for x in chains.best_worst_items(spark, t).collect()] == [(1, "three", "two"), (2, "two", "three")]


def test_readings_short_of_orders(spark):
    r = random.Random(2)
    lines = [(r.randint(1, 4), r.randint(1, 3), r.choice([None, r.randint(1, 9)]), r.randint(0, 2)) for _ in range(200)]
    stock = [(r.randint(1, 5), r.randint(1, 3), w, r.choice([None, r.randint(0, 10)])) for w in range(40)]
    found = stock_shortfall(spark.createDataFrame(lines, "item int, week int, ordered int, n long"),
                            spark.createDataFrame(stock, "inv_item_sk int, inv_week int, w int, inv_quantity_on_hand int"),
                            "item", "week", "ordered", ["n"])
    want = {}
    for item, week, w, held in stock:
        short = [n for i, k, q, n in lines if (i, k) == (item, week) and q is not None and held is not None and q > held]
        if short:
            want[w] = sum(short)
    assert {x.w: x.n for x in found.collect()} == want


def test_customer_days_compare_names_not_customers(spark, calendar):
    """Customers 1 and 2 share a name; customer 3 has none; keys that are missing or unknown count nowhere."""
    day = julian("2000-01-01")
    lines = lambda date, key, sold: [{date: d, key: c} for d, c in sold]
    t = made_tables(
        spark, calendar,
        store_sales=lines("ss_sold_date_sk", "ss_customer_sk", [(day, 1), (day, 1), (day + 31, 1), (day, 3), (day + 1, 2), (day, None), (day, 99), (None, 1), (day - 1, 1)]),
        catalog_sales=lines("cs_sold_date_sk", "cs_bill_customer_sk", [(day, 2), (day, 3), (day + 1, 3)]),
        web_sales=lines("ws_sold_date_sk", "ws_bill_customer_sk", [(day, 1), (day, 3), (day + 31, 3)]),
        shopper=[{"c_customer_sk": 1, "c_last_name": "Lee", "c_first_name": "Kim"}, {"c_customer_sk": 2, "c_last_name": "Lee", "c_first_name": "Kim"}, {"c_customer_sk": 3}])
    assert channels.all_channel_customer_days(spark, t).first().cnt == 2
    assert channels.store_only_customer_days(spark, t).first().cnt == 2


def test_keys_in_all_or_only_the_first(spark):
    frames = {name: spark.createDataFrame([(k,) for k in keys], "k int") for name, keys in {"a": [1, 1, 2, None, 4], "b": [1, None, 3], "c": [1, None, None]}.items()}
    assert count_in_all(frames, ["k"]).first().cnt == 2
    assert count_only_first(frames, ["k"]).first().cnt == 2
