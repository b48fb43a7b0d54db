"""Hand-made cases at the exact limits of comparisons, and beyond sizes that once cut results."""

from __future__ import annotations

import pytest

from tables_by_hand import made_tables
from tillroll.functions.calendar import julian
from tillroll.plans import chains, ledgers, peers, periods
from tillroll.sources import schema
from tillroll.sources.tables import Tables


@pytest.fixture(scope="module")
def calendar(spark, sf001):
    return spark.read.parquet(f"{sf001}/date_dim.parquet").cache()


@pytest.mark.parametrize("first, found", [("40", []), ("40.01", ["C1"])])
def test_total_at_the_limit_is_not_above_it(spark, calendar, first, found):
    # 1.2 times the mean of 40, 30 and 30 is exactly 40.
    day = julian("2000-05-05")
    returns = [{"sr_returned_date_sk": day, "sr_customer_sk": k, "sr_store_sk": 1, "sr_item_sk": 1, "sr_ticket_number": k, "sr_return_amt": v}
               for k, v in ((1, first), (2, 30), (3, 30))]
    t = made_tables(spark, calendar, store_returns=returns, store=[{"s_store_sk": 1, "s_store_id": "S", "s_state": "TN"}],
                    shopper=[{"c_customer_sk": k, "c_customer_id": f"C{k}"} for k in (1, 2, 3)])
    assert [r.c_customer_id for r in peers.high_returners_by_store(spark, t).collect()] == found


def test_ratio_keeps_all_its_digits(spark, calendar):
    # 185 of 200 units is 0.925: not below it, but below 0.9251.
    item = [{"i_item_sk": 1, "i_item_id": "I", "i_category": "Books", "i_brand_id": 1, "i_class_id": 1, "i_category_id": 1, "i_manufact_id": 1}]
    lines = [{"ss_sold_date_sk": julian(d), "ss_item_sk": 1, "ss_ticket_number": k, "ss_quantity": q, "ss_ext_sales_price": 1}
             for k, (d, q) in enumerate((("2001-03-01", 200), ("2002-03-01", 185)))]
    t = made_tables(spark, calendar, item=item, store_sales=lines)
    assert [len(periods.declining_net_sales(spark, t, ratio=r).collect()) for r in (0.925, 0.9251)] == [0, 1]


def test_busy_item_has_ratios(spark, calendar):
    # 1,100,000 returned lines of one item, each of 99,999.99: more than 10 ** 11 together.
    day = julian("2001-12-05")
    one = made_tables(spark, calendar, web_sales=[{"ws_sold_date_sk": day, "ws_item_sk": 1, "ws_order_number": 1, "ws_quantity": 2, "ws_net_paid": "99999.99", "ws_net_profit": 5}],
                      web_returns=[{"wr_item_sk": 1, "wr_order_number": 1, "wr_return_quantity": 1, "wr_return_amt": "99999.99"}])
    frames = {name: one[name] for name in schema.TABLES}
    for name, column in (("web_sales", "ws_order_number"), ("web_returns", "wr_order_number")):
        orders = spark.range(1_100_000).withColumnRenamed("id", column)
        frames[name] = one[name].drop(column).crossJoin(orders).select(one[name].columns)
    found = chains.return_ratio_ranks(spark, Tables(spark, frames=frames)).collect()
    assert [(r.item, r.return_ratio) for r in found] == [(1, 0.5)]


def test_unknown_warehouses_are_not_one_warehouse(spark, calendar):
    readings = [{"inv_date_sk": julian(d), "inv_item_sk": 1, "inv_warehouse_sk": w, "inv_quantity_on_hand": q}
                for w in (None, 1) for m in ("01", "02") for d, q in zip((f"2001-{m}-0{k}" for k in range(1, 7)), (0, 0, 0, 0, 0, 900))]
    t = made_tables(spark, calendar, inventory=readings, item=[{"i_item_sk": 1, "i_item_id": "I"}])
    assert [r.w_warehouse_sk1 for r in ledgers.volatile_inventory(spark, t).collect()] == [1]


def test_customer_with_two_keys_is_one_customer(spark, calendar):
    # Web sales double, store sales stay; the second year's lines carry the customer's other key.
    day = {1: julian("2001-03-01"), 2: julian("2002-03-01")}
    t = made_tables(spark, calendar,
                    shopper=[{"c_customer_sk": 1, "c_customer_id": "C", "c_first_name": "Old"}, {"c_customer_sk": 2, "c_customer_id": "C", "c_first_name": "New"}],
                    web_sales=[{"ws_sold_date_sk": day[k], "ws_item_sk": 1, "ws_order_number": k, "ws_bill_customer_sk": k, "ws_net_paid": 10 * k} for k in (1, 2)],
                    store_sales=[{"ss_sold_date_sk": day[k], "ss_item_sk": 1, "ss_ticket_number": k, "ss_customer_sk": k, "ss_net_paid": 10} for k in (1, 2)])
    assert [r.customer_id for r in periods.web_growth_leaders_paid(spark, t).collect()] == ["C"]


def test_lines_without_an_item_are_compared_but_not_named(spark, calendar):
    """They earn 100 and raise the store's mean; the item table has a row without a key, too."""
    day = julian("1998-05-05")
    items = [{"i_item_sk": k, "i_item_desc": name, "i_product_name": name} for k, name in ((1, "one"), (2, "two"), (None, "none"))]
    sales = [{"ss_sold_date_sk": day, "ss_store_sk": 4, "ss_item_sk": k, "ss_addr_sk": home, "ss_sales_price": v, "ss_net_profit": v}
             for k, home, v in ((1, None, 4), (2, 9, 50), (None, 9, 100))]
    t = made_tables(spark, calendar, store_sales=sales, item=items, store=[{"s_store_sk": 4, "s_store_name": "s"}])
    # A tenth of the mean of 154 / 3 is 5.1; without the keyless line it would be 2.7.
    assert [r.i_item_desc for r in peers.slow_items_by_store(spark, t).collect()] == ["one"]
    # Lowest to highest: one, two, none. Only the middle rank has a name on both sides.
    assert [tuple(r) for r in chains.best_worst_items(spark, t).collect()] == [(2, "two", "two")]


def test_returns_without_a_customer_raise_the_mean_only(spark, calendar):
    returns = [{"sr_returned_date_sk": julian("2000-05-05"), "sr_customer_sk": k, "sr_store_sk": 1, "sr_return_amt": v} for k, v in ((1, 50), (2, 10), (None, 90))]
    t = made_tables(spark, calendar, store_returns=returns, store=[{"s_store_sk": 1, "s_state": "TN"}],
                    shopper=[{"c_customer_sk": k, "c_customer_id": f"C{k}"} for k in (1, 2, None)])
    # 50 is above 1.2 times the mean of 50 and 10, but not of all three.
    assert peers.high_returners_by_store(spark, t).collect() == []
