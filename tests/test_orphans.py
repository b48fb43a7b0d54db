"""Lost fact keys on small tables made for the test."""

from __future__ import annotations

import re

from tables_by_hand import made_tables
from tillroll.plans.orphans import orphan_key_report


def test_missing_and_unknown_keys(spark):
    calendar = spark.createDataFrame([(10,)], "d_date_sk bigint")
    sale = {"ss_sold_date_sk": 10, "ss_item_sk": 1, "ss_ticket_number": 7}
    t = made_tables(spark, calendar, item=[{"i_item_sk": 1}, {"i_item_sk": 1}],
                    store_sales=[sale, sale, {**sale, "ss_item_sk": 2}, {**sale, "ss_item_sk": 2}, {**sale, "ss_item_sk": 3}, {"ss_item_sk": None}],
                    store_returns=[{"sr_ticket_number": 7, "sr_item_sk": 1}, {"sr_ticket_number": 8, "sr_item_sk": 1}, {"sr_ticket_number": 7}])
    for name, key in (("customer_demographics", "cd_demo_sk"), ("household_demographics", "hd_demo_sk"), ("promotion", "p_promo_sk")):
        t.put(name, spark.createDataFrame([], f"{key} bigint"))
    rows = orphan_key_report(spark, t).collect()
    found = {(r.table_name, r.key_column): (r.target, r.row_count, r.null_rows, r.orphan_rows, r.orphan_keys) for r in rows}
    assert len(found) == len(rows)
    assert found["store_sales", "ss_item_sk"] == ("item", 6, 1, 3, 2)
    assert found["store_sales", "ss_sold_date_sk"] == ("date_dim", 6, 1, 0, 0)
    assert found["store_returns", "sr_ticket_number"] == ("store_sales", 3, 1, 1, 1)
    assert found["web_returns", "wr_order_number"] == ("web_sales", 0, 0, 0, 0)
    assert found["inventory", "inv_date_sk"] == ("date_dim", 0, 0, 0, 0)


def test_rows_are_counted_by_numbers(spark):
    """Names of tables and columns join the few results; no fact row is grouped or sent by them."""
    t = made_tables(spark, spark.createDataFrame([(10,)], "d_date_sk bigint"), item=[], store_sales=[], store_returns=[])
    for name, key in (("customer_demographics", "cd_demo_sk"), ("household_demographics", "hd_demo_sk"), ("promotion", "p_promo_sk")):
        t.put(name, spark.createDataFrame([], f"{key} bigint"))
    plan = orphan_key_report(spark, t)._jdf.queryExecution().executedPlan().toString()
    sent = re.findall(r"hashpartitioning\((.*)", plan)
    assert sent and not [x for x in sent if "table_name" in x or "key_column" in x]
