"""Hand-made cases for the semantics the reports must keep: integer quotients,
neighbouring months, running maxima, order-level tests, NULL keys in sets,
repeated rows from calendar joins and cross pairing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables_by_hand import made_tables
from tillroll.functions.calendar import julian
from tillroll.operators.hierarchy import rollup_sums
from tillroll.plans import channels, chains, hierarchy, ledgers, orders, periods, scans


@pytest.fixture(scope="module")
def calendar(spark, sf001):
    return spark.read.parquet(f"{sf001}/date_dim.parquet").cache()


def test_before_after_band_uses_integer_quotient(spark, calendar):
    # (before, after) = (10, 19) passes; (10, 9) and (0, 5) do not.
    item = [{"i_item_sk": k, "i_item_id": f"I{k}", "i_current_price": 1.0, "i_rec_start_date": None} for k in (1, 2, 3)]
    before, after = julian("2000-03-01"), julian("2000-03-20")
    inv = []
    for k, (b, a) in zip((1, 2, 3), [(10, 19), (10, 9), (0, 5)]):
        inv += [{"inv_date_sk": before, "inv_item_sk": k, "inv_warehouse_sk": 1, "inv_quantity_on_hand": b},
                {"inv_date_sk": after, "inv_item_sk": k, "inv_warehouse_sk": 1, "inv_quantity_on_hand": a}]
    t = made_tables(spark, calendar, item=item, inventory=inv)
    rows = scans.inventory_before_after(spark, t).collect()
    assert [(r.i_item_id, r.inv_before, r.inv_after) for r in rows] == [("I1", 10, 19)]


def test_running_maximum_carries_totals_across_gaps(spark, calendar):
    # Web sells 10 on day 1, store 4 on day 2: only day 2 qualifies.
    d1, d2 = julian("2000-05-01"), julian("2000-05-02")
    ws = [{"ws_sold_date_sk": d1, "ws_item_sk": 1, "ws_order_number": 1, "ws_sales_price": 10}]
    ss = [{"ss_sold_date_sk": d2, "ss_item_sk": 1, "ss_ticket_number": 1, "ss_sales_price": 4}]
    t = made_tables(spark, calendar, web_sales=ws, store_sales=ss)
    rows = chains.cumulative_web_over_store(spark, t).collect()
    assert [(str(r.d_date), r.web_sales, float(r.store_sales), float(r.web_cumulative)) for r in rows] == [
        ("2000-05-02", None, 4.0, 10.0)]


def _split_order_tables(spark, calendar, returned: bool):
    # One order shipped to Illinois from warehouses 1, 2 and NULL.
    ship = julian("1999-02-10")
    ws = [{"ws_ship_date_sk": ship, "ws_ship_addr_sk": 1, "ws_web_site_sk": 1, "ws_order_number": 7, "ws_item_sk": i,
           "ws_warehouse_sk": w, "ws_ext_ship_cost": 1, "ws_net_profit": 1} for i, w in [(1, 1), (2, 2), (3, None)]]
    ca = [{"ca_address_sk": 1, "ca_address_id": "A1", "ca_state": "IL"}]
    wr = [{"wr_item_sk": 1, "wr_order_number": 7}] if returned else []
    return made_tables(spark, calendar, web_sales=ws, customer_address=ca, web_returns=wr)


def test_split_orders_line_and_order_tests(spark, calendar):
    kept = orders.split_orders_kept_web(spark, _split_order_tables(spark, calendar, False)).first()
    assert (kept.order_count, float(kept.total_shipping_cost)) == (1, 2.0)
    back = orders.split_orders_returned_web(spark, _split_order_tables(spark, calendar, True)).first()
    assert (back.order_count, float(back.total_shipping_cost)) == (1, 3.0)


def test_null_customer_pairs_count_nowhere(spark, calendar):
    day = julian("2000-04-01")
    ss = [{"ss_sold_date_sk": day, "ss_item_sk": 1, "ss_ticket_number": 1, "ss_customer_sk": None},
          {"ss_sold_date_sk": day, "ss_item_sk": 2, "ss_ticket_number": 2, "ss_customer_sk": 5}]
    cs = [{"cs_sold_date_sk": day, "cs_item_sk": 2, "cs_order_number": 1, "cs_bill_customer_sk": 5},
          {"cs_sold_date_sk": day, "cs_item_sk": 3, "cs_order_number": 2, "cs_bill_customer_sk": None}]
    t = made_tables(spark, calendar, store_sales=ss, catalog_sales=cs)
    r = channels.store_catalog_overlap(spark, t).first()
    assert (r.store_only, r.catalog_only, r.store_and_catalog) == (0, 0, 1)


def test_null_names_match_as_equal_in_sets(spark, calendar):
    # A buyer with a NULL last name appears in all three channels on one day.
    day = julian("2000-04-01")
    shopper = [{"c_customer_sk": 1, "c_customer_id": "C1", "c_first_name": "Ann", "c_last_name": None}]
    ss = [{"ss_sold_date_sk": day, "ss_item_sk": 1, "ss_ticket_number": 1, "ss_customer_sk": 1}]
    cs = [{"cs_sold_date_sk": day, "cs_item_sk": 1, "cs_order_number": 1, "cs_bill_customer_sk": 1}]
    ws = [{"ws_sold_date_sk": day, "ws_item_sk": 1, "ws_order_number": 1, "ws_bill_customer_sk": 1}]
    t = made_tables(spark, calendar, shopper=shopper, store_sales=ss, catalog_sales=cs, web_sales=ws)
    assert channels.all_channel_customer_days(spark, t).first().cnt == 1
    assert channels.store_only_customer_days(spark, t).first().cnt == 0


def test_week_totals_repeat_once_per_pair_of_days(spark, calendar):
    # One full week of web sales in each year: 7 days x 7 days = 49 equal rows.
    weeks = calendar.filter(F.col("d_year") == 2001).agg(F.min("d_week_seq")).first()[0] + 10
    y = calendar.filter(F.col("d_week_seq") == weeks).select("d_date_sk").collect()
    z = calendar.filter(F.col("d_week_seq") == weeks + 53).select("d_date_sk").collect()
    ws = [{"ws_sold_date_sk": r[0], "ws_item_sk": 1, "ws_order_number": i, "ws_ext_sales_price": 10}
          for i, r in enumerate(y + z)]
    t = made_tables(spark, calendar, web_sales=ws)
    rows = periods.weekday_sales_yoy(spark, t).collect()
    assert len(rows) == 49 and len({tuple(r) for r in rows}) == 1 and rows[0].sun_ratio == 1.0


def test_catalog_ledger_pairs_every_center_with_every_return_group(spark, calendar):
    # Two call centers with sales and three with returns: each center's sales tripled.
    day = julian("2000-08-25")
    cs = [{"cs_sold_date_sk": day, "cs_item_sk": 1, "cs_order_number": c, "cs_call_center_sk": c,
           "cs_ext_sales_price": 100, "cs_net_profit": 10} for c in (1, 2)]
    cr = [{"cr_returned_date_sk": day, "cr_item_sk": 1, "cr_order_number": c, "cr_call_center_sk": c,
           "cr_return_amount": 1, "cr_net_loss": 1} for c in (1, 2, 3)]
    t = made_tables(spark, calendar, catalog_sales=cs, catalog_returns=cr)
    rows = {r.id: float(r.sales) for r in ledgers.channel_pnl_summary(spark, t).filter("channel = 'catalog channel'").collect()}
    assert rows == {None: 600.0, 1: 300.0, 2: 300.0}


def test_equal_sale_lines_collapse_before_summing(spark, calendar):
    # Two equal Books lines in 2001 count once; 2002 sells less.
    item = [{"i_item_sk": 1, "i_item_id": "I1", "i_category": "Books", "i_brand_id": 1, "i_class_id": 1,
             "i_category_id": 1, "i_manufact_id": 1}]
    line = {"ss_sold_date_sk": julian("2001-05-05"), "ss_item_sk": 1, "ss_ticket_number": 1, "ss_quantity": 10,
            "ss_ext_sales_price": 100}
    later = {"ss_sold_date_sk": julian("2002-05-05"), "ss_item_sk": 1, "ss_ticket_number": 2, "ss_quantity": 5,
             "ss_ext_sales_price": 50}
    t = made_tables(spark, calendar, item=item, store_sales=[line, dict(line), later])
    r = periods.declining_net_sales(spark, t).first()
    assert (r.prev_yr_cnt, r.curr_yr_cnt, r.sales_cnt_diff) == (10, 5, -5)


def test_single_line_group_has_no_deviation(spark, calendar):
    item = [{"i_item_sk": 1, "i_item_id": "I1", "i_item_desc": "d"}]
    store = [{"s_store_sk": 1, "s_store_id": "S1", "s_state": "TN"}]
    ss = [{"ss_sold_date_sk": julian("2001-02-01"), "ss_item_sk": 1, "ss_store_sk": 1, "ss_customer_sk": 9,
           "ss_ticket_number": 1, "ss_quantity": 4}]
    sr = [{"sr_returned_date_sk": julian("2001-03-01"), "sr_item_sk": 1, "sr_customer_sk": 9, "sr_ticket_number": 1,
           "sr_return_quantity": 2}]
    cs = [{"cs_sold_date_sk": julian("2001-04-01"), "cs_item_sk": 1, "cs_bill_customer_sk": 9, "cs_order_number": 1,
           "cs_quantity": 3}]
    t = made_tables(spark, calendar, item=item, store=store, store_sales=ss, store_returns=sr, catalog_sales=cs)
    r = chains.rebuy_quantity_stats(spark, t).first()
    assert (r.store_sales_quantitycount, r.store_sales_quantityave, r.store_sales_quantitystdev) == (1, 4, None)


def test_real_null_level_sits_beside_its_subtotal(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", "x", 2)], "cat string, cls string, v int")
    rows = rollup_sums(df, ["cat", "cls"], {"v": F.col("v")}).filter("cat = 'a' AND cls IS NULL").collect()
    assert sorted((r.g_cls, r.v) for r in rows) == [(0, 1), (1, 3)]


def test_rank_within_parent_ranks_subtotals_together(spark, calendar):
    item = [{"i_item_sk": k, "i_item_id": f"I{k}", "i_category": c, "i_class": k_cls}
            for k, c, k_cls in [(1, "A", "x"), (2, "A", "y"), (3, "B", "z")]]
    store = [{"s_store_sk": 1, "s_store_id": "S1", "s_state": "TN"}]
    day = julian("2001-06-01")
    ss = [{"ss_sold_date_sk": day, "ss_item_sk": k, "ss_store_sk": 1, "ss_ticket_number": k, "ss_net_profit": p,
           "ss_ext_sales_price": 100} for k, p in [(1, 10), (2, 20), (3, 5)]]
    t = made_tables(spark, calendar, item=item, store=store, store_sales=ss)
    rows = hierarchy.gross_margin_hierarchy(spark, t).collect()
    got = [(r.lochierarchy, r.i_category, r.i_class, r.rank_within_parent) for r in rows]
    assert got == [(2, None, None, 1), (1, "B", None, 1), (1, "A", None, 2),
                   (0, "A", "x", 1), (0, "A", "y", 2), (0, "B", "z", 1)]


def test_missing_store_id_keeps_the_channel_prefix(spark, calendar):
    # A store row without a business id still labels its ledger row.
    store = [{"s_store_sk": 1, "s_store_id": None}]
    ss = [{"ss_sold_date_sk": julian("2000-08-25"), "ss_item_sk": 1, "ss_ticket_number": 1, "ss_store_sk": 1,
           "ss_ext_sales_price": 5, "ss_net_profit": 1}]
    t = made_tables(spark, calendar, store=store, store_sales=ss)
    ids = {r.id for r in ledgers.channel_pnl_ledger(spark, t).filter("channel = 'store channel'").collect()}
    assert ids == {"store", None}
