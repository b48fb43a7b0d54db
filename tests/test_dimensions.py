"""Reports whose filters use dimension tables that are optional in a source: with
those tables present, the filters and names apply."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tables_by_hand import made_tables
from tillroll.functions.calendar import julian
from tillroll.plans import demographics


@pytest.fixture(scope="module")
def calendar(spark, sf001):
    return spark.read.parquet(f"{sf001}/date_dim.parquet").cache()


def _with(spark, t, **frames):
    for name, (rows, ddl) in frames.items():
        t.put(name, spark.createDataFrame(rows, ddl))
    return t


def test_demographic_and_promotion_filters(spark, calendar):
    item = [{"i_item_sk": 1, "i_item_id": "I1"}]
    day = julian("2000-06-01")
    ss = [{"ss_sold_date_sk": day, "ss_item_sk": 1, "ss_ticket_number": n, "ss_cdemo_sk": c, "ss_promo_sk": p,
           "ss_quantity": q, "ss_list_price": 10} for n, (c, p, q) in enumerate([(1, 1, 4), (2, 1, 100), (1, 2, 50)])]
    t = made_tables(spark, calendar, item=item, store_sales=ss)
    t = _with(spark, t,
              customer_demographics=([(1, "M", "S", "College"), (2, "F", "S", "College")],
                                     "cd_demo_sk bigint, cd_gender string, cd_marital_status string, "
                                     "cd_education_status string"),
              promotion=([(1, "N", "Y"), (2, "Y", "Y")], "p_promo_sk bigint, p_channel_email string, p_channel_event string"))
    r = demographics.promo_item_averages_store(spark, t).first()
    assert (r.i_item_id, r.agg1) == ("I1", 4)


def test_call_center_names_replace_keys(spark, calendar):
    day = julian("1998-11-10")
    cr = [{"cr_returned_date_sk": day, "cr_item_sk": 1, "cr_order_number": 1, "cr_returning_customer_sk": 1,
           "cr_call_center_sk": 3, "cr_net_loss": 12.5}]
    shopper = [{"c_customer_sk": 1, "c_customer_id": "C1", "c_current_addr_sk": 1, "c_current_cdemo_sk": 1,
                "c_current_hdemo_sk": 1}]
    ca = [{"ca_address_sk": 1, "ca_address_id": "A1", "ca_gmt_offset": -7}]
    t = made_tables(spark, calendar, catalog_returns=cr, shopper=shopper, customer_address=ca)
    assert demographics.call_center_return_loss(spark, t).first().call_center == "3"
    t = _with(spark, t,
              call_center=([(3, "CC3", "North", "Pat")], "cc_call_center_sk bigint, cc_call_center_id string, "
                                                         "cc_name string, cc_manager string"),
              customer_demographics=([(1, "M", "Unknown")], "cd_demo_sk bigint, cd_marital_status string, "
                                                            "cd_education_status string"),
              household_demographics=([(1, "Unknown")], "hd_demo_sk bigint, hd_buy_potential string"))
    r = demographics.call_center_return_loss(spark, t).first()
    assert (r.call_center, r.call_center_name, r.manager, r.returns_loss) == ("CC3", "North", "Pat", Decimal("12.50"))
