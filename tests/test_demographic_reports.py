"""Answers of the reports that select by demographics, households and promotions, on small tables written for the test."""

from __future__ import annotations

import pytest

from tables_by_hand import made_tables, plain, rows
from tillroll.plans import demographics

DIMENSIONS = {
    "customer_demographics": ("cd_demo_sk long, cd_gender string, cd_marital_status string, cd_education_status string, cd_purchase_estimate int, cd_credit_rating string, "
                              "cd_dep_count int, cd_dep_employed_count int, cd_dep_college_count int",
                              [(1, "M", "S", "College", 500, "Good", 1, 2, 3), (2, "F", "D", "Unknown", 900, "Low Risk", 4, 5, 6), (3, "F", "M", "Advanced Degree", 900, "Good", 0, 0, 0), (4, "M", "M", "Advanced Degree", 500, "Good", 0, 0, 0)]),
    "household_demographics": ("hd_demo_sk long, hd_income_band_sk long, hd_buy_potential string, hd_dep_count int, hd_vehicle_count int",
                               [(1, 5, ">10000", 6, 2), (2, 9, "0-500", 1, 0), (3, 5, ">10000", 4, 3), (4, 5, ">10000", 2, 2)]),
    "income_band": ("ib_income_band_sk long, ib_lower_bound int, ib_upper_bound int", [(5, 40_001, 50_000), (9, 80_001, 90_000)]),
    "promotion": ("p_promo_sk long, p_channel_dmail string, p_channel_email string, p_channel_tv string, p_channel_event string", [(1, "Y", "N", "N", "Y"), (2, "N", "Y", "Y", "Y"), (3, "N", "N", "N", "N")]),
    "reason": ("r_reason_sk long, r_reason_desc string", [(1, "Did not fit the customer at all"), (2, "Broken")]),
}
PEOPLE = rows("c", "customer_sk customer_id current_addr_sk current_cdemo_sk current_hdemo_sk first_name last_name preferred_cust_flag birth_month birth_year", (1, "C1", 1, 1, 1, "Ann", "Ash", "Y", 6, 1970),
              (2, "C2", 2, 1, 1, "Bob", "Bay", "N", 6, 1980), (3, "C3", 1, None, 2, "Cy", "Cole", "Y", 3, 1990), (4, "C4", None, 1, 1, "Di", "Dorn", None, 6, 1970), (5, "C5", 1, 1, 2, "Eve", None, "Y", 3, 1990))
HOMES = rows("ca", "address_sk state zip city county country gmt_offset", (1, "GA", "85669", "Elm", "East", "United States", -5), (2, "TN", "12345-6789", "Oak", "West", "United States", -6), (3, "IN", "1", "Fir", "North", "United States", -5),
             (4, "OH", "1", "Fir", "North", "United States", -5), (5, "OH", "1", "Fir", "North", "Peru", -5))
STORES = rows("s", "store_sk store_id store_name state city county zip gmt_offset number_employees", (1, "S1", "one", "TN", "Elm", "East", "85111", -5, 200), (2, "S2", "one", "GA", "Elm", "East", "86111", -6, 296), (3, "S3", "two", "TN", "Oak", "West", "12345", -5, 250),
              (4, "S4", "two", "TN", "Oak", "West", "12345", -5, 250), (5, "S5", "one", "TN", "Yew", "South", "99999", -5, 250))
ITEMS = rows("i", "item_sk item_id category current_price", (1, "A", "Jewelry", 60), (2, "B", "Home", 50))

CASES = {}


def case(report, expected: list[tuple], **tables):
    CASES[report.__name__] = (report, {"shopper": PEOPLE, "customer_address": HOMES, "store": STORES, "item": ITEMS, **tables}, expected)


# Kept: group 1, a promotion without e-mail or without event. The mean of 3 and 4 units is cut to 3.
case(demographics.promo_item_averages_catalog, [("A", 3, 15, 0, 5.5)],
     catalog_sales=rows("cs", "sold_date_sk item_sk bill_cdemo_sk promo_sk quantity list_price coupon_amt sales_price", ("2000-01-01", 1, 1, 1, 3, 10, 0, 5), ("2000-12-31", 1, 1, 3, 4, 20, None, 6), ("2000-05-05", 1, 1, 2, 99, 99, 99, 99),
                        ("2000-05-05", 1, 1, None, 99, 99, 99, 99), ("2000-05-05", 1, 2, 1, 99, 99, 99, 99), ("2001-01-01", 1, 1, 1, 99, 99, 99, 99)))
MEANS = (3, 15, 1, 5.5)
case(demographics.item_state_rollup, [(None, None, 1, *MEANS), ("A", None, 1, *MEANS), ("A", "TN", 0, *MEANS)],
     store_sales=rows("ss", "sold_date_sk item_sk store_sk cdemo_sk quantity list_price coupon_amt sales_price", ("2002-01-01", 1, 1, 1, 3, 10, 2, 5), ("2002-12-31", 1, 3, 1, 4, 20, 0, 6), ("2002-05-05", 1, 2, 1, 99, 99, 99, 99), ("2002-05-05", 1, 1, 2, 99, 99, 99, 99), ("2001-05-05", 1, 1, 1, 99, 99, 99, 99)))
GEO = (3, 10, 0, 5, 1, 1970, 4)
case(demographics.catalog_geo_rollup, [(None, None, None, None, *GEO), ("A", None, None, None, *GEO), ("A", "United States", None, None, *GEO), ("A", "United States", "IN", None, *GEO), ("A", "United States", "IN", "North", *GEO)],
     shopper=rows("c", "customer_sk current_addr_sk current_cdemo_sk birth_month birth_year", (1, 3, 1, 12, 1970), (2, 3, 1, 11, 1970), (3, 1, 1, 12, 1970), (4, 3, None, 12, 1970)),
     catalog_sales=rows("cs", "sold_date_sk item_sk bill_customer_sk bill_cdemo_sk quantity list_price coupon_amt sales_price net_profit", ("1998-06-06", 1, 1, 2, 3, 10, 0, 5, 1), *[("1998-06-06", 1, c, 2, 99, 99, 99, 99, 99) for c in (2, 3, 4, None)],
                        ("1998-06-06", 1, 1, 1, 99, 99, 99, 99, 99), ("1999-06-06", 1, 1, 2, 99, 99, 99, 99, 99)))

# Single, college, price 50 to 100, one dependant; Ohio with a profit of 100 to 200.
SEGMENT = "sold_date_sk store_sk cdemo_sk hdemo_sk addr_sk sales_price net_profit quantity ext_sales_price ext_wholesale_cost"
case(demographics.segment_sales_averages, [(3, 15, 5, 10)],
     store_sales=rows("ss", SEGMENT, ("2001-01-01", 1, 1, 2, 4, 50, 100, 3, 10, 4), ("2001-12-31", 1, 1, 2, 4, 100, 200, 4, 20, 6), *[(d, s, c, h, a, p, n, 99, 99, 99) for d, s, c, h, a, p, n in (
         ("2001-05-05", 1, 1, 2, 4, 60, 99), ("2001-05-05", 1, 1, 2, 4, 101, 150), ("2001-05-05", 1, 1, 1, 4, 60, 150), ("2001-05-05", 1, 2, 2, 4, 60, 150), ("2001-05-05", 1, 1, 2, 5, 60, 150), ("2001-05-05", 1, 1, 2, 1, 60, 150), ("2000-05-05", 1, 1, 2, 4, 60, 150), ("2001-05-05", None, 1, 2, 4, 60, 150))]))
case(demographics.segment_quantity, [(10,)],
     store_sales=rows("ss", SEGMENT, *[("2000-05-05", 1, 1, 2, 4, 150, 0, 5, 1, 1)] * 2, *[(d, 1, c, 2, a, p, n, 99, 1, 1) for d, c, a, p, n in (("2000-05-05", 1, 4, 149, 0), ("2000-05-05", 1, 4, 150, -1), ("2000-05-05", 2, 4, 150, 0), ("2000-05-05", 1, 1, 150, 0), ("2001-05-05", 1, 4, 150, 0))]))
# Bought in Oak by a customer from Elm. Ticket 2 was bought at home, 3 on a weekday past the month's start, 4 in a city with a single store.
AWAY = "sold_date_sk ticket_number item_sk customer_sk addr_sk store_sk hdemo_sk coupon_amt net_profit ext_sales_price ext_list_price ext_tax"
OUT = rows("ss", AWAY, ("2000-01-02", 1, 1, 1, 2, 3, 3, 1, 5, 10, 20, 1), ("2000-01-02", 1, 2, 1, 2, 3, 3, 2, 5, 10, 20, 1), *[(d, n, 1, 1, a, s, h, 99, 99, 99, 99, 99) for d, n, a, s, h in (("2000-01-02", 2, 1, 3, 3), ("2000-01-05", 3, 2, 3, 3), ("2000-01-02", 4, 2, 5, 3), ("2000-01-02", 5, 2, 3, 2))])

# Customer 1 buys in store only; customer 5, of the same city, on the web too; customer 2 lives in another state; customer 3's group isn't known.
BUYERS = "sold_date_sk {}"
case(demographics.store_only_demographics, [("M", "S", "College", 1, 500, 1, "Good", 1)], store_sales=rows("ss", BUYERS.format("customer_sk"), *[("2001-04-01", c) for c in (1, 1, 2, 3, 4, 5, None)]),
     web_sales=rows("ws", BUYERS.format("bill_customer_sk"), ("2001-06-30", 5), ("2001-07-01", 1)), catalog_sales=rows("cs", BUYERS.format("ship_customer_sk"), ("2001-03-31", 1)))
BOTH = {"store_sales": rows("ss", BUYERS.format("customer_sk"), *[("2002-01-01", c) for c in (1, 1, 3, 4, 5)]), "web_sales": rows("ws", BUYERS.format("bill_customer_sk"), ("2002-04-30", 1), ("2002-04-30", 3), ("2002-10-01", 5)),
        "catalog_sales": rows("cs", BUYERS.format("ship_customer_sk"), ("2002-02-02", 1), ("2002-02-02", 2), ("2001-12-31", 5))}
case(demographics.multichannel_demographics_county, [("M", "S", "College", 1, 500, 1, "Good", 1, 1, 1, 2, 1, 3, 1)], **BOTH)
case(demographics.multichannel_demographics_state, [("GA", "M", "S", 1, 2, 3, 1, 1, 1, 1, 1, 2, 2, 2, 1, 3, 3, 3)], **BOTH)
# Elm and Oak have an address each, so the first by name counts. Two returns carry the customer's group.
case(demographics.income_band_returners, [("C1", "Ash, Ann")] * 2, customer_address=HOMES[:2], store_returns=rows("sr", "cdemo_sk item_sk", (1, 1), (1, 2), (2, 1), (None, 1)))

# Refunded and returning groups agree in status and education. The text is cut to 20 characters.
case(demographics.web_return_reasons, [("Did not fit the cust", 3, 15, 2)],
     web_sales=rows("ws", "sold_date_sk order_number item_sk web_page_sk sales_price net_profit quantity", *[("2000-05-05", n, 1, 1, p, g, q) for n, p, g, q in ((1, 100, 100, 3), (2, 150, 200, 4), (3, 99, 150, 99), (4, 120, 99, 99), (5, 120, 150, 99), (6, 120, 150, 99))], ("2001-05-05", 7, 1, 1, 120, 150, 99)),
     web_returns=rows("wr", "order_number item_sk refunded_cdemo_sk returning_cdemo_sk refunded_addr_sk reason_sk refunded_cash fee", (1, 1, 3, 4, 3, 1, 10, 1), (2, 1, 3, 3, 3, 1, 20, 3), *[(n, 1, a, b, h, 2, 99, 99) for n, a, b, h in ((3, 3, 3, 3), (4, 3, 3, 3), (5, 3, 1, 3), (6, 3, 3, 1), (7, 3, 3, 3))]))

# A sale of 10 with a profit of 4 came back for 3 at a loss of 1. Promotion 2 was on television; item 2 costs no more than 50.
LEDGER = (10, 3, 3)


@pytest.fixture(scope="module")
def calendar(spark, sf001):
    return spark.read.parquet(f"{sf001}/date_dim.parquet").cache()


@pytest.mark.parametrize("name", CASES)
def test_answer(spark, calendar, name):
    report, tables, expected = CASES[name]
    t = made_tables(spark, calendar, **tables)
    for dimension, (columns, values) in DIMENSIONS.items():
        t.put(dimension, spark.createDataFrame(values, columns))
    assert [tuple(map(plain, r)) for r in report(spark, t).collect()] == [tuple(map(plain, r)) for r in expected]
