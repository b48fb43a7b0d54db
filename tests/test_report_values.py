"""Answers of the reports on small tables written for the test.

Each case holds rows that its report must keep, rows that each of its filters must
remove, keys that are missing, and a repeated line. Expected answers follow from what
the report promises, not from its code.
"""

from __future__ import annotations

import pytest

from tables_by_hand import made_tables, plain, rows
from tillroll.plans import chains, channels, hierarchy, ledgers, orders, peers, periods, scans, star


def month_lines(year: int) -> list[dict]:
    """Store lines around November: item 1 sells for 20 in it, item 2 for 7; the rest must not count."""
    return rows("ss", "sold_date_sk item_sk ext_sales_price", (f"{year}-11-01", 1, 10), (f"{year}-11-30", 1, 5), (f"{year}-11-30", 1, 5), (f"{year}-12-01", 1, 99),
                (f"{year - 1}-11-15", 1, 99), (f"{year}-11-10", 2, 7), (f"{year}-11-10", 3, 100), (f"{year}-11-10", None, 50), (None, 1, 50))


def managed(manager: int) -> list[dict]:
    return rows("i", "item_sk manager_id brand_id brand category_id category manufact_id manufact", (1, manager, 11, "b1", 3, "Home", 5, "m5"),
                (2, manager, 12, "b2", None, None, 6, "m6"), (3, manager + 1, 13, "b3", 3, "Home", 5, "m5"))


PEOPLE = rows("c", "customer_sk customer_id current_addr_sk first_name last_name preferred_cust_flag birth_country", (1, "C1", 1, "Ann", "Ash", "Y", "UNITED STATES"),
              (2, "C2", 2, "Bob", "Bay", "N", "UNITED STATES"), (3, "C3", 3, "Cy", "Cole", "Y", None), (4, "C4", None, "Di", "Dorn", None, "UNITED STATES"))
HOMES = rows("ca", "address_sk state zip city county country", (1, "GA", "85669", "Elm", "East", "United States"), (2, "TN", "12345-6789", "Oak", "West", "United States"),
             (3, None, None, "Fir", None, None))

CASES = {}


def case(report, expected: list[tuple], **tables):
    CASES[report.__name__] = (report, tables, expected)


case(star.category_month_sales, [(2000, 3, "Home", 20), (2000, None, None, 7)], store_sales=month_lines(2000), item=managed(1))
case(star.brand_month_sales, [(2000, 11, "b1", 20), (2000, 12, "b2", 7)], store_sales=month_lines(2000), item=managed(1))
case(star.manager_brand_sales, [(11, "b1", 20), (12, "b2", 7)], store_sales=month_lines(1999), item=managed(28))

# The store's ZIP is customer 2's; customer 3 has none and customer 4 no address.
case(star.out_of_zip_brand_sales, [(11, "b1", 5, "m5", 30)],
     store_sales=rows("ss", "sold_date_sk item_sk customer_sk store_sk ext_sales_price", ("1998-11-02", 1, 1, 1, 10), ("1998-11-02", 1, 1, 1, 10), ("1998-11-03", 1, 1, 1, 10),
                      ("1998-11-02", 1, 2, 1, 99), ("1998-11-02", 1, 3, 1, 99), ("1998-11-02", 1, 4, 1, 99), ("1998-11-02", 1, 1, None, 99), ("1998-10-31", 1, 1, 1, 99), ("1998-11-02", 3, 1, 1, 99)),
     item=managed(8), shopper=PEOPLE, customer_address=HOMES, store=rows("s", "store_sk zip", (1, "12345")))

MEALS = "sold_date_sk sold_time_sk item_sk ext_sales_price"
case(star.mealtime_brand_sales, [(11, "b1", 17, 1, 8), (11, "b1", 6, 0, 6), (12, "b2", 8, 59, 4)],
     store_sales=rows("ss", MEALS, ("1999-11-01", 21_600, 1, 2), ("1999-11-01", 21_659, 1, 2), ("1999-11-01", 21_599, 1, 99), ("1999-11-01", 32_400, 1, 99), ("1999-11-01", None, 1, 99)),
     catalog_sales=rows("cs", MEALS, ("1999-11-30", 21_600, 1, 2), ("1999-11-30", 61_260, 1, 8), ("1999-12-01", 61_260, 1, 99), ("1999-11-01", 72_000, 1, 99)),
     web_sales=rows("ws", MEALS, ("1999-11-02", 32_399, 2, 4), ("1999-11-02", 32_399, 3, 99)), item=managed(1))

case(star.null_key_sales, [("catalog", None, 2001, 2, "Home", 1, None), ("store", None, 2000, 1, None, 1, 4), ("store", None, 2000, 1, "Home", 2, 6), ("web", None, 1999, 4, "Home", 1, 5)],
     store_sales=rows("ss", "sold_date_sk item_sk store_sk ext_sales_price", ("2000-01-05", 1, None, 3), ("2000-01-05", 1, None, 3), ("2000-03-31", 2, None, 4), ("2000-01-05", 1, 1, 99), (None, 1, None, 99)),
     web_sales=rows("ws", "sold_date_sk item_sk ship_customer_sk ext_sales_price", ("1999-12-31", 1, None, 5), ("1999-12-31", 9, None, 99), ("1999-12-31", 1, 3, 99)),
     catalog_sales=rows("cs", "sold_date_sk item_sk ship_addr_sk ext_sales_price", ("2001-04-01", 1, None, None), ("2001-04-01", 1, 2, 99)), item=managed(1))

# Listed ZIP and state GA; a line over 500; a small line elsewhere; customer 4 has no address.
case(star.catalog_sales_by_zip, [(None, 501), ("12345-6789", 600), ("85669", 20)],
     catalog_sales=rows("cs", "sold_date_sk bill_customer_sk sales_price", ("2001-04-01", 1, 10), ("2001-04-01", 1, 10), ("2001-06-30", 2, 600), ("2001-06-30", 2, 500), ("2001-05-05", 3, 501),
                        ("2001-05-05", 4, 900), ("2001-05-05", None, 900), ("2001-07-01", 1, 900), ("2000-05-05", 1, 900)), shopper=PEOPLE, customer_address=HOMES)

# Item 2 is listed; item 40 is another version of it; item 41 is not.
case(star.web_sales_by_zip_or_item, [("12345-6789", "Oak", 7), ("85669", "Elm", 12)],
     web_sales=rows("ws", "sold_date_sk item_sk bill_customer_sk sales_price", ("2001-05-01", 41, 1, 6), ("2001-05-01", 41, 1, 6), ("2001-05-01", 40, 2, 7), ("2001-05-01", 41, 2, 99), ("2001-08-01", 40, 2, 99),
                    ("2001-05-01", None, 1, 99), ("2001-05-01", 40, 4, 99)),
     item=rows("i", "item_sk item_id", (2, "A"), (40, "A"), (41, "B")), shopper=PEOPLE, customer_address=HOMES)

# Mean price of Home is 10: only item 1 costs over 12. Ten lines go to GA, nine to TN.
case(peers.premium_buyers_by_state, [("GA", 10)],
     store_sales=rows("ss", "sold_date_sk item_sk customer_sk", *[("2001-01-31", 1, 1)] * 10, *[("2001-01-01", 1, 2)] * 9, ("2001-02-01", 1, 2), ("2001-01-01", 2, 2), ("2001-01-01", 4, 2), ("2001-01-01", 1, None)),
     item=rows("i", "item_sk category current_price", (1, "Home", 13), (2, "Home", 12), (3, "Home", 5), (4, None, 500)), shopper=PEOPLE, customer_address=HOMES)

# Means: item 1 (10 + 10 + 40) / 3 = 20, so 40 is above 26; item 2 has no line above its mean; item 3 has another maker.
DISCOUNTS = ((1, 10), (1, 10), (1, 40), (2, 7), (2, 7), (3, 1), (3, 50), (1, None))
case(peers.excess_discount_web, [(40,)],
     web_sales=rows("ws", "sold_date_sk item_sk ext_discount_amt", *[("2000-04-26", i, d) for i, d in DISCOUNTS], ("2000-01-26", 1, 900), ("2000-04-27", 1, 900), (None, 1, 900)),
     item=rows("i", "item_sk manufact_id", (1, 350), (2, 350), (3, 351)))

SHARED = rows("i", "item_sk item_id item_desc category class current_price", (1, "A", "a", "Books", "x", 1), (2, "B", "b", "Home", "x", 2), (3, "C", "c", "Sports", "y", 3), (4, "D", "d", "Music", "x", 4))
REVENUE = (("1999-02-22", 1, 10), ("1999-03-24", 1, 20), ("1999-03-24", 1, 20), ("1999-03-01", 2, 150), ("1999-03-01", 3, 0), ("1999-03-01", 4, 999), ("1999-02-21", 1, 999), ("1999-03-25", 1, 999), (None, 1, 999), ("1999-03-01", None, 9))
SHARES = [("A", "a", "Books", "x", 1, 50, 25), ("B", "b", "Home", "x", 2, 150, 75), ("C", "c", "Sports", "y", 3, 0, None)]
case(peers.class_revenue_share_web, SHARES, web_sales=rows("ws", "sold_date_sk item_sk ext_sales_price", *REVENUE), item=SHARED)
case(peers.class_revenue_share_catalog, SHARES, catalog_sales=rows("cs", "sold_date_sk item_sk ext_sales_price", *REVENUE), item=SHARED)
case(peers.class_revenue_share_store, [x[1:] for x in SHARES], store_sales=rows("ss", "sold_date_sk item_sk ext_sales_price", *REVENUE), item=SHARED)

# In GA, customers returned 100, 10 and 10: the mean is 40. Customer 2 lives elsewhere; in TN a single total is its own mean.
BACK = (("2002-06-01", 1, 1, 50), ("2002-06-01", 1, 1, 50), ("2002-07-01", 3, 1, 10), ("2002-07-01", None, 1, 10), ("2001-07-01", 3, 1, 999), ("2002-07-01", 1, 2, 70), ("2002-07-01", 1, 3, 999), ("2002-07-01", 1, None, 999))
case(peers.high_returners_web, [("C1", None, "Ann", "Ash", "Y", None, None, None, "UNITED STATES", None, None, None, 100)],
     web_returns=rows("wr", "returned_date_sk returning_customer_sk returning_addr_sk return_amt", *BACK), shopper=PEOPLE, customer_address=HOMES)
case(peers.high_returners_catalog, [("C1", None, "Ann", "Ash", None, None, None, None, "Elm", "East", "GA", "85669", "United States", None, None, 100)],
     catalog_returns=rows("cr", "returned_date_sk returning_customer_sk returning_addr_sk return_amt_inc_tax", *[(d.replace("2002", "2000") if d else d, *r) for d, *r in BACK]),
     shopper=PEOPLE, customer_address=HOMES)

# Store 1 earns 200, 18 and 10 with its items: a tenth of the mean is 7.6; store 2 earns 100, 5 and 0.
case(peers.slow_items_by_store, [("two", "c", 0, 3, None, None)],
     store_sales=rows("ss", "sold_date_sk store_sk item_sk sales_price", ("1998-01-01", 1, 1, 100), ("1998-12-31", 1, 1, 100), ("1998-05-05", 1, 2, 9), ("1998-05-05", 1, 2, 9), ("1998-05-05", 1, 3, 10),
                      ("1998-05-05", 2, 1, 100), ("1998-05-05", 2, 2, 5), ("1998-05-05", 2, 3, 0), ("1999-01-01", 1, 1, 90_000), ("1998-05-05", None, 3, 0)),
     store=rows("s", "store_sk store_name", (1, "one"), (2, "two")), item=rows("i", "item_sk item_desc current_price", (1, "a", 1), (2, "b", 2), (3, "c", 3)))

# Two addresses lie at the store's ZIP in customer 1's country, so its line counts twice. Only returned lines of market 8 count.
SPENT = rows("ss", "ticket_number item_sk customer_sk store_sk net_paid", (1, 1, 1, 1, 30), (1, 2, 1, 1, 40), (2, 1, 1, 1, 99), (3, 1, 1, 2, 99), (4, 1, 3, 1, 99), (5, 1, None, 1, 99))
RETURNED = rows("sr", "ticket_number item_sk", (1, 1), (1, 2), (3, 1), (4, 1), (5, 1))
PLACES = {"shopper": PEOPLE, "store": rows("s", "store_sk store_name market_id zip", (1, "one", 8, "85669"), (2, "two", 7, "85669")), "store_sales": SPENT, "store_returns": RETURNED,
          "item": rows("i", "item_sk color", (1, "pale"), (2, "chiffon")), "customer_address": [*HOMES, *rows("ca", "address_sk state zip country", (9, "GA", "85669", "United States"), (10, "GA", "85669", "Peru"))]}
case(peers.returned_color_spend_a, [("Ash", "Ann", "one", 60)], **PLACES)
case(peers.returned_color_spend_b, [("Ash", "Ann", "one", 80)], **PLACES)

# East: web doubles and doubles again, the store stands still. West: the store grows as fast. A quarter is missing at Oak's neighbour.
QUARTERS = [(f"2000-{m:02d}-15", a, p) for a, prices in ((1, (10, 20, 40)), (2, (10, 20, 40)), (3, (1, 2, 4))) for m, p in zip((1, 4, 7), prices)]
case(periods.county_quarter_growth, [("East", 2000, 2, 1, 2, 1)],
     web_sales=rows("ws", "sold_date_sk bill_addr_sk ext_sales_price", *QUARTERS, ("1999-04-15", 1, 999), ("2000-04-15", None, 999)),
     store_sales=rows("ss", "sold_date_sk addr_sk ext_sales_price", *[(f"2000-{m:02d}-15", 1, p) for m, p in ((1, 5), (4, 5), (7, 2), (8, 3))], *QUARTERS[3:]), customer_address=HOMES)

# 2000-01-02 is a Sunday.
case(scans.store_weekday_sales, [("one", "S1", 6, None, None, None, None, None, 4)],
     store_sales=rows("ss", "sold_date_sk store_sk sales_price", ("2000-01-02", 1, 3), ("2000-01-02", 1, 3), ("2000-01-08", 1, 4), ("2000-01-02", 2, 99), ("1999-12-31", 1, 99), ("2000-01-02", None, 99)),
     store=rows("s", "store_sk store_id store_name gmt_offset", (1, "S1", "one", -5), (2, "S2", "two", -6)))

# Returned 0, 30, 31, 61, 91, 120, 121 and 212 days later; then a missing, another and an undated buyer.
SOLD = [(f"2001-{m:02d}-{d:02d}", n) for n, (m, d) in enumerate([(8, 1), (7, 2), (7, 1), (6, 1), (5, 2), (4, 3), (4, 2), (1, 1)])]
case(scans.return_lag_buckets, [("one", *[None] * 9, 2, 1, 1, 2, 2)],
     store_sales=rows("ss", "sold_date_sk ticket_number item_sk customer_sk store_sk", *[(d, n, 1, 1, 1) for d, n in SOLD], ("2001-07-31", 20, 1, None, 1), ("2001-07-31", 21, 1, 2, 1), (None, 22, 1, 1, 1)),
     store_returns=rows("sr", "returned_date_sk ticket_number item_sk customer_sk", *[("2001-08-01", n, 1, 1) for _, n in SOLD], *[("2001-08-02", n, 1, 1) for n in (20, 21, 22)], ("2001-09-01", 0, 1, 1)),
     store=rows("s", "store_sk store_name", (1, "one")))

# Shipped 30, 31, 31, 60, 61, 120, 121 and 181 days later; one sale has no date.
LAGS = [(d, "2000-06-30") for d in ("2000-05-31", "2000-05-30", "2000-05-30", "2000-05-01", "2000-04-30", "2000-03-02", "2000-03-01", "2000-01-01", None)]
case(scans.ship_lag_buckets_web, [(1, 2, 3, 1, 3, 1, 1, 2)],
     web_sales=rows("ws", "sold_date_sk ship_date_sk warehouse_sk ship_mode_sk web_site_sk", *[(*x, 1, 2, 3) for x in LAGS], ("1999-12-01", "1999-12-31", 1, 2, 3), ("2000-05-05", "2000-06-30", None, 2, 3), ("2000-05-05", None, 1, 2, 3)))
case(scans.ship_lag_buckets_catalog, [(1, 2, 3, 1, 3, 1, 1, 2)],
     catalog_sales=rows("cs", "sold_date_sk ship_date_sk warehouse_sk ship_mode_sk call_center_sk", *[(*x, 1, 2, 3) for x in LAGS], ("2000-12-01", "2001-01-01", 1, 2, 3), ("2000-05-05", "2000-06-30", 1, 2, None)))

case(scans.half_hour_store_traffic, [(2, 1, 0, 0, 0, 0, 0, 2)],
     store_sales=rows("ss", "sold_time_sk store_sk", (30_600, 1), (32_399, 1), (32_400, 1), (43_200, 1), (44_999, 1), (45_000, 1), (30_599, 1), (None, 1), (30_600, 9), (30_600, None)), store=rows("s", "store_sk", (1,)))

case(scans.quantity_band_switch, [(3, 5, None, None, 8)],
     store_sales=rows("ss", "quantity net_paid ext_discount_amt", (1, 2, 99), (20, 4, 99), (20, None, 99), (21, 5, 99), (100, 8, 99), (None, 99, 99), (101, 99, 99)))

# Growth from 2001 to 2002. C1: catalog triples, the others double. C2: the store grows as fast. C3: nothing bought by catalog in 2001.
GROWTH = "sold_date_sk {} ext_list_price ext_wholesale_cost ext_discount_amt ext_sales_price"
worth = lambda day, who, total: (day, who, total, 0, 0, total)
case(periods.catalog_growth_leaders, [("C1", "Ann", "Ash", "Y")], shopper=PEOPLE,
     store_sales=rows("ss", GROWTH.format("customer_sk"), *[worth(f"{y}-05-05", c, n) for c, a, b in ((1, 5, 10), (2, 5, 15), (3, 5, 5)) for y, n in ((2001, a), (2002, b))]),
     web_sales=rows("ws", GROWTH.format("bill_customer_sk"), *[worth(f"{y}-05-05", c, n) for c in (1, 2, 3) for y, n in ((2001, 5), (2002, 10))]),
     catalog_sales=rows("cs", GROWTH.format("bill_customer_sk"), *[worth(*x) for x in (("2001-01-01", 1, 4), ("2002-12-31", 1, 6), ("2002-12-31", 1, 6), ("2003-01-01", 2, 900), ("2001-01-01", 2, 4), ("2002-01-01", 2, 12), ("2002-01-01", 3, 9), ("2002-01-01", None, 9))]))
case(periods.web_growth_leaders_list, [("C1", "Ann", "Ash", "Y")], shopper=PEOPLE,
     store_sales=rows("ss", "sold_date_sk customer_sk ext_list_price ext_discount_amt", *[(f"{y}-05-05", c, n + 1, 1) for c in (1, 2, 3) for y, n in ((2001, 5), (2002, 10))]),
     web_sales=rows("ws", "sold_date_sk bill_customer_sk ext_list_price ext_discount_amt", ("2001-03-03", 1, 6, 2), ("2002-03-03", 1, 12, 3), ("2001-03-03", 2, 6, 2), ("2002-03-03", 2, 8, 0), ("2003-01-01", 2, 900, 0), ("2002-03-03", 3, 9, 0)))


def one_zone(day: str, after: str) -> dict:
    """Item 1 sells for 26 over all channels at an address five hours behind; item 3, other places and later days must not count."""
    columns = "sold_date_sk item_sk {} ext_sales_price"
    return {"store_sales": rows("ss", columns.format("addr_sk"), (day, 1, 1, 10), (day, 1, 1, 10), (day, 1, 2, 99), (day, 3, 1, 99), (after, 1, 1, 99), (day, 1, None, 99)),
            "catalog_sales": rows("cs", columns.format("bill_addr_sk"), (day, 1, 1, 5), (after, 1, 1, 99)), "web_sales": rows("ws", columns.format("bill_addr_sk"), (day, 1, 1, 1), (None, 1, 1, 99)),
            "customer_address": rows("ca", "address_sk gmt_offset", (1, -5), (2, -6))}


VERSIONS = "item_sk item_id manufact_id category color"
case(channels.manufacturer_sales_all_channels, [(7, 26)], item=rows("i", VERSIONS, (1, "A", 7, "Home", "red"), (2, "B", 7, "Electronics", "red"), (3, "C", 8, "Home", "red")), **one_zone("1998-05-31", "1998-06-01"))
case(channels.color_sales_all_channels, [("A", 26)], item=rows("i", VERSIONS, (1, "A", 7, "Home", "red"), (2, "A", 7, "Home", "slate"), (3, "C", 8, "Home", None)), **one_zone("2001-02-01", "2001-03-01"))
case(channels.category_sales_all_channels, [("A", 26)], item=rows("i", VERSIONS, (1, "A", 7, None, "red"), (2, "A", 7, "Music", "red"), (3, "C", 8, "Home", "red")), **one_zone("1998-09-30", "1998-10-01"))


def stocked(maker: int, price: int, first: str, last: str, late: str) -> dict:
    """Only item 1 has the price, the maker, a moderate stock in the days asked for, and a sale."""
    return {"item": rows("i", "item_sk item_id item_desc current_price manufact_id", (1, "A", "a", price, maker), (2, "B", "b", price + 31, maker), (3, "C", "c", price, 1), (4, "D", "d", price, maker), (5, "E", "e", price, maker)),
            "inventory": rows("inv", "date_sk item_sk warehouse_sk quantity_on_hand", (first, 1, 1, 100), (last, 1, 1, 500), *[(first, k, 1, 300) for k in (2, 3, 5)], (first, 4, 1, 99), (last, 4, 1, 501), (late, 4, 1, 300), (first, 4, 2, None))}


case(ledgers.stocked_items_catalog, [("A", "a", 68)], catalog_sales=rows("cs", "item_sk", (1,), (1,), (2,), (3,), (4,), (None,)), **stocked(677, 68, "2000-02-01", "2000-04-01", "2000-04-02"))
case(ledgers.stocked_items_store, [("A", "a", 62)], store_sales=rows("ss", "item_sk", (1,), (1,), (2,), (3,), (4,), (None,)), **stocked(129, 62, "2000-05-25", "2000-07-24", "2000-07-25"))

# Item 1: 0, 0, 0, 100 varies by twice its mean of 25, then 0, 0, 90 by 1.73 times 30. Item 2 varies by 1.41 times its mean in both months.
case(ledgers.very_volatile_inventory, [(1, 1, 1, 25, 2, 1, 1, 2, 30, 3**0.5)], item=rows("i", "item_sk", (1,), (2,)),
     inventory=rows("inv", "date_sk item_sk warehouse_sk quantity_on_hand", *[(f"2001-01-{d:02d}", 1, 1, q) for d, q in ((4, 0), (11, 0), (18, 0), (25, 100))], *[(f"2001-02-{d:02d}", 1, 1, q) for d, q in ((1, 0), (8, 0), (15, 90), (22, None))],
                    *[(f"2001-{m}-{d}", 2, 1, q) for m in ("01", "02") for d, q in (("08", 0), ("15", 60))], ("2000-01-06", 1, 1, 9000)))

# Two returns of order 2 make two rows: 5 - 1 and 5 - 2.
case(scans.net_sales_before_after, [(1, "A", 17, 21)], item=rows("i", "item_sk item_id current_price", (1, "A", 0.99), (2, "B", 1.5)),
     catalog_sales=rows("cs", "sold_date_sk order_number item_sk warehouse_sk sales_price", ("2000-02-10", 1, 1, 1, 10), ("2000-03-10", 2, 1, 1, 5), ("2000-03-11", 3, 1, 1, 20), ("2000-04-10", 4, 1, 1, 1), ("2000-02-09", 5, 1, 1, 99),
                        ("2000-04-11", 6, 1, 1, 99), ("2000-03-11", 7, 1, None, 99), ("2000-03-11", 8, 2, 1, 99)),
     catalog_returns=rows("cr", "order_number item_sk refunded_cash", (2, 1, 1), (2, 1, 2), (3, 1, None), (4, 2, 50)))

# Maker "m" also makes an item that fits a profile; the item without a maker's name fits one itself, which doesn't count.
case(ledgers.products_of_matching_makers, [("one",)],
     item=rows("i", "item_sk product_name manufact_id manufact category color units size", (1, "one", 738, "m", "Home", None, None, None), (2, "two", 1, "m", "Women", "powder", "Ounce", "medium"), (3, "three", 778, "n", "Women", "powder", "Ounce", "large"),
               (4, "four", 778, None, "Women", "powder", "Ounce", "medium"), (5, "five", 779, "m", None, None, None, None), (6, "one", 778, "m", None, None, None, None)))

# Customer 1 has two stores at home, so 60 counts twice; customer 2 has one; customer 3 none.
case(chains.revenue_segments, [(0, 1, 0), (2, 1, 100)], shopper=PEOPLE, customer_address=HOMES, store=rows("s", "store_sk county state", (1, "East", "GA"), (2, "East", "GA"), (3, "West", "TN"), (4, "West", "GA")),
     item=rows("i", "item_sk category class", (1, "Women", "maternity"), (2, "Women", "pants")), web_sales=rows("ws", "sold_date_sk item_sk bill_customer_sk", ("1998-12-31", 1, 1), ("1998-12-31", 1, 3)),
     catalog_sales=rows("cs", "sold_date_sk item_sk bill_customer_sk", ("1998-12-01", 1, 1), ("1998-12-01", 1, 2), ("1998-12-01", 2, 4)),
     store_sales=rows("ss", "sold_date_sk customer_sk ext_sales_price", ("1999-01-01", 1, 30), ("1999-03-31", 1, 30), ("1999-02-02", 2, 49.99), ("1999-04-01", 2, 99), ("1998-12-31", 2, 99), ("1999-02-02", 3, 99), ("1999-02-02", 4, 99)))

# 110 is within a tenth of 100, 111 is not. The week runs from Sunday the 2nd to Saturday the 8th.
WEEK = [("2000-01-02", 1, 60), ("2000-01-08", 1, 40), ("2000-01-03", 2, 100), ("2000-01-09", 1, 99), ("2000-01-01", 1, 99)]
case(chains.balanced_channel_items, [("A", 100, 1e4 / 930, 110, 1.1e4 / 930, 100, 1e4 / 930, 310 / 3)], item=rows("i", "item_sk item_id", (1, "A"), (2, "B"), (3, "A")), store_sales=rows("ss", "sold_date_sk item_sk ext_sales_price", *WEEK),
     web_sales=rows("ws", "sold_date_sk item_sk ext_sales_price", *WEEK), catalog_sales=rows("cs", "sold_date_sk item_sk ext_sales_price", ("2000-01-05", 1, 55), ("2000-01-05", 3, 55), ("2000-01-05", 2, 111)))

case(hierarchy.profit_geo_hierarchy, [(35, None, None, 2, 1), (30, "TN", None, 1, 1), (5, "GA", None, 1, 2), (5, "GA", "c", 0, 1), (20, "TN", "b", 0, 1), (10, "TN", "a", 0, 2)],
     store=rows("s", "store_sk state county", (1, "TN", "a"), (2, "TN", "b"), (3, "GA", "c"), (4, None, "d")),
     store_sales=rows("ss", "sold_date_sk store_sk net_profit", ("2000-01-01", 1, 10), ("2000-12-31", 2, 10), ("2000-12-31", 2, 10), ("2000-06-01", 3, 5), ("2000-06-01", 4, 99), ("2001-01-01", 1, 99), ("2000-06-01", None, 99)))
case(hierarchy.web_paid_hierarchy, [(35, None, None, 2, 1), (30, "X", None, 1, 1), (5, "Y", None, 1, 2), (20, "X", "b", 0, 1), (10, "X", "a", 0, 2), (5, "Y", "c", 0, 1)], item=rows("i", "item_sk category class", (1, "X", "a"), (2, "X", "b"), (3, "Y", "c")),
     web_sales=rows("ws", "sold_date_sk item_sk net_paid", ("2000-01-01", 1, 10), ("2000-12-31", 2, 20), ("2000-06-01", 3, 5), ("1999-12-31", 1, 99), (None, 1, 99), ("2000-06-01", 9, 99)))
case(hierarchy.inventory_product_rollup, [(*("p", "b", "c", "k")[:n], *[None] * (4 - n), 1) for n in range(5)], item=rows("i", "item_sk product_name brand class category", (1, "p", "b", "c", "k")),
     inventory=rows("inv", "date_sk item_sk warehouse_sk quantity_on_hand", ("2000-01-06", 1, 1, 1), ("2000-12-28", 1, 1, 2), ("2000-01-06", 1, 2, None), ("2001-01-04", 1, 1, 99), ("2000-01-06", 2, 1, 99)))
PARTS = ("C", "k", "b", "p", 2000, 4, 11, "S1")
case(hierarchy.top_rollup_cells, [(*PARTS[:n], *[None] * (8 - n), 6, 1) for n in range(9)], item=rows("i", "item_sk category class brand product_name", (1, "C", "k", "b", "p")), store=rows("s", "store_sk store_id", (1, "S1")),
     store_sales=rows("ss", "sold_date_sk item_sk store_sk sales_price quantity", ("2000-11-11", 1, 1, 2, 3), ("2000-11-11", 1, 1, None, 3), ("2001-01-01", 1, 1, 99, 9), ("2000-11-11", 1, None, 99, 9)))

case(chains.return_mix_by_channel, [("A", 6, 100 / 3, 0, 0, 0, 0, 2)], item=rows("i", "item_sk item_id", (1, "A"), (2, "B")),
     store_returns=rows("sr", "returned_date_sk item_sk return_quantity", ("2000-06-25", 1, 3), ("2000-11-18", 1, 3), ("2000-07-02", 1, 99), ("2000-06-30", 2, 5)), catalog_returns=rows("cr", "returned_date_sk item_sk return_quantity", ("2000-09-27", 1, 0), ("2000-09-27", 2, 1)),
     web_returns=rows("wr", "returned_date_sk item_sk return_quantity", ("2000-09-24", 1, 0), ("2000-09-23", 2, 1)))

case(orders.sales_net_of_returns, [(None, 3), (1, 15)], store_sales=rows("ss", "ticket_number item_sk customer_sk quantity sales_price", (1, 1, 1, 5, 2), (1, 1, 1, 5, 2), (2, 1, 1, 1, 3), (3, 1, None, 4, 1), (4, 1, 1, 99, 1), (5, 1, 1, 99, 1)),
     store_returns=rows("sr", "ticket_number item_sk reason_sk return_quantity", (1, 1, 28, 2), (2, 1, 28, None), (3, 1, 28, 1), (4, 1, 27, 1), (5, 2, 28, 1), (5, 1, None, 1)))

LOYAL = "sold_date_sk {} item_sk {} quantity wholesale_cost sales_price"
case(chains.store_loyalty_ratio, [(2000, 1, 1, 3, 10, 4, 6, 3, 1, 1)], store_sales=rows("ss", LOYAL.format("ticket_number", "customer_sk"), ("2000-01-01", 1, 1, 1, 5, 2, 3), ("2000-01-01", 1, 1, 1, 5, 2, 3), ("2000-05-05", 2, 1, 1, 90, 9, 9), ("2000-05-05", 3, 2, 1, 9, 9, 9), ("1999-05-05", 4, 1, 1, 9, 9, 9)),
     store_returns=rows("sr", "ticket_number item_sk", (2, 1)), web_sales=rows("ws", LOYAL.format("order_number", "bill_customer_sk"), ("2000-12-31", 1, 1, 1, 3, 1, 1), ("2000-12-31", 2, 1, 1, 9, 9, 9)), web_returns=rows("wr", "order_number item_sk", (2, 1)),
     catalog_sales=rows("cs", LOYAL.format("order_number", "bill_customer_sk"), ("1999-12-31", 1, 1, 1, 9, 9, 9), ("2000-12-31", 2, 1, None, 9, 9, 9)))

# One sale and return, bought again twice: both store figures count twice.
case(chains.rebuy_quantities, [("A", "a", "S1", "one", 6, 4, 9)], item=rows("i", "item_sk item_id item_desc", (1, "A", "a")), store=rows("s", "store_sk store_id store_name", (1, "S1", "one")),
     store_sales=rows("ss", "sold_date_sk ticket_number item_sk customer_sk store_sk quantity", ("1999-09-30", 1, 1, 1, 1, 3), ("1999-09-01", 2, 1, 1, 1, 99), ("1999-09-01", 3, 1, 2, 1, 99), ("1999-10-01", 4, 1, 1, 1, 99)),
     store_returns=rows("sr", "returned_date_sk ticket_number item_sk customer_sk return_quantity", ("1999-12-31", 1, 1, 1, 2), ("2000-01-01", 2, 1, 1, 99), ("1999-10-10", 3, 1, 1, 99), ("1999-10-10", 4, 1, 1, 99)),
     catalog_sales=rows("cs", "sold_date_sk item_sk bill_customer_sk quantity", ("1999-01-01", 1, 1, 4), ("2001-12-31", 1, 1, 5), ("2002-01-01", 1, 1, 99), ("2000-01-01", 2, 1, 99), ("2000-01-01", 1, 2, 99)))

# Item 1 sold five times on one day and item 2 four times. Customer 1 spent 500, customer 2 400, an unknown one most of all.
BEST = {"shopper": PEOPLE, "item": rows("i", "item_sk item_desc", (1, "a"), (2, "b")),
        "store_sales": rows("ss", "sold_date_sk item_sk customer_sk quantity sales_price", *[("2000-05-05", 1, 1, 1, 100)] * 5, *[("2000-05-05", 2, 2, 1, 100)] * 4, ("2001-05-05", 2, None, 9, 900), ("2001-05-05", 2, 77, 9, 900)),
        "catalog_sales": rows("cs", "sold_date_sk item_sk bill_customer_sk quantity list_price", ("2000-02-01", 1, 1, 2, 10), ("2000-02-01", 2, 1, 9, 99), ("2000-02-01", 1, 2, 9, 99), ("2000-03-01", 1, 1, 9, 99)),
        "web_sales": rows("ws", "sold_date_sk item_sk bill_customer_sk quantity list_price", ("2000-02-29", 1, 1, 3, 10), ("2000-02-29", 1, 1, 3, 10), ("2000-02-29", 1, None, 9, 99))}
case(chains.best_customer_frequent_sales, [(80,)], **BEST)
case(chains.best_customer_frequent_detail, [("Ash", "Ann", 20), ("Ash", "Ann", 60)], **BEST)

# Order 1 left two warehouses. Order 2 left one, order 3 came back, order 4 went elsewhere, order 5 has no call center.
case(orders.split_orders_kept_catalog, [(1, 11, 3)], customer_address=HOMES, catalog_returns=rows("cr", "order_number item_sk", (3, 9)),
     catalog_sales=rows("cs", "ship_date_sk order_number item_sk warehouse_sk ship_addr_sk call_center_sk ext_ship_cost net_profit", ("2002-02-01", 1, 1, 1, 1, 1, 5, 1), ("2002-04-02", 1, 2, 2, 1, 1, 6, 2), ("2002-04-03", 1, 3, 2, 1, 1, 99, 99), ("2002-03-01", 1, 4, None, 1, 1, 99, 99),
                        *[("2002-03-01", n, k, w, a, c, 99, 99) for n, ws, a, c in ((2, (1, 1), 1, 1), (3, (1, 2), 1, 1), (4, (1, 2), 2, 1), (5, (1, 2), 1, None)) for k, w in enumerate(ws)]))
case(peers.excess_discount_catalog, [(40,)], item=rows("i", "item_sk manufact_id", (1, 977), (2, 977), (3, 978)), catalog_sales=rows("cs", "sold_date_sk item_sk ext_discount_amt", *[("2000-01-27", i, d) for i, d in DISCOUNTS], ("2000-01-26", 1, 900), ("2000-04-27", 1, 900)))

# The group of item 1 sells in all channels; item 2's does not. Mean line value: (100 + 90 + 1 + 1 + 8) / 5 = 40.
GROUPS = {"item": rows("i", "item_sk brand_id class_id category_id", (1, 1, 2, 3), (2, 9, 9, 9)), "catalog_sales": rows("cs", "sold_date_sk item_sk quantity list_price", ("1999-01-01", 1, 1, 1), ("2002-01-01", 1, 9, 999)),
          "web_sales": rows("ws", "sold_date_sk item_sk quantity list_price", ("2001-12-31", 1, 1, 1), ("2001-12-31", 1, None, 1))}
case(channels.cross_channel_item_rollup, [(*("store", 1, 2, 3)[:n], *[None] * (4 - n), 190, 2) for n in range(5)], **GROUPS,
     store_sales=rows("ss", "sold_date_sk item_sk quantity list_price", ("2001-11-01", 1, 10, 10), ("2001-11-30", 1, 9, 10), ("2001-11-30", 2, 1, 8)))
case(channels.cross_channel_item_yoy, [("store", 1, 2, 3, 100, 1, "store", 1, 2, 3, 90, 1)], **GROUPS,
     store_sales=rows("ss", "sold_date_sk item_sk quantity list_price", ("2000-12-16", 1, 10, 10), ("1999-12-05", 1, 9, 10), ("2000-12-17", 2, 1, 8)))

# Manager 5 and maker 9 vary; manager 6 and maker 8 sell in one month only; item 3 is of a class not asked for.
VARIED = {"item": rows("i", "item_sk category class manager_id manufact_id", (1, "Books", "personal", 5, 9), (2, "Women", "pants", 6, 8), (3, "Books", "pants", 5, 9)), "store": rows("s", "store_sk", (1,)),
          "store_sales": rows("ss", "sold_date_sk item_sk store_sk sales_price", *[(f"2000-{m:02d}-09", 1, 1, p) for m, p in ((1, 10), (2, 10), (3, 20), (4, 40), (7, 50), (7, 50))], ("2000-01-09", 2, 1, 7), ("2000-01-09", 3, 1, 99), ("2001-01-01", 1, 1, 99), ("2000-01-09", 1, None, 99))}


@pytest.fixture(scope="module")
def calendar(spark, sf001):
    return spark.read.parquet(f"{sf001}/date_dim.parquet").cache()


@pytest.mark.parametrize("name", CASES)
def test_answer(spark, calendar, name):
    report, tables, expected = CASES[name]
    options = {"start": "1999-02-22"} if name.startswith("class_revenue") else {}
    found = [tuple(map(plain, r)) for r in report(spark, made_tables(spark, calendar, **tables), **options).collect()]
    assert found == [tuple(map(plain, r)) for r in expected]


def test_weekdays_against_the_year_before(spark, calendar):
    """Sunday 2001-03-04 sold for twice as much as the Sunday 52 weeks later: one row per pair of days of the two weeks."""
    t = made_tables(spark, calendar, store=rows("s", "store_sk store_id store_name", (1, "S1", "one"), (2, "S2", "two")),
                    store_sales=rows("ss", "sold_date_sk store_sk sales_price", ("2001-03-04", 1, 6), ("2001-03-04", 1, 4), ("2002-03-03", 1, 5), ("2001-03-05", 1, 3), ("2002-03-04", 2, 9), ("2002-03-03", None, 9)))
    found = periods.store_weekday_yoy(spark, t).collect()
    assert len(found) == 49 and {(r.s_store_name1, r.s_store_id1, r.sun_ratio, r.mon_ratio, r.sat_ratio) for r in found} == {("one", "S1", 2, None, None)}
