"""Reports that keep rows above or below a multiple of their peers' mean, and
reports of an item's share of its class revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, ordered, top
from tillroll.operators.peers import exact, share_of_group, versus_peer_mean
from tillroll.operators.star import dated, name_totals
from tillroll.sources.tables import Tables, tables


def high_returners_by_store(spark: SparkSession, source: str | Tables, year: int = 2000, state: str = "TN", factor: float = 1.2) -> DataFrame:
    """Customers whose yearly return total at a store of one state exceeds
    ``factor`` times that store's mean customer return total."""
    t = tables(spark, source)
    rets = dated(t["store_returns"], t["date_dim"], "sr_returned_date_sk", F.col("d_year") == year, cal.year_keys(year))
    totals = rets.groupBy(F.col("sr_customer_sk").alias("ctr_customer_sk"), F.col("sr_store_sk").alias("ctr_store_sk")).agg(
        F.sum("sr_return_amt").alias("ctr_total_return"))
    passing = versus_peer_mean(totals, ["ctr_store_sk"], "ctr_total_return", factor)
    stores = t["store"].filter(F.col("s_state") == state).select("s_store_sk")
    shoppers = t["shopper"].select("c_customer_sk", "c_customer_id")
    df = name_totals(passing.join(stores, passing.ctr_store_sk == stores.s_store_sk), shoppers,
                     "ctr_customer_sk", "c_customer_sk").select("c_customer_id")
    return top(conform(df, "c_customer_id string"), ["c_customer_id"])


def premium_buyers_by_state(
    spark: SparkSession, source: str | Tables, year: int = 2001, month: int = 1, factor: float = 1.2, minimum: int = 10,
) -> DataFrame:
    """States (of the buyer's current address) with at least ``minimum`` lines in
    one month of items priced above ``factor`` times their category's mean price."""
    t = tables(spark, source)
    seq = (year - 1900) * 12 + month - 1
    lines = dated(t["store_sales"], t["date_dim"], "ss_sold_date_sk", F.col("d_month_seq") == seq, cal.month_keys(year, month))
    items = t["item"].filter(F.col("i_category").isNotNull() & F.col("i_current_price").isNotNull()).select(
        "i_item_sk", "i_category", "i_current_price")
    premium = versus_peer_mean(items, ["i_category"], "i_current_price", factor).select("i_item_sk")
    shoppers = t["shopper"].select("c_customer_sk", "c_current_addr_sk")
    addrs = t["customer_address"].select("ca_address_sk", "ca_state")
    df = (lines.join(premium, lines.ss_item_sk == premium.i_item_sk)
          .join(shoppers, F.col("ss_customer_sk") == shoppers.c_customer_sk)
          .join(addrs, F.col("c_current_addr_sk") == addrs.ca_address_sk)
          .groupBy(F.col("ca_state").alias("state")).agg(F.count(F.lit(1)).alias("cnt"))
          .filter(F.col("cnt") >= minimum))
    return top(conform(df, "state string, cnt bigint"), ["cnt"])


def _returners_by_state(t: Tables, returns: str, p: str, amount: str, year: int, factor: float):
    rets = dated(t[returns], t["date_dim"], f"{p}_returned_date_sk", F.col("d_year") == year, cal.year_keys(year))
    addrs = t["customer_address"].select("ca_address_sk", "ca_state")
    totals = (rets.join(addrs, F.col(f"{p}_returning_addr_sk") == addrs.ca_address_sk)
              .groupBy(F.col(f"{p}_returning_customer_sk").alias("ctr_customer_sk"), F.col("ca_state").alias("ctr_state"))
              .agg(F.sum(amount).alias("ctr_total_return")))
    return versus_peer_mean(totals, ["ctr_state"], "ctr_total_return", factor)


_CUSTOMER_COLS = ["c_customer_id", "c_salutation", "c_first_name", "c_last_name", "c_preferred_cust_flag",
                  "c_birth_day", "c_birth_month", "c_birth_year", "c_birth_country", "c_login",
                  "c_email_address", "c_last_review_date"]


def high_returners_web(spark: SparkSession, source: str | Tables, year: int = 2002, state: str = "GA", factor: float = 1.2) -> DataFrame:
    """Customers living in one state whose yearly web returns exceed ``factor``
    times the mean return total for their returning address's state."""
    t = tables(spark, source)
    passing = _returners_by_state(t, "web_returns", "wr", "wr_return_amt", year, factor)
    home = t["customer_address"].filter(F.col("ca_state") == state).select(F.col("ca_address_sk").alias("home_sk"))
    shoppers = t["shopper"].select("c_customer_sk", "c_current_addr_sk", *_CUSTOMER_COLS)
    df = (name_totals(passing, shoppers, "ctr_customer_sk", "c_customer_sk")
          .join(home, F.col("c_current_addr_sk") == home.home_sk)
          .select(*_CUSTOMER_COLS, "ctr_total_return"))
    df = conform(df, "c_customer_id string, c_salutation string, c_first_name string, c_last_name string, "
                     "c_preferred_cust_flag string, c_birth_day int, c_birth_month int, c_birth_year int, "
                     "c_birth_country string, c_login string, c_email_address string, c_last_review_date string, "
                     "ctr_total_return decimal(17,2)")
    return top(df, df.columns)

_ADDRESS_COLS = ["ca_street_number", "ca_street_name", "ca_street_type", "ca_suite_number", "ca_city",
                 "ca_county", "ca_state", "ca_zip", "ca_country", "ca_gmt_offset", "ca_location_type"]


def high_returners_catalog(spark: SparkSession, source: str | Tables, year: int = 2000, state: str = "GA", factor: float = 1.2) -> DataFrame:
    """Customers living in one state whose yearly catalog returns (with tax)
    exceed ``factor`` times their returning state's mean, with their address."""
    t = tables(spark, source)
    passing = _returners_by_state(t, "catalog_returns", "cr", "cr_return_amt_inc_tax", year, factor)
    home = t["customer_address"].filter(F.col("ca_state") == state).select("ca_address_sk", *_ADDRESS_COLS)
    shoppers = t["shopper"].select("c_customer_sk", "c_current_addr_sk", "c_customer_id", "c_salutation",
                                   "c_first_name", "c_last_name")
    df = (name_totals(passing, shoppers, "ctr_customer_sk", "c_customer_sk")
          .join(home, F.col("c_current_addr_sk") == home.ca_address_sk))
    df = conform(df, "c_customer_id string, c_salutation string, c_first_name string, c_last_name string, "
                     "ca_street_number string, ca_street_name string, ca_street_type string, ca_suite_number string, "
                     "ca_city string, ca_county string, ca_state string, ca_zip string, ca_country string, "
                     "ca_gmt_offset decimal(5,2), ca_location_type string, ctr_total_return decimal(17,2)")
    return top(df, df.columns)


def _excess_discount(t: Tables, fact: str, p: str, manufacturer_id: int, start: str, days: int, factor: float):
    keys = cal.day_keys(start, days)
    lines = dated(t[fact], t["date_dim"], f"{p}_sold_date_sk", F.col("d_date_sk").between(*keys), keys)
    items = t["item"].filter(F.col("i_manufact_id") == manufacturer_id).select("i_item_sk")
    # Only the manufacturer's items are compared, so only their lines are needed for the means.
    own = lines.join(items, lines[f"{p}_item_sk"] == items.i_item_sk).select(
        F.col(f"{p}_item_sk").alias("item_sk"), F.col(f"{p}_ext_discount_amt").alias("discount"))
    kept = versus_peer_mean(own, ["item_sk"], "discount", factor)
    return kept.agg(F.sum("discount").alias("excess_discount_amount"))


def excess_discount_catalog(spark: SparkSession, source: str | Tables, manufacturer_id: int = 977,
                            start: str = "2000-01-27", days: int = 90, factor: float = 1.3) -> DataFrame:
    """Sum of catalog discounts above ``factor`` times the item's mean discount,
    for one manufacturer's items over ``days + 1`` days."""
    t = tables(spark, source)
    return conform(_excess_discount(t, "catalog_sales", "cs", manufacturer_id, start, days, factor),
                   "excess_discount_amount decimal(17,2)")


def excess_discount_web(spark: SparkSession, source: str | Tables, manufacturer_id: int = 350,
                        start: str = "2000-01-27", days: int = 90, factor: float = 1.3) -> DataFrame:
    """Sum of web discounts above ``factor`` times the item's mean discount,
    for one manufacturer's items over ``days + 1`` days."""
    t = tables(spark, source)
    return conform(_excess_discount(t, "web_sales", "ws", manufacturer_id, start, days, factor),
                   "excess_discount_amount decimal(17,2)")


def slow_items_by_store(spark: SparkSession, source: str | Tables, first_seq: int = 1176, last_seq: int = 1187,
                        fraction: float = 0.1) -> DataFrame:
    """Store-item revenues at most ``fraction`` of the store's mean item revenue
    over a month-sequence range."""
    t = tables(spark, source)
    lines = dated(t["store_sales"], t["date_dim"], "ss_sold_date_sk",
                  F.col("d_month_seq").between(first_seq, last_seq), cal.month_seq_keys(first_seq, last_seq))
    revenue = lines.groupBy("ss_store_sk", "ss_item_sk").agg(F.sum("ss_sales_price").alias("revenue"))
    slow = versus_peer_mean(revenue, ["ss_store_sk"], "revenue", fraction, "<=")
    stores = t["store"].select("s_store_sk", "s_store_name")
    items = t["item"].select("i_item_sk", "i_item_desc", "i_current_price", "i_wholesale_cost", "i_brand")
    df = name_totals(slow.join(stores, slow.ss_store_sk == stores.s_store_sk), items, "ss_item_sk", "i_item_sk")
    df = conform(df, "s_store_name string, i_item_desc string, revenue decimal(17,2), "
                     "i_current_price decimal(7,2), i_wholesale_cost decimal(7,2), i_brand string")
    return top(df, ["s_store_name", "i_item_desc"])


def _returned_color_spend(t: Tables, color: str, market_id: int, fraction: float) -> DataFrame:
    ss = t["store_sales"].select("ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_store_sk", "ss_net_paid")
    sr = t["store_returns"].select("sr_ticket_number", "sr_item_sk")
    items = t["item"].select("i_item_sk", "i_color", "i_current_price", "i_manager_id", "i_units", "i_size")
    stores = t["store"].filter(F.col("s_market_id") == market_id).select("s_store_sk", "s_store_name", "s_state", "s_zip")
    shoppers = t["shopper"].select("c_customer_sk", "c_first_name", "c_last_name", "c_birth_country")
    # Every address with the store's ZIP and the buyer's birth country multiplies the
    # line; counting addresses per (zip, country, state) first keeps the row count flat.
    addrs = (t["customer_address"]
             .groupBy("ca_zip", F.upper("ca_country").alias("ca_country_uc"), "ca_state")
             .agg(F.count(F.lit(1)).alias("n_addr")))
    # Only lines of the market's few stores meet the returns.
    lines = (ss.join(stores, ss.ss_store_sk == stores.s_store_sk)
             .join(sr, (ss.ss_ticket_number == sr.sr_ticket_number) & (ss.ss_item_sk == sr.sr_item_sk))
             .join(items, F.col("ss_item_sk") == items.i_item_sk)
             .join(shoppers, F.col("ss_customer_sk") == shoppers.c_customer_sk))
    lines = lines.join(addrs, (lines.s_zip == addrs.ca_zip) & (lines.c_birth_country == addrs.ca_country_uc))
    groups = (lines.groupBy("c_last_name", "c_first_name", "s_store_name", "ca_state", "s_state", "i_color",
                            "i_current_price", "i_manager_id", "i_units", "i_size")
              .agg(F.sum(F.col("ss_net_paid") * F.col("n_addr")).alias("netpaid")))
    threshold = groups.agg((F.avg("netpaid") * exact(fraction)).alias("threshold"))
    # A condition on colour and amount holds for finished groups only, so the threshold and the
    # colour's spend share them; one on colour alone would have the facts read again for it.
    paid = (groups.filter(F.when(F.col("i_color") == color, F.col("netpaid")).isNotNull())
            .groupBy("c_last_name", "c_first_name", "s_store_name").agg(F.sum("netpaid").alias("paid")))
    df = paid.crossJoin(F.broadcast(threshold)).filter(F.col("paid") > F.col("threshold"))
    return conform(df, "c_last_name string, c_first_name string, s_store_name string, paid decimal(17,2)")


def returned_color_spend_a(spark: SparkSession, source: str | Tables, color: str = "pale", market_id: int = 8,
                           fraction: float = 0.05) -> DataFrame:
    """Net paid per customer and store on returned items of one colour at stores of
    one market, kept when above ``fraction`` of the mean spend group."""
    return _returned_color_spend(tables(spark, source), color, market_id, fraction)


def returned_color_spend_b(spark: SparkSession, source: str | Tables, color: str = "chiffon", market_id: int = 8,
                           fraction: float = 0.05) -> DataFrame:
    """``returned_color_spend_a`` for a second colour."""
    return _returned_color_spend(tables(spark, source), color, market_id, fraction)


# Default categories of the class revenue share reports.
SHARE_CATEGORIES = ("Sports", "Books", "Home")


def _class_revenue(t: Tables, fact: str, p: str, categories, start: str, days: int) -> DataFrame:
    keys = cal.day_keys(start, days)
    lines = dated(t[fact], t["date_dim"], f"{p}_sold_date_sk", F.col("d_date_sk").between(*keys), keys)
    items = t["item"].filter(F.col("i_category").isin(*categories)).select(
        "i_item_sk", "i_item_id", "i_item_desc", "i_category", "i_class", "i_current_price")
    grouped = (lines.join(items, lines[f"{p}_item_sk"] == items.i_item_sk)
               .groupBy("i_item_id", "i_item_desc", "i_category", "i_class", "i_current_price")
               .agg(F.sum(f"{p}_ext_sales_price").alias("itemrevenue")))
    return share_of_group(grouped, ["i_class"], "itemrevenue", "revenueratio")


_SHARE_DDL = ("i_item_id string, i_item_desc string, i_category string, i_class string, "
              "i_current_price decimal(7,2), itemrevenue decimal(17,2), revenueratio double")
_SHARE_ORDER = ["i_category", "i_class", "i_item_id", "i_item_desc", "revenueratio"]


def class_revenue_share_web(spark: SparkSession, source: str | Tables, categories=SHARE_CATEGORIES,
                            start: str = "1999-02-22", days: int = 30) -> DataFrame:
    """Web revenue per item in the given categories over ``days + 1`` days, with
    its percentage of its class's revenue."""
    df = _class_revenue(tables(spark, source), "web_sales", "ws", categories, start, days)
    return top(conform(df, _SHARE_DDL), _SHARE_ORDER)


def class_revenue_share_catalog(spark: SparkSession, source: str | Tables, categories=SHARE_CATEGORIES,
                                start: str = "1999-02-22", days: int = 30) -> DataFrame:
    """Catalog revenue per item with its percentage of its class's revenue."""
    df = _class_revenue(tables(spark, source), "catalog_sales", "cs", categories, start, days)
    return top(conform(df, _SHARE_DDL), _SHARE_ORDER)


def class_revenue_share_store(spark: SparkSession, source: str | Tables, categories=SHARE_CATEGORIES,
                              start: str = "1999-02-22", days: int = 30) -> DataFrame:
    """Store revenue per item with its percentage of its class's revenue; every
    row, ordered by a business id that the output does not show."""
    df = _class_revenue(tables(spark, source), "store_sales", "ss", categories, start, days)
    df = ordered(conform(df, _SHARE_DDL), _SHARE_ORDER)
    return df.select("i_item_desc", "i_category", "i_class", "i_current_price", "itemrevenue", "revenueratio")
