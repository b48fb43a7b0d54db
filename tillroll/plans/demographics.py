"""Reports over customer segments: demographic groups, multichannel cohorts and
returners by segment.

Customer and household demographics, promotions, call centers and return reasons
are separate dimension tables. When a source holds them, their filters and
columns apply; when it does not, the reports apply the filters the shipped
tables allow, demographic output columns are NULL, and keys stand in for names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, int_mean, mean_double, ordered, top
from tillroll.operators.channels import sales
from tillroll.operators.cohort import cohort
from tillroll.operators.star import dated, in_places, restrict
from tillroll.sources.tables import Tables, tables

_CD_COLS = {"cd_gender": "string", "cd_marital_status": "string", "cd_education_status": "string",
            "cd_purchase_estimate": "int", "cd_credit_rating": "string", "cd_dep_count": "int",
            "cd_dep_employed_count": "int", "cd_dep_college_count": "int"}


def _with_demographics(df: DataFrame, t: Tables, key: str, cols: Sequence[str]) -> DataFrame:
    """Attach customer demographic columns by ``key`` (inner join), or NULL columns
    when the source has no demographics table."""
    cd = t.get("customer_demographics")
    if cd is None:
        return df.select("*", *[F.lit(None).cast(_CD_COLS[c]).alias(c) for c in cols])
    cd = cd.select("cd_demo_sk", *cols)
    return df.join(cd, df[key] == cd.cd_demo_sk).drop("cd_demo_sk")


def _demographic_keys(t: Tables, where: Column) -> DataFrame | None:
    cd = t.get("customer_demographics")
    return None if cd is None else cd.filter(where).select("cd_demo_sk")


def _promotion_keys(t: Tables, where: Column) -> DataFrame | None:
    p = t.get("promotion")
    return None if p is None else p.filter(where).select("p_promo_sk")


def _promo_item_averages(t: Tables, channel: str, year: int, gender: str, marital: str, education: str) -> DataFrame:
    lines = sales(t, channel, ["sold_date_sk", "item_sk", "cdemo_sk", "promo_sk", "quantity", "list_price",
                               "coupon_amt", "sales_price"])
    lines = dated(lines, t["date_dim"], "sold_date_sk", F.col("d_year") == year, cal.year_keys(year))
    lines = restrict(lines, _demographic_keys(t, (F.col("cd_gender") == gender) & (F.col("cd_marital_status") == marital)
                                              & (F.col("cd_education_status") == education)), "cdemo_sk", "cd_demo_sk")
    promos = _promotion_keys(t, (F.col("p_channel_email") == "N") | (F.col("p_channel_event") == "N"))
    # A line needs a promotion; without the promotion table any promotion key counts.
    lines = restrict(lines.filter(F.col("promo_sk").isNotNull()), promos, "promo_sk", "p_promo_sk")
    items = t["item"].select("i_item_sk", "i_item_id")
    df = (lines.join(items, lines.item_sk == items.i_item_sk).groupBy("i_item_id")
          .agg(int_mean("quantity").alias("agg1"), mean_double("list_price").alias("agg2"),
               mean_double("coupon_amt").alias("agg3"), mean_double("sales_price").alias("agg4")))
    return top(conform(df, "i_item_id string, agg1 bigint, agg2 double, agg3 double, agg4 double"), ["i_item_id"])


def promo_item_averages_store(spark: SparkSession, source: str | Tables, year: int = 2000, gender: str = "M",
                              marital: str = "S", education: str = "College") -> DataFrame:
    """Integer mean quantity and mean list price, coupon and sale price per item for
    one year's promoted store lines (no e-mail or no event promotion) of one
    demographic group."""
    return _promo_item_averages(tables(spark, source), "store", year, gender, marital, education)


def promo_item_averages_catalog(spark: SparkSession, source: str | Tables, year: int = 2000, gender: str = "M",
                                marital: str = "S", education: str = "College") -> DataFrame:
    """``promo_item_averages_store`` on catalog lines (bill-to demographics)."""
    return _promo_item_averages(tables(spark, source), "catalog", year, gender, marital, education)


# Demographic and price segments: (marital status, education, sales price range, dependants).
SEGMENTS_2001 = (("M", "Advanced Degree", (100, 150), 3), ("S", "College", (50, 100), 1),
                 ("W", "2 yr Degree", (150, 200), 1))
SEGMENTS_2000 = (("M", "4 yr Degree", (100, 150), None), ("D", "2 yr Degree", (50, 100), None),
                 ("S", "College", (150, 200), None))
# Address segments: (states, net profit range), all in one country.
PLACES_2001 = ((("TX", "OH", "TX"), (100, 200)), (("OR", "NM", "KY"), (150, 300)), (("VA", "TX", "MS"), (50, 250)))
PLACES_2000 = ((("CO", "OH", "TX"), (0, 2000)), (("OR", "MN", "KY"), (150, 3000)), (("VA", "CA", "MS"), (50, 25000)))


def _segment_lines(t: Tables, year: int, segments, places, country: str) -> DataFrame:
    """Store lines of one year in one of the demographic/price segments and one of
    the address/profit segments."""
    lines = dated(t["store_sales"], t["date_dim"], "ss_sold_date_sk", F.col("d_year") == year, cal.year_keys(year))
    stores = t["store"].select("s_store_sk")
    lines = lines.join(stores, lines.ss_store_sk == stores.s_store_sk, "left_semi")
    addrs = t["customer_address"].filter(F.col("ca_country") == country).select("ca_address_sk", "ca_state")
    lines = lines.join(addrs, lines.ss_addr_sk == addrs.ca_address_sk)
    cd, hd = t.get("customer_demographics"), t.get("household_demographics")
    if cd is not None:
        lines = lines.join(cd.select("cd_demo_sk", "cd_marital_status", "cd_education_status"),
                           F.col("ss_cdemo_sk") == F.col("cd_demo_sk"))
    if hd is not None:
        lines = lines.join(hd.select("hd_demo_sk", "hd_dep_count"), F.col("ss_hdemo_sk") == F.col("hd_demo_sk"))
    seg = None
    for marital, education, price, deps in segments:
        c = F.col("ss_sales_price").between(*price)
        if cd is not None:
            c = c & (F.col("cd_marital_status") == marital) & (F.col("cd_education_status") == education)
        if hd is not None and deps is not None:
            c = c & (F.col("hd_dep_count") == deps)
        seg = c if seg is None else seg | c
    place = None
    for states, profit in places:
        c = F.col("ca_state").isin(*states) & F.col("ss_net_profit").between(*profit)
        place = c if place is None else place | c
    return lines.filter(seg & place)


def segment_sales_averages(spark: SparkSession, source: str | Tables, year: int = 2001, segments=SEGMENTS_2001,
                           places=PLACES_2001, country: str = "United States") -> DataFrame:
    """One year's store line averages (integer mean quantity, mean sales and
    wholesale cost, total wholesale cost) over the segment combinations."""
    lines = _segment_lines(tables(spark, source), year, segments, places, country)
    df = lines.agg(int_mean("ss_quantity").alias("avg1"), mean_double("ss_ext_sales_price").alias("avg2"),
                   mean_double("ss_ext_wholesale_cost").alias("avg3"), F.sum("ss_ext_wholesale_cost").alias("sum4"))
    return conform(df, "avg1 bigint, avg2 double, avg3 double, sum4 decimal(17,2)")


def segment_quantity(spark: SparkSession, source: str | Tables, year: int = 2000, segments=SEGMENTS_2000,
                     places=PLACES_2000, country: str = "United States") -> DataFrame:
    """One year's store quantity over the segment combinations."""
    lines = _segment_lines(tables(spark, source), year, segments, places, country)
    return conform(lines.agg(F.sum("ss_quantity").alias("quantity")), "quantity bigint")


def catalog_geo_rollup(spark: SparkSession, source: str | Tables, year: int = 1998,
                       birth_months: Sequence[int] = (1, 6, 8, 9, 12, 2),
                       states: Sequence[str] = ("MS", "IN", "ND", "OK", "NM", "VA"),
                       gender: str = "F", education: str = "Unknown") -> DataFrame:
    """One year's catalog means (as decimal(12,2)) for buyers born in given months and
    living in given states, rolled up by item, country, state and county."""
    t = tables(spark, source)
    lines = dated(t["catalog_sales"], t["date_dim"], "cs_sold_date_sk", F.col("d_year") == year, cal.year_keys(year))
    shoppers = t["shopper"].filter(F.col("c_birth_month").isin(*birth_months)).select(
        "c_customer_sk", "c_current_addr_sk", "c_current_cdemo_sk", "c_birth_year")
    addrs = t["customer_address"].filter(F.col("ca_state").isin(*states)).select(
        "ca_address_sk", "ca_country", "ca_state", "ca_county")
    items = t["item"].select("i_item_sk", "i_item_id")
    joined = (lines.join(shoppers, lines.cs_bill_customer_sk == shoppers.c_customer_sk)
              .join(addrs, F.col("c_current_addr_sk") == addrs.ca_address_sk)
              .join(items, F.col("cs_item_sk") == items.i_item_sk))
    cd = t.get("customer_demographics")
    if cd is not None:
        buyer = cd.filter((F.col("cd_gender") == gender) & (F.col("cd_education_status") == education)).select(
            F.col("cd_demo_sk").alias("cd1_sk"), F.col("cd_dep_count").alias("dep_count"))
        joined = (joined.join(buyer, F.col("cs_bill_cdemo_sk") == buyer.cd1_sk)
                  .join(cd.select(F.col("cd_demo_sk").alias("cd2_sk")), F.col("c_current_cdemo_sk") == F.col("cd2_sk")))
    else:
        joined = joined.withColumn("dep_count", F.lit(None).cast("int"))
    d = "decimal(12,2)"
    df = joined.rollup("i_item_id", "ca_country", "ca_state", "ca_county").agg(
        *[F.avg(F.col(c).cast(d)).cast("double").alias(f"agg{i}") for i, c in enumerate(
            ["cs_quantity", "cs_list_price", "cs_coupon_amt", "cs_sales_price", "cs_net_profit", "c_birth_year",
             "dep_count"], 1)])
    df = conform(df, "i_item_id string, ca_country string, ca_state string, ca_county string, " +
                 ", ".join(f"agg{i} double" for i in range(1, 8)))
    return top(df, ["ca_country", "ca_state", "ca_county", "i_item_id"])


def item_state_rollup(spark: SparkSession, source: str | Tables, year: int = 2002, states: Sequence[str] = ("TN",),
                      gender: str = "M", marital: str = "S", education: str = "College") -> DataFrame:
    """One year's store means for one demographic group rolled up by item and store
    state, with the state's rollup flag."""
    t = tables(spark, source)
    lines = dated(t["store_sales"], t["date_dim"], "ss_sold_date_sk", F.col("d_year") == year, cal.year_keys(year))
    lines = restrict(lines, _demographic_keys(t, (F.col("cd_gender") == gender) & (F.col("cd_marital_status") == marital)
                                              & (F.col("cd_education_status") == education)), "ss_cdemo_sk", "cd_demo_sk")
    stores = t["store"].filter(F.col("s_state").isin(*states)).select("s_store_sk", "s_state")
    items = t["item"].select("i_item_sk", "i_item_id")
    joined = (lines.join(stores, lines.ss_store_sk == stores.s_store_sk)
              .join(items, F.col("ss_item_sk") == items.i_item_sk))
    df = joined.rollup("i_item_id", "s_state").agg(
        F.grouping("s_state").cast("int").alias("g_state"), int_mean("ss_quantity").alias("agg1"),
        mean_double("ss_list_price").alias("agg2"), mean_double("ss_coupon_amt").alias("agg3"),
        mean_double("ss_sales_price").alias("agg4"))
    df = conform(df, "i_item_id string, s_state string, g_state int, agg1 bigint, agg2 double, agg3 double, agg4 double")
    return top(df, ["i_item_id", "s_state"])


def _active(t: Tables, channel: str, key: str, where: Column, keys: tuple[int, int]) -> DataFrame:
    lines = sales(t, channel, ["sold_date_sk", key])
    return dated(lines, t["date_dim"], "sold_date_sk", where, keys)


def _ship_customers(t: Tables, where: Column, keys: tuple[int, int]) -> DataFrame:
    """Catalog lines by ship-to customer."""
    lines = t["catalog_sales"].select(F.col("cs_sold_date_sk").alias("sold_date_sk"),
                                      F.col("cs_ship_customer_sk").alias("customer_sk"))
    return dated(lines, t["date_dim"], "sold_date_sk", where, keys)


def _cohort_customers(t: Tables, where: Column, keys, counties=None, states=None, exclude: bool = False) -> DataFrame:
    shoppers = t["shopper"].select("c_customer_sk", "c_current_addr_sk", "c_current_cdemo_sk")
    addrs = t["customer_address"]
    addrs = in_places(addrs, "ca_county", counties)
    if states:
        addrs = addrs.filter(F.col("ca_state").isin(*states))
    addrs = addrs.select("ca_address_sk", "ca_state")
    located = shoppers.join(addrs, shoppers.c_current_addr_sk == addrs.ca_address_sk)
    store = _active(t, "store", "customer_sk", where, keys)
    web = _active(t, "web", "customer_sk", where, keys)
    ship = _ship_customers(t, where, keys)
    if exclude:
        return cohort(located, "c_customer_sk", all_of=[(store, "customer_sk")],
                      none_of=[(web, "customer_sk"), (ship, "customer_sk")])
    return cohort(located, "c_customer_sk", all_of=[(store, "customer_sk")],
                  any_of=[(web, "customer_sk"), (ship, "customer_sk")])


def multichannel_demographics_county(spark: SparkSession, source: str | Tables, year: int = 2002, first_month: int = 1,
                                     months: int = 4, counties: Sequence[str] | int | None = 5) -> DataFrame:
    """Customers of ``counties`` (names, or how many of those with the most addresses) who bought in store and on the
    web or as catalog ship-to in a period, counted by eight demographic fields."""
    t = tables(spark, source)
    where = (F.col("d_year") == year) & F.col("d_moy").between(first_month, first_month + months - 1)
    people = _cohort_customers(t, where, cal.month_keys(year, first_month, months), counties=counties)
    cols = list(_CD_COLS)
    df = _with_demographics(people, t, "c_current_cdemo_sk", cols).groupBy(*cols).agg(
        *[F.count(F.lit(1)).alias(f"cnt{i}") for i in range(1, 7)])
    df = df.select("cd_gender", "cd_marital_status", "cd_education_status", "cnt1", "cd_purchase_estimate", "cnt2",
                   "cd_credit_rating", "cnt3", "cd_dep_count", "cnt4", "cd_dep_employed_count", "cnt5",
                   "cd_dep_college_count", "cnt6")
    return top(df, cols)


def multichannel_demographics_state(spark: SparkSession, source: str | Tables, year: int = 2002,
                                    quarters: int = 3) -> DataFrame:
    """Customers who bought in store and on the web or as catalog ship-to in the
    first quarters of a year, by state, gender, marital status and dependant
    counts, with count, min, max and mean of each count."""
    t = tables(spark, source)
    where = (F.col("d_year") == year) & (F.col("d_qoy") <= quarters)
    people = _cohort_customers(t, where, cal.quarter_keys(year, 1, quarters))
    cols = ["cd_gender", "cd_marital_status", "cd_dep_count", "cd_dep_employed_count", "cd_dep_college_count"]
    df = _with_demographics(people, t, "c_current_cdemo_sk", cols)
    aggs = []
    for i, c in enumerate(["cd_dep_count", "cd_dep_employed_count", "cd_dep_college_count"], 1):
        aggs += [F.count(F.lit(1)).alias(f"cnt{i}"), F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"),
                 F.avg(c).alias(f"avg{i}")]
    df = df.groupBy("ca_state", *cols).agg(*aggs)
    return top(df, ["ca_state", *cols])


def store_only_demographics(spark: SparkSession, source: str | Tables, year: int = 2001, first_month: int = 4,
                            months: int = 3, states: Sequence[str] = ("KY", "GA", "NM")) -> DataFrame:
    """Customers of the given states who bought in store but neither on the web nor
    as catalog ship-to in a period, counted by demographics."""
    t = tables(spark, source)
    where = (F.col("d_year") == year) & F.col("d_moy").between(first_month, first_month + months - 1)
    people = _cohort_customers(t, where, cal.month_keys(year, first_month, months), states=states, exclude=True)
    cols = ["cd_gender", "cd_marital_status", "cd_education_status", "cd_purchase_estimate", "cd_credit_rating"]
    df = _with_demographics(people, t, "c_current_cdemo_sk", cols).groupBy(*cols).agg(
        *[F.count(F.lit(1)).alias(f"cnt{i}") for i in range(1, 4)])
    df = df.select("cd_gender", "cd_marital_status", "cd_education_status", "cnt1", "cd_purchase_estimate", "cnt2",
                   "cd_credit_rating", "cnt3")
    return top(df, cols)


def income_band_returners(spark: SparkSession, source: str | Tables, city: str | int | None = 1,
                          income: tuple[int, int] = (38128, 88128), keep: int = 100) -> DataFrame:
    """Customers of one city (by default the one with the most addresses) within an income band, listed once per
    store return that carries their demographic key."""
    t = tables(spark, source)
    shoppers = t["shopper"].select("c_customer_id", "c_first_name", "c_last_name", "c_current_addr_sk",
                                   "c_current_cdemo_sk", "c_current_hdemo_sk")
    addrs = t["customer_address"]
    addrs = in_places(addrs, "ca_city", city)
    people = shoppers.join(addrs.select("ca_address_sk"), shoppers.c_current_addr_sk == F.col("ca_address_sk"), "left_semi")
    hd, ib = t.get("household_demographics"), t.get("income_band")
    if hd is not None and ib is not None:
        bands = ib.filter((F.col("ib_lower_bound") >= income[0]) & (F.col("ib_upper_bound") <= income[1]))
        homes = hd.join(bands, hd.hd_income_band_sk == bands.ib_income_band_sk, "left_semi").select("hd_demo_sk")
        people = restrict(people, homes, "c_current_hdemo_sk", "hd_demo_sk")
    people = restrict(people, _demographic_keys(t, F.lit(True)), "c_current_cdemo_sk", "cd_demo_sk")
    # One output row per matching return. Every customer here has at least one, so the
    # first ``keep`` rows belong to the first ``keep`` customers: only those are expanded.
    rets = t["store_returns"].filter(F.col("sr_cdemo_sk").isNotNull()).groupBy("sr_cdemo_sk").agg(
        F.count(F.lit(1)).alias("n_returns"))
    matched = people.join(rets, people.c_current_cdemo_sk == rets.sr_cdemo_sk)
    df = matched.select(
        F.col("c_customer_id").alias("customer_id"),
        F.concat(F.coalesce("c_last_name", F.lit("")), F.lit(", "), F.coalesce("c_first_name", F.lit(""))).alias(
            "customername"),
        "n_returns")
    df = top(df, ["customer_id"], keep).withColumn("_copy", F.explode(F.sequence(F.lit(1), "n_returns")))
    return top(df.drop("n_returns", "_copy"), ["customer_id"], keep)


REASON_SEGMENTS = (("M", "Advanced Degree", (100, 150)), ("S", "College", (50, 100)), ("W", "2 yr Degree", (150, 200)))
REASON_PLACES = ((("IN", "OH", "NJ"), (100, 200)), (("WI", "CT", "KY"), (150, 300)), (("LA", "IA", "AR"), (50, 250)))


def web_return_reasons(spark: SparkSession, source: str | Tables, year: int = 2000, segments=REASON_SEGMENTS,
                       places=REASON_PLACES, country: str = "United States") -> DataFrame:
    """One year's returned web lines in demographic/price and state/profit segments,
    with integer mean quantity, mean refund and mean fee per return reason."""
    t = tables(spark, source)
    lines = dated(t["web_sales"].select("ws_sold_date_sk", "ws_item_sk", "ws_order_number", "ws_web_page_sk",
                                        "ws_quantity", "ws_sales_price", "ws_net_profit"),
                  t["date_dim"], "ws_sold_date_sk", F.col("d_year") == year, cal.year_keys(year))
    pages = t.get("web_page")
    lines = restrict(lines, None if pages is None else pages.select("wp_web_page_sk"), "ws_web_page_sk", "wp_web_page_sk")
    rets = t["web_returns"].select("wr_item_sk", "wr_order_number", "wr_refunded_cdemo_sk", "wr_returning_cdemo_sk",
                                   "wr_refunded_addr_sk", "wr_reason_sk", "wr_refunded_cash", "wr_fee")
    joined = lines.join(rets, (lines.ws_item_sk == rets.wr_item_sk) & (lines.ws_order_number == rets.wr_order_number))
    addrs = t["customer_address"].filter(F.col("ca_country") == country).select("ca_address_sk", "ca_state")
    joined = joined.join(addrs, F.col("wr_refunded_addr_sk") == addrs.ca_address_sk)
    cd = t.get("customer_demographics")
    if cd is not None:
        # Both customers are of one group, so only the segments' groups matter for either.
        wanted = reduce(Column.__or__, [(F.col("cd_marital_status") == marital) & (F.col("cd_education_status") == education)
                                        for marital, education, _ in segments])
        cd = cd.filter(wanted)
        c1 = cd.select(F.col("cd_demo_sk").alias("cd1_sk"), F.col("cd_marital_status").alias("m1"),
                       F.col("cd_education_status").alias("e1"))
        c2 = cd.select(F.col("cd_demo_sk").alias("cd2_sk"), F.col("cd_marital_status").alias("m2"),
                       F.col("cd_education_status").alias("e2"))
        joined = (joined.join(c1, F.col("wr_refunded_cdemo_sk") == c1.cd1_sk)
                  .join(c2, F.col("wr_returning_cdemo_sk") == c2.cd2_sk)
                  .filter((F.col("m1") == F.col("m2")) & (F.col("e1") == F.col("e2"))))
    seg = None
    for marital, education, price in segments:
        c = F.col("ws_sales_price").between(*price)
        if cd is not None:
            c = c & (F.col("m1") == marital) & (F.col("e1") == education)
        seg = c if seg is None else seg | c
    place = None
    for states, profit in places:
        c = F.col("ca_state").isin(*states) & F.col("ws_net_profit").between(*profit)
        place = c if place is None else place | c
    joined = joined.filter(seg & place)
    reasons = t.get("reason")
    if reasons is not None:
        joined = joined.join(reasons.select("r_reason_sk", "r_reason_desc"), F.col("wr_reason_sk") == F.col("r_reason_sk"))
        label = F.substring("r_reason_desc", 1, 20)
    else:
        label = F.col("wr_reason_sk").cast("string")
    df = joined.groupBy(label.alias("reason")).agg(
        int_mean("ws_quantity").alias("avg_quantity"), mean_double("wr_refunded_cash").alias("avg_refunded_cash"),
        mean_double("wr_fee").alias("avg_fee"))
    return top(conform(df, "reason string, avg_quantity bigint, avg_refunded_cash double, avg_fee double"), df.columns)


def call_center_return_loss(spark: SparkSession, source: str | Tables, year: int = 1998, month: int = 11,
                            gmt_offset: float = -7, groups=(("M", "Unknown"), ("W", "Advanced Degree")),
                            potential_prefix: str = "Unknown") -> DataFrame:
    """One month's catalog return loss per call center for customers of given
    marital/education groups and buying potential in one time zone."""
    t = tables(spark, source)
    rets = dated(t["catalog_returns"].select("cr_returned_date_sk", "cr_returning_customer_sk", "cr_call_center_sk",
                                             "cr_net_loss"),
                 t["date_dim"], "cr_returned_date_sk", (F.col("d_year") == year) & (F.col("d_moy") == month),
                 cal.month_keys(year, month))
    shoppers = t["shopper"].select("c_customer_sk", "c_current_addr_sk", "c_current_cdemo_sk", "c_current_hdemo_sk")
    addrs = t["customer_address"].filter(F.col("ca_gmt_offset") == F.lit(gmt_offset)).select("ca_address_sk")
    people = shoppers.join(addrs, shoppers.c_current_addr_sk == addrs.ca_address_sk, "left_semi")
    hd = t.get("household_demographics")
    if hd is not None:
        people = restrict(people, hd.filter(F.col("hd_buy_potential").startswith(potential_prefix)).select("hd_demo_sk"),
                          "c_current_hdemo_sk", "hd_demo_sk")
    joined = rets.join(people, rets.cr_returning_customer_sk == people.c_customer_sk)
    joined = _with_demographics(joined, t, "c_current_cdemo_sk", ["cd_marital_status", "cd_education_status"])
    if t.get("customer_demographics") is not None:
        cond = None
        for marital, education in groups:
            c = (F.col("cd_marital_status") == marital) & (F.col("cd_education_status") == education)
            cond = c if cond is None else cond | c
        joined = joined.filter(cond)
    centers = t.get("call_center")
    if centers is not None:
        joined = joined.join(centers.select("cc_call_center_sk", "cc_call_center_id", "cc_name", "cc_manager"),
                             F.col("cr_call_center_sk") == F.col("cc_call_center_sk"))
        keys = [F.col("cc_call_center_id").alias("call_center"), F.col("cc_name").alias("call_center_name"),
                F.col("cc_manager").alias("manager")]
    else:
        joined = joined.filter(F.col("cr_call_center_sk").isNotNull())
        keys = [F.col("cr_call_center_sk").cast("string").alias("call_center"),
                F.lit(None).cast("string").alias("call_center_name"), F.lit(None).cast("string").alias("manager")]
    df = (joined.groupBy(*keys, "cd_marital_status", "cd_education_status")
          .agg(F.sum("cr_net_loss").alias("returns_loss"))
          .select("call_center", "call_center_name", "manager", "returns_loss"))
    return ordered(conform(df, "call_center string, call_center_name string, manager string, "
                               "returns_loss decimal(17,2)"), ["returns_loss desc"])
