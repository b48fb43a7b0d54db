"""Period comparisons: one measure in two periods (year over year, quarter over
quarter, week over the same week a year later), within or across channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, ordered, top
from tillroll.operators.channels import RETURNS_TABLE, SALES_TABLE, sales
from tillroll.operators.peers import exact
from tillroll.operators.periods import growth, period_sums, period_totals, present_in_all
from tillroll.operators.star import dated
from tillroll.plans.scans import DAY_NAMES
from tillroll.sources.tables import Tables, tables


def _weekday_sums(lines: DataFrame, date_dim: DataFrame, date_col: str, value: str, by: list[str]) -> DataFrame:
    """Sums of ``value`` per week (and ``by``) and weekday name; NULL where no line."""
    d = F.broadcast(date_dim.select("d_date_sk", "d_week_seq", "d_day_name"))
    joined = lines.join(d, lines[date_col] == d.d_date_sk)
    return joined.groupBy("d_week_seq", *by).agg(*[
        F.sum(F.when(F.col("d_day_name") == day, F.col(value))).alias(f"{day[:3].lower()}_sales") for day in DAY_NAMES])


def _week_widened(keys: tuple[int, int]) -> tuple[int, int]:
    """Key range widened to whole weeks (a week's total needs all of its days)."""
    return keys[0] - 7, keys[1] + 7


def _ratio(y: Column, z: Column) -> Column:
    return F.try_divide(y, z)


def weekday_sales_yoy(spark: SparkSession, source: str | Tables, year: int = 2001, weeks_later: int = 53) -> DataFrame:
    """Web plus catalog sales per week and weekday of one year, each divided by the
    same weekday ``weeks_later`` weeks on and rounded to 2 places.

    Each week total is paired once per calendar day of its week in the year and
    per day of the later week, so a week repeats up to 49 times."""
    t = tables(spark, source)
    keys = _week_widened(cal.year_keys(year, year + 1))
    parts = []
    for ch in ("web", "catalog"):
        parts.append(sales(t, ch, ["sold_date_sk", "ext_sales_price"]).filter(cal.in_keys("sold_date_sk", keys)))
    lines = parts[0].unionByName(parts[1])
    weekly = _weekday_sums(lines, t["date_dim"], "sold_date_sk", "ext_sales_price", [])
    days = t["date_dim"].select("d_week_seq", "d_year")
    y = weekly.join(F.broadcast(days.filter(F.col("d_year") == year).select("d_week_seq")), "d_week_seq")
    z = weekly.join(F.broadcast(days.filter(F.col("d_year") == year + 1).select("d_week_seq")), "d_week_seq")
    z = z.select(*[F.col(c).alias(f"z_{c}") for c in z.columns])
    pairs = y.join(z, F.col("z_d_week_seq") == F.col("d_week_seq") + weeks_later)
    cols = [F.col("d_week_seq").alias("d_week_seq1")]
    for day in DAY_NAMES:
        k = day[:3].lower()
        cols.append(F.round(_ratio(F.col(f"{k}_sales"), F.col(f"z_{k}_sales")), 2).cast("double").alias(f"{k}_ratio"))
    df = conform(pairs.select(*cols), "d_week_seq1 int, " + ", ".join(f"{d[:3].lower()}_ratio double" for d in DAY_NAMES))
    return ordered(df, ["d_week_seq1"])


def store_weekday_yoy(spark: SparkSession, source: str | Tables, first_seq: int = 1212, weeks_later: int = 52) -> DataFrame:
    """Per store id, weekday store sales of each week of a 12-month range divided by
    the week ``weeks_later`` weeks on; rows repeat per calendar day and store version."""
    t = tables(spark, source)
    keys = _week_widened(cal.month_seq_keys(first_seq, first_seq + 23))
    lines = t["store_sales"].select("ss_sold_date_sk", "ss_store_sk", "ss_sales_price").filter(
        cal.in_keys("ss_sold_date_sk", keys))
    weekly = _weekday_sums(lines, t["date_dim"], "ss_sold_date_sk", "ss_sales_price", ["ss_store_sk"])
    stores = t["store"].select("s_store_sk", "s_store_id", "s_store_name")
    days = t["date_dim"].select("d_week_seq", "d_month_seq")

    def side(lo: int, hi: int) -> DataFrame:
        wk = F.broadcast(days.filter(F.col("d_month_seq").between(lo, hi)).select("d_week_seq"))
        return weekly.join(stores, weekly.ss_store_sk == stores.s_store_sk).join(wk, "d_week_seq")

    y = side(first_seq, first_seq + 11)
    z = side(first_seq + 12, first_seq + 23)
    z = z.select(*[F.col(c).alias(f"z_{c}") for c in z.columns])
    pairs = y.join(z, (F.col("s_store_id") == F.col("z_s_store_id"))
                   & (F.col("z_d_week_seq") == F.col("d_week_seq") + weeks_later))
    cols = [F.col("s_store_name").alias("s_store_name1"), F.col("s_store_id").alias("s_store_id1"),
            F.col("d_week_seq").alias("d_week_seq1")]
    for day in DAY_NAMES:
        k = day[:3].lower()
        cols.append(_ratio(F.col(f"{k}_sales"), F.col(f"z_{k}_sales")).cast("double").alias(f"{k}_ratio"))
    df = conform(pairs.select(*cols), "s_store_name1 string, s_store_id1 string, d_week_seq1 int, "
                 + ", ".join(f"{d[:3].lower()}_ratio double" for d in DAY_NAMES))
    return top(df, ["s_store_name1", "s_store_id1", "d_week_seq1"])

_CUSTOMER_NAME = ["c_customer_id", "c_first_name", "c_last_name", "c_preferred_cust_flag"]


def _yearly_totals(t: Tables, channels: dict[str, Column], years: tuple[int, int]) -> DataFrame:
    """One row per customer (id and name attributes) with ``<channel>_<year>`` totals.

    A single conditional aggregation over the stacked channels replaces one
    self-join per channel and year on the customer id."""
    keys = cal.year_keys(*years)
    parts = []
    for ch, measure in channels.items():
        lines = sales(t, ch, ["sold_date_sk", "customer_sk", "ext_list_price", "ext_wholesale_cost",
                              "ext_discount_amt", "ext_sales_price", "net_paid"])
        lines = dated(lines, t["date_dim"], "sold_date_sk", F.col("d_year").between(*years), keys, ["d_year"])
        parts.append(lines.select("customer_sk", "d_year", F.lit(ch).alias("channel"), measure.alias("value")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # Totals per customer key first (partial aggregation), then attach the names.
    per_key = stacked.groupBy("customer_sk", "channel", "d_year").agg(F.sum("value").alias("value"))
    shoppers = t["shopper"].select("c_customer_sk", *_CUSTOMER_NAME)
    named = per_key.join(shoppers, per_key.customer_sk == shoppers.c_customer_sk)
    periods = {f"{ch}_{y}": (F.col("channel") == ch) & (F.col("d_year") == y) for ch in channels for y in years}
    totals = period_totals(named, ["c_customer_id"], periods, "value", counts=False)
    # An id stands for one customer, however many keys it has; its first key gives the names.
    details = [c for c in _CUSTOMER_NAME if c != "c_customer_id"]
    names = (t["shopper"].groupBy("c_customer_id").agg(F.min_by(F.struct(*details), "c_customer_sk").alias("n"))
             .select("c_customer_id", "n.*"))
    return totals.join(names, "c_customer_id")


def _grows_faster(a_new: str, a_old: str, b_new: str, b_old: str) -> Column:
    """a_new / a_old > b_new / b_old, with both old totals already known to be > 0."""
    return F.try_divide(F.col(a_new), F.col(a_old)) > F.try_divide(F.col(b_new), F.col(b_old))


def catalog_growth_leaders(spark: SparkSession, source: str | Tables, year: int = 2001) -> DataFrame:
    """Customers whose catalog growth from one year to the next beats both their
    store and their web growth (measure: (list - wholesale - discount + sales) / 2)."""
    t = tables(spark, source)
    measure = ((F.col("ext_list_price") - F.col("ext_wholesale_cost") - F.col("ext_discount_amt"))
               + F.col("ext_sales_price")) / 2
    y0, y1 = year, year + 1
    totals = _yearly_totals(t, {"store": measure, "catalog": measure, "web": measure}, (y0, y1))
    kept = totals.filter(
        (F.col(f"store_{y0}") > 0) & (F.col(f"catalog_{y0}") > 0) & (F.col(f"web_{y0}") > 0)
        & _grows_faster(f"catalog_{y1}", f"catalog_{y0}", f"store_{y1}", f"store_{y0}")
        & _grows_faster(f"catalog_{y1}", f"catalog_{y0}", f"web_{y1}", f"web_{y0}"))
    df = kept.select(F.col("c_customer_id").alias("customer_id"), F.col("c_first_name").alias("customer_first_name"),
                     F.col("c_last_name").alias("customer_last_name"),
                     F.col("c_preferred_cust_flag").alias("customer_preferred_cust_flag"))
    return top(df, df.columns)


def _two_channel_growth(t: Tables, measure: Column, year: int) -> DataFrame:
    y0, y1 = year, year + 1
    totals = _yearly_totals(t, {"store": measure, "web": measure}, (y0, y1))
    return totals.filter((F.col(f"store_{y0}") > 0) & (F.col(f"web_{y0}") > 0)
                         & _grows_faster(f"web_{y1}", f"web_{y0}", f"store_{y1}", f"store_{y0}"))


def web_growth_leaders_list(spark: SparkSession, source: str | Tables, year: int = 2001) -> DataFrame:
    """Customers whose web growth (list price less discount) from one year to the
    next beats their store growth."""
    t = tables(spark, source)
    kept = _two_channel_growth(t, F.col("ext_list_price") - F.col("ext_discount_amt"), year)
    df = kept.select(F.col("c_customer_id").alias("customer_id"), F.col("c_first_name").alias("customer_first_name"),
                     F.col("c_last_name").alias("customer_last_name"),
                     F.col("c_preferred_cust_flag").alias("customer_preferred_cust_flag"))
    return top(df, df.columns)


def web_growth_leaders_paid(spark: SparkSession, source: str | Tables, year: int = 2001) -> DataFrame:
    """Customers whose web growth in net paid from one year to the next beats their
    store growth."""
    t = tables(spark, source)
    kept = _two_channel_growth(t, F.col("net_paid"), year)
    df = kept.select(F.col("c_customer_id").alias("customer_id"), F.col("c_first_name").alias("customer_first_name"),
                     F.col("c_last_name").alias("customer_last_name"))
    return top(df, df.columns)


def county_quarter_growth(spark: SparkSession, source: str | Tables, year: int = 2000) -> DataFrame:
    """Counties where web sales grew faster than store sales from the first to the
    second and from the second to the third quarter of a year."""
    t = tables(spark, source)
    keys = cal.quarter_keys(year, 1, 3)
    addrs = t["customer_address"].filter(F.col("ca_county").isNotNull()).select("ca_address_sk", "ca_county")
    parts = []
    for ch in ("store", "web"):
        lines = dated(sales(t, ch, ["sold_date_sk", "addr_sk", "ext_sales_price"]), t["date_dim"], "sold_date_sk",
                      (F.col("d_year") == year) & F.col("d_qoy").between(1, 3), keys, ["d_qoy"])
        parts.append(lines.join(addrs, lines.addr_sk == addrs.ca_address_sk)
                     .select("ca_county", "d_qoy", F.lit(ch).alias("channel"), "ext_sales_price"))
    stacked = parts[0].unionByName(parts[1])
    periods = {f"{ch}{q}": (F.col("channel") == ch) & (F.col("d_qoy") == q) for ch in ("store", "web") for q in (1, 2, 3)}
    per = period_totals(stacked, ["ca_county"], periods, "ext_sales_price").filter(present_in_all(list(periods)))

    def grow(ch: str, a: int, b: int) -> Column:
        """Quarter-over-quarter growth; NULL unless the earlier total is > 0."""
        return growth(f"{ch}{b}", f"{ch}{a}")

    kept = per.filter((grow("web", 1, 2) > grow("store", 1, 2)) & (grow("web", 2, 3) > grow("store", 2, 3)))
    df = kept.select("ca_county", F.lit(year).alias("d_year"),
                     grow("web", 1, 2).cast("double").alias("web_q1_q2_increase"),
                     grow("store", 1, 2).cast("double").alias("store_q1_q2_increase"),
                     grow("web", 2, 3).cast("double").alias("web_q2_q3_increase"),
                     grow("store", 2, 3).cast("double").alias("store_q2_q3_increase"))
    df = conform(df, "ca_county string, d_year int, web_q1_q2_increase double, store_q1_q2_increase double, "
                     "web_q2_q3_increase double, store_q2_q3_increase double")
    return ordered(df, ["ca_county"])


def declining_net_sales(spark: SparkSession, source: str | Tables, category: str = "Books", year: int = 2002,
                        ratio: float = 0.9) -> DataFrame:
    """Brand/class/category/manufacturer groups of one category whose units net of
    returns in ``year`` fell below ``ratio`` of the year before, over all channels.

    Detail lines of the three channels are united as a set (equal lines collapse)
    before they are summed."""
    t = tables(spark, source)
    prev = year - 1
    keys = cal.year_keys(prev, year)
    ids = ["i_brand_id", "i_class_id", "i_category_id", "i_manufact_id"]
    items = t["item"].filter(F.col("i_category") == category).select("i_item_sk", *ids)
    specs = [("store", "ss_ticket_number", "sr_ticket_number", "sr_return_quantity", "sr_return_amt"),
             ("catalog", "cs_order_number", "cr_order_number", "cr_return_quantity", "cr_return_amount"),
             ("web", "ws_order_number", "wr_order_number", "wr_return_quantity", "wr_return_amt")]
    details = None
    for ch, s_order, r_order, r_qty, r_amt in specs:
        p = s_order[:2]
        rp = r_order[:2]
        lines = dated(t[SALES_TABLE[ch]].select(f"{p}_sold_date_sk", f"{p}_item_sk", s_order, f"{p}_quantity",
                                                f"{p}_ext_sales_price"),
                      t["date_dim"], f"{p}_sold_date_sk", F.col("d_year").between(prev, year), keys, ["d_year"])
        lines = lines.join(items, lines[f"{p}_item_sk"] == items.i_item_sk)
        rets = t[RETURNS_TABLE[ch]].select(r_order, f"{rp}_item_sk", r_qty, r_amt)
        joined = lines.join(rets, (lines[s_order] == rets[r_order]) & (lines[f"{p}_item_sk"] == rets[f"{rp}_item_sk"]),
                            "left")
        detail = joined.select("d_year", *ids,
                               (F.col(f"{p}_quantity") - F.coalesce(F.col(r_qty), F.lit(0))).alias("sales_cnt"),
                               (F.col(f"{p}_ext_sales_price") - F.coalesce(F.col(r_amt), F.lit(0))).alias("sales_amt"))
        details = detail if details is None else details.unionByName(detail)
    # Both years' totals come from one conditional aggregation per id group, so the
    # years pair up without a self-join.
    distinct = details.distinct()
    cur, old = F.col("d_year") == year, F.col("d_year") == prev
    totals = distinct.groupBy(*ids).agg(*period_sums({"curr_yr_cnt": cur, "prev_yr_cnt": old}, "sales_cnt"),
                                        *period_sums({"curr_amt": cur, "prev_amt": old}, "sales_amt", counts=False))
    pairs = totals.filter(present_in_all(["curr_yr_cnt", "prev_yr_cnt"]))
    for c in ids:
        pairs = pairs.filter(F.col(c).isNotNull())
    # curr / prev < ratio, multiplied out; a net count can be negative.
    bound = F.col("prev_yr_cnt") * exact(ratio)
    fell = F.when(F.col("prev_yr_cnt") > 0, F.col("curr_yr_cnt") < bound).when(F.col("prev_yr_cnt") < 0, F.col("curr_yr_cnt") > bound)
    df = pairs.filter(fell).select(
        F.lit(prev).alias("prev_year"), F.lit(year).alias("year"), *ids, "prev_yr_cnt", "curr_yr_cnt",
        (F.col("curr_yr_cnt") - F.col("prev_yr_cnt")).alias("sales_cnt_diff"),
        (F.col("curr_amt") - F.col("prev_amt")).alias("sales_amt_diff"))
    df = conform(df, "prev_year int, year int, i_brand_id int, i_class_id int, i_category_id int, i_manufact_id int, "
                     "prev_yr_cnt bigint, curr_yr_cnt bigint, sales_cnt_diff bigint, sales_amt_diff decimal(17,2)")
    return top(df, ["sales_cnt_diff"])
