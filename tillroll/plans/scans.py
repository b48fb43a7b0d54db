"""Reports answered by one scan with conditional measures: quantity and price
bands, weekday and half-hour counts, ageing buckets, before/after totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, dratio, top
from tillroll.operators.bands import before_after, count_where, lag_buckets, mean_where, sum_where
from tillroll.operators.star import dated
from tillroll.sources.tables import Tables, tables

# Quantity bands of the band-switch report: (low, high, line-count threshold).
SWITCH_BANDS = ((1, 20, 74129), (21, 40, 122840), (41, 60, 56580), (61, 80, 10097), (81, 100, 165306))


def quantity_band_switch(spark: SparkSession, source: str | Tables, bands=SWITCH_BANDS) -> DataFrame:
    """For each quantity band, the mean discount if the band holds more lines than its
    threshold, else the mean net paid; one scan of store sales."""
    t = tables(spark, source)
    q = F.col("ss_quantity")
    aggs = []
    for i, (lo, hi, _) in enumerate(bands, 1):
        inband = q.between(lo, hi)
        aggs += [count_where(inband, f"cnt{i}"),
                 mean_where(inband, F.col("ss_ext_discount_amt"), f"disc{i}"),
                 mean_where(inband, F.col("ss_net_paid"), f"paid{i}")]
    scanned = t["store_sales"].select("ss_quantity", "ss_ext_discount_amt", "ss_net_paid").agg(*aggs)
    return scanned.select(*[
        F.when(F.col(f"cnt{i}") > threshold, F.col(f"disc{i}")).otherwise(F.col(f"paid{i}")).cast("double").alias(f"bucket{i}")
        for i, (_, _, threshold) in enumerate(bands, 1)
    ])

# Bands of the list-price report: quantity range, then the list price, coupon and
# wholesale cost windows (all inclusive); a line needs one of the three windows.
PRICE_BANDS = (
    ((0, 5), (8, 18), (459, 1459), (57, 77)),
    ((6, 10), (90, 100), (2323, 3323), (31, 51)),
    ((11, 15), (142, 152), (12214, 13214), (79, 99)),
    ((16, 20), (135, 145), (6071, 7071), (38, 58)),
    ((21, 25), (122, 132), (836, 1836), (17, 37)),
    ((26, 30), (154, 164), (7326, 8326), (7, 27)),
)


def list_price_bands(spark: SparkSession, source: str | Tables, bands=PRICE_BANDS) -> DataFrame:
    """Mean, count and distinct count of list price in six quantity bands, each with
    its own price, coupon or cost window; one scan, one row out.

    Lines are tagged with their band (the quantity ranges do not overlap) and
    grouped once, so the exact distinct counts share a single aggregation."""
    t = tables(spark, source)
    band = None
    for i, (qty, lp, cp, wc) in enumerate(bands, 1):
        cond = (F.col("ss_quantity").between(*qty)
                & (F.col("ss_list_price").between(*lp) | F.col("ss_coupon_amt").between(*cp)
                   | F.col("ss_wholesale_cost").between(*wc)))
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    per_band = (t["store_sales"].select("ss_quantity", "ss_list_price", "ss_coupon_amt", "ss_wholesale_cost")
                .withColumn("band", band).filter(F.col("band").isNotNull())
                .groupBy("band").agg(F.sum("ss_list_price").alias("lp_sum"), F.count("ss_list_price").alias("cnt"),
                                     F.count_distinct("ss_list_price").alias("cntd")))
    cols = []
    for i in range(1, len(bands) + 1):
        pick = F.col("band") == i
        cols += [F.max(F.when(pick, dratio("lp_sum", "cnt"))).alias(f"B{i}_LP"),
                 F.coalesce(F.max(F.when(pick, F.col("cnt"))), F.lit(0)).alias(f"B{i}_CNT"),
                 F.coalesce(F.max(F.when(pick, F.col("cntd"))), F.lit(0)).alias(f"B{i}_CNTD")]
    return per_band.agg(*cols)

DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def store_weekday_sales(spark: SparkSession, source: str | Tables, year: int = 2000, gmt_offset: float = -5) -> DataFrame:
    """One year's store sales per store of one time zone and weekday (NULL where a
    weekday has no line)."""
    t = tables(spark, source)
    lines = dated(t["store_sales"], t["date_dim"], "ss_sold_date_sk", F.col("d_year") == year, cal.year_keys(year),
                  ["d_day_name"])
    stores = t["store"].filter(F.col("s_gmt_offset") == F.lit(gmt_offset)).select("s_store_sk", "s_store_name", "s_store_id")
    df = (lines.join(stores, lines.ss_store_sk == stores.s_store_sk)
          .groupBy("s_store_name", "s_store_id")
          .agg(*[sum_where(F.col("d_day_name") == day, F.col("ss_sales_price"), f"{day[:3].lower()}_sales")
                 for day in DAY_NAMES]))
    df = conform(df, "s_store_name string, s_store_id string, " + ", ".join(
        f"{d[:3].lower()}_sales decimal(17,2)" for d in DAY_NAMES))
    return top(df, df.columns)

HALF_HOURS = ("h8_30_to_9", "h9_to_9_30", "h9_30_to_10", "h10_to_10_30", "h10_30_to_11", "h11_to_11_30",
              "h11_30_to_12", "h12_to_12_30")


def half_hour_store_traffic(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Store lines (at known stores) in each of eight half-hours from 08:30 to
    12:30, counted in one scan. Time keys are seconds of the day."""
    t = tables(spark, source)
    start = 8 * 3600 + 1800
    lines = t["store_sales"].select("ss_sold_time_sk", "ss_store_sk").filter(
        F.col("ss_sold_time_sk").between(start, start + 8 * 1800 - 1))
    stores = t["store"].select("s_store_sk")
    joined = lines.join(stores, lines.ss_store_sk == stores.s_store_sk)
    slot = F.col("ss_sold_time_sk")
    return joined.agg(*[
        count_where(slot.between(start + i * 1800, start + (i + 1) * 1800 - 1), name) for i, name in enumerate(HALF_HOURS)
    ])


def web_am_pm_ratio(spark: SparkSession, source: str | Tables, am: tuple[int, int] = (8, 9), pm: tuple[int, int] = (19, 20)) -> DataFrame:
    """Web lines sold in morning hours divided by lines sold in evening hours."""
    t = tables(spark, source)
    hour = (F.col("ws_sold_time_sk") / 3600).cast("bigint")
    counts = t["web_sales"].select("ws_sold_time_sk").filter(F.col("ws_sold_time_sk").isNotNull()).agg(
        count_where(hour.between(*am), "amc"), count_where(hour.between(*pm), "pmc"))
    return counts.select(dratio("amc", "pmc").alias("am_pm_ratio"))

_STORE_ADDRESS = ["s_store_name", "s_company_id", "s_street_number", "s_street_name", "s_street_type",
                  "s_suite_number", "s_city", "s_county", "s_state", "s_zip"]


def return_lag_buckets(spark: SparkSession, source: str | Tables, year: int = 2001, month: int = 8) -> DataFrame:
    """One month's store returns per store, bucketed by days between sale and return."""
    t = tables(spark, source)
    rets = dated(t["store_returns"], t["date_dim"], "sr_returned_date_sk",
                 (F.col("d_year") == year) & (F.col("d_moy") == month), cal.month_keys(year, month))
    rets = rets.select("sr_ticket_number", "sr_item_sk", "sr_customer_sk", "sr_returned_date_sk")
    sold = t["store_sales"].select("ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_sold_date_sk", "ss_store_sk")
    days = F.broadcast(t["date_dim"].select("d_date_sk"))
    stores = t["store"].select("s_store_sk", *_STORE_ADDRESS)
    joined = (rets.join(sold, (rets.sr_ticket_number == sold.ss_ticket_number) & (rets.sr_item_sk == sold.ss_item_sk)
                        & (rets.sr_customer_sk == sold.ss_customer_sk))
              .join(days, F.col("ss_sold_date_sk") == days.d_date_sk)
              .join(stores, F.col("ss_store_sk") == stores.s_store_sk))
    df = joined.groupBy(*_STORE_ADDRESS).agg(*lag_buckets(F.col("sr_returned_date_sk") - F.col("ss_sold_date_sk")))
    df = conform(df, "s_store_name string, s_company_id int, s_street_number string, s_street_name string, "
                     "s_street_type string, s_suite_number string, s_city string, s_county string, s_state string, "
                     "s_zip string, days_30 bigint, days_31_60 bigint, days_61_90 bigint, days_91_120 bigint, "
                     "days_over_120 bigint")
    return top(df, _STORE_ADDRESS)


def _ship_lags(t: Tables, fact: str, p: str, outlet: str, first_seq: int, last_seq: int) -> DataFrame:
    keys = [f"{p}_warehouse_sk", f"{p}_ship_mode_sk", outlet]
    lines = t[fact].select(f"{p}_ship_date_sk", f"{p}_sold_date_sk", *keys)
    for k in keys:
        lines = lines.filter(F.col(k).isNotNull())
    lines = dated(lines, t["date_dim"], f"{p}_ship_date_sk", F.col("d_month_seq").between(first_seq, last_seq),
                  cal.month_seq_keys(first_seq, last_seq))
    df = lines.groupBy(*keys).agg(*lag_buckets(F.col(f"{p}_ship_date_sk") - F.col(f"{p}_sold_date_sk")))
    df = conform(df, ", ".join(f"{k} bigint" for k in keys) + ", days_30 bigint, days_31_60 bigint, "
                 "days_61_90 bigint, days_91_120 bigint, days_over_120 bigint")
    return top(df, keys)


def ship_lag_buckets_web(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211) -> DataFrame:
    """Web lines shipped in a month-sequence range per warehouse, ship mode and web
    site, bucketed by days between sale and shipment."""
    return _ship_lags(tables(spark, source), "web_sales", "ws", "ws_web_site_sk", first_seq, last_seq)


def ship_lag_buckets_catalog(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211) -> DataFrame:
    """Catalog lines shipped in a month-sequence range per warehouse, ship mode and
    call center, bucketed by days between sale and shipment."""
    return _ship_lags(tables(spark, source), "catalog_sales", "cs", "cs_call_center_sk", first_seq, last_seq)


def inventory_before_after(spark: SparkSession, source: str | Tables, pivot: str = "2000-03-11", days: int = 30,
                           price: tuple[float, float] = (0.99, 1.49)) -> DataFrame:
    """Stock per warehouse and item id in the ``days`` before and from a pivot date,
    kept where ``before <= after < 2 x before`` (the integer ratio after div before
    is 1)."""
    t = tables(spark, source)
    p = cal.julian(pivot)
    keys = (p - days, p + days)
    inv = dated(t["inventory"], t["date_dim"], "inv_date_sk", F.col("d_date_sk").between(*keys), keys)
    items = t["item"].filter(F.col("i_current_price").between(*price)).select("i_item_sk", "i_item_id")
    joined = inv.join(items, inv.inv_item_sk == items.i_item_sk)
    qty = F.col("inv_quantity_on_hand").cast("bigint")
    df = (joined.groupBy("inv_warehouse_sk", "i_item_id")
          .agg(*before_after(F.col("inv_date_sk"), F.lit(p), qty, "inv_before", "inv_after"))
          .filter((F.col("inv_before") > 0) & (F.col("inv_after") >= F.col("inv_before"))
                  & (F.col("inv_after") < 2 * F.col("inv_before"))))
    df = conform(df, "inv_warehouse_sk bigint, i_item_id string, inv_before bigint, inv_after bigint")
    return top(df, ["inv_warehouse_sk", "i_item_id"])


def net_sales_before_after(spark: SparkSession, source: str | Tables, pivot: str = "2000-03-11", days: int = 30,
                           price: tuple[float, float] = (0.99, 1.49)) -> DataFrame:
    """Catalog sales net of refunded cash in the ``days`` before and from a pivot
    date, per warehouse and item id, for items in a price range."""
    t = tables(spark, source)
    p = cal.julian(pivot)
    keys = (p - days, p + days)
    lines = dated(t["catalog_sales"].filter(F.col("cs_warehouse_sk").isNotNull()), t["date_dim"], "cs_sold_date_sk",
                  F.col("d_date_sk").between(*keys), keys)
    items = t["item"].filter(F.col("i_current_price").between(*price)).select("i_item_sk", "i_item_id")
    lines = lines.join(items, lines.cs_item_sk == items.i_item_sk)
    rets = t["catalog_returns"].select("cr_order_number", "cr_item_sk", "cr_refunded_cash")
    joined = lines.join(rets, (lines.cs_order_number == rets.cr_order_number) & (lines.cs_item_sk == rets.cr_item_sk), "left")
    net = F.col("cs_sales_price") - F.coalesce(F.col("cr_refunded_cash"), F.lit(0))
    df = joined.groupBy("cs_warehouse_sk", "i_item_id").agg(
        *before_after(F.col("cs_sold_date_sk"), F.lit(p), net, "sales_before", "sales_after"))
    df = conform(df, "cs_warehouse_sk bigint, i_item_id string, sales_before decimal(17,2), sales_after decimal(17,2)")
    return top(df, ["cs_warehouse_sk", "i_item_id"])
