"""Single-fact star reports: filter the calendar and a dimension or two, join
them to one sales fact and aggregate.

Each report takes ``(spark, source, **parameters)``, where ``source`` is a root
folder of Parquet tables or a ``Tables`` object, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, ordered, top
from tillroll.operators.channels import CHANNELS, sales, stack_channels
from tillroll.operators.star import dated
from tillroll.sources.tables import Tables, tables


def _brand_month(t: Tables, fact: str, year: int | None, month: int, item_filter, by, measure_name: str):
    prefix = fact.split("_")[0][0] + "s"
    date_where = F.col("d_moy") == month
    keys = None
    if year is not None:
        date_where = date_where & (F.col("d_year") == year)
        keys = cal.month_keys(year, month)
    lines = dated(t[fact], t["date_dim"], f"{prefix}_sold_date_sk", date_where, keys, ["d_year"])
    items = t["item"].filter(item_filter)
    joined = lines.join(items, lines[f"{prefix}_item_sk"] == items["i_item_sk"])
    return joined.groupBy(*by).agg(F.sum(f"{prefix}_ext_sales_price").alias(measure_name))


def brand_sales_by_year(spark: SparkSession, source: str | Tables, manufacturer_id: int = 128, month: int = 11) -> DataFrame:
    """November store sales of one manufacturer's items, per year and brand."""
    t = tables(spark, source)
    df = _brand_month(
        t, "store_sales", None, month, F.col("i_manufact_id") == manufacturer_id,
        ["d_year", F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand")], "sum_agg",
    )
    df = conform(df, "d_year int, brand_id int, brand string, sum_agg decimal(17,2)")
    return top(df, ["d_year", "sum_agg desc", "brand_id"])


def category_month_sales(spark: SparkSession, source: str | Tables, manager_id: int = 1, year: int = 2000, month: int = 11) -> DataFrame:
    """One month's store sales of one manager's items, per category."""
    t = tables(spark, source)
    df = _brand_month(
        t, "store_sales", year, month, F.col("i_manager_id") == manager_id,
        ["d_year", "i_category_id", "i_category"], "sales",
    )
    df = conform(df, "d_year int, i_category_id int, i_category string, sales decimal(17,2)")
    return top(df, ["sales desc", "d_year", "i_category_id", "i_category"])


def brand_month_sales(spark: SparkSession, source: str | Tables, manager_id: int = 1, year: int = 2000, month: int = 11) -> DataFrame:
    """One month's store sales of one manager's items, per brand."""
    t = tables(spark, source)
    df = _brand_month(
        t, "store_sales", year, month, F.col("i_manager_id") == manager_id,
        ["d_year", F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand")], "ext_price",
    )
    df = conform(df, "d_year int, brand_id int, brand string, ext_price decimal(17,2)")
    return top(df, ["d_year", "ext_price desc", "brand_id"])


def manager_brand_sales(spark: SparkSession, source: str | Tables, manager_id: int = 28, year: int = 1999, month: int = 11) -> DataFrame:
    """One month's store sales of one manager's items, per brand (no year column)."""
    t = tables(spark, source)
    df = _brand_month(
        t, "store_sales", year, month, F.col("i_manager_id") == manager_id,
        [F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand")], "ext_price",
    )
    df = conform(df, "brand_id int, brand string, ext_price decimal(17,2)")
    return top(df, ["ext_price desc", "brand_id"])


def out_of_zip_brand_sales(spark: SparkSession, source: str | Tables, manager_id: int = 8, year: int = 1998, month: int = 11) -> DataFrame:
    """One month's store sales of a manager's items per brand and manufacturer,
    counting only lines where the buyer's home ZIP (first five characters)
    differs from the store's."""
    t = tables(spark, source)
    lines = dated(t["store_sales"], t["date_dim"], "ss_sold_date_sk",
                  (F.col("d_year") == year) & (F.col("d_moy") == month), cal.month_keys(year, month))
    items = t["item"].filter(F.col("i_manager_id") == manager_id)
    shoppers = t["shopper"].select("c_customer_sk", "c_current_addr_sk")
    addrs = t["customer_address"].select("ca_address_sk", "ca_zip")
    stores = t["store"].select("s_store_sk", "s_zip")
    df = (
        lines.join(items, lines.ss_item_sk == items.i_item_sk)
        .join(shoppers, F.col("ss_customer_sk") == shoppers.c_customer_sk)
        .join(addrs, F.col("c_current_addr_sk") == addrs.ca_address_sk)
        .join(stores, F.col("ss_store_sk") == stores.s_store_sk)
        .filter(F.substring("ca_zip", 1, 5) != F.substring("s_zip", 1, 5))
        .groupBy(F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"), "i_manufact_id", "i_manufact")
        .agg(F.sum("ss_ext_sales_price").alias("ext_price"))
    )
    df = conform(df, "brand_id int, brand string, i_manufact_id int, i_manufact string, ext_price decimal(17,2)")
    return top(df, ["ext_price desc", "brand", "brand_id", "i_manufact_id", "i_manufact"])

# Default ZIP prefixes listed by the ZIP reports.
ZIP_PREFIXES = ("85669", "86197", "88274", "83405", "86475", "85392", "85460", "80348", "81792")


def catalog_sales_by_zip(
    spark: SparkSession, source: str | Tables, year: int = 2001, quarter: int = 2,
    zips: tuple[str, ...] = ZIP_PREFIXES, states: tuple[str, ...] = ("CA", "WA", "GA"), price: float = 500,
) -> DataFrame:
    """A quarter's catalog sale prices per buyer ZIP, for listed ZIP prefixes,
    listed states or lines priced above a threshold."""
    t = tables(spark, source)
    lines = dated(t["catalog_sales"], t["date_dim"], "cs_sold_date_sk",
                  (F.col("d_year") == year) & (F.col("d_qoy") == quarter), cal.quarter_keys(year, quarter))
    shoppers = t["shopper"].select("c_customer_sk", "c_current_addr_sk")
    addrs = t["customer_address"].select("ca_address_sk", "ca_zip", "ca_state")
    df = (
        lines.join(shoppers, lines.cs_bill_customer_sk == shoppers.c_customer_sk)
        .join(addrs, F.col("c_current_addr_sk") == addrs.ca_address_sk)
        .filter(F.substring("ca_zip", 1, 5).isin(*zips) | F.col("ca_state").isin(*states)
                | (F.col("cs_sales_price") > F.lit(price)))
        .groupBy("ca_zip").agg(F.sum("cs_sales_price").alias("sales"))
    )
    return top(conform(df, "ca_zip string, sales decimal(17,2)"), ["ca_zip"])

# Default item keys whose business ids qualify a web line.
LISTED_ITEM_KEYS = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29)


def web_sales_by_zip_or_item(
    spark: SparkSession, source: str | Tables, year: int = 2001, quarter: int = 2,
    zips: tuple[str, ...] = ZIP_PREFIXES, item_keys: tuple[int, ...] = LISTED_ITEM_KEYS,
) -> DataFrame:
    """A quarter's web sale prices per buyer ZIP and city, for listed ZIP
    prefixes or for items sharing a business id with listed item keys."""
    t = tables(spark, source)
    lines = dated(t["web_sales"], t["date_dim"], "ws_sold_date_sk",
                  (F.col("d_year") == year) & (F.col("d_qoy") == quarter), cal.quarter_keys(year, quarter))
    # Business ids of the listed keys: at most one per listed key, so broadcasting is bounded.
    listed = F.broadcast(
        t["item"].filter(F.col("i_item_sk").isin(*item_keys)).select(F.col("i_item_id").alias("listed_id")).distinct()
    )
    items = t["item"].select("i_item_sk", "i_item_id")
    shoppers = t["shopper"].select("c_customer_sk", "c_current_addr_sk")
    addrs = t["customer_address"].select("ca_address_sk", "ca_zip", "ca_city")
    df = (
        lines.join(shoppers, lines.ws_bill_customer_sk == shoppers.c_customer_sk)
        .join(addrs, F.col("c_current_addr_sk") == addrs.ca_address_sk)
        .join(items, F.col("ws_item_sk") == items.i_item_sk)
        .join(listed, F.col("i_item_id") == listed.listed_id, "left")
        .filter(F.substring("ca_zip", 1, 5).isin(*zips) | F.col("listed_id").isNotNull())
        .groupBy("ca_zip", "ca_city").agg(F.sum("ws_sales_price").alias("sales"))
    )
    return top(conform(df, "ca_zip string, ca_city string, sales decimal(17,2)"), ["ca_zip", "ca_city"])


def mealtime_brand_sales(
    spark: SparkSession, source: str | Tables, manager_id: int = 1, year: int = 1999, month: int = 11,
    hours: tuple[int, ...] = (6, 7, 8, 17, 18, 19),
) -> DataFrame:
    """One month's sales of a manager's items over all three channels at
    breakfast (06-08) or dinner (17-19) hours, per brand, hour and minute.

    Time keys are seconds of the day, so hour and minute come from the key."""
    t = tables(spark, source)
    frames = {}
    for ch in CHANNELS:
        lines = sales(t, ch, ["sold_date_sk", "sold_time_sk", "item_sk", "ext_sales_price"])
        frames[ch] = dated(lines, t["date_dim"], "sold_date_sk",
                           (F.col("d_year") == year) & (F.col("d_moy") == month), cal.month_keys(year, month))
    stacked = stack_channels(frames)
    items = t["item"].filter(F.col("i_manager_id") == manager_id).select("i_item_sk", "i_brand_id", "i_brand")
    hour = (F.col("sold_time_sk") / 3600).cast("bigint")
    df = (
        stacked.filter(F.col("sold_time_sk").isNotNull())
        .withColumn("t_hour", hour)
        .withColumn("t_minute", ((F.col("sold_time_sk") % 3600) / 60).cast("bigint"))
        .filter(F.col("t_hour").isin(*hours))
        .join(items, F.col("item_sk") == items.i_item_sk)
        .groupBy(F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"), "t_hour", "t_minute")
        .agg(F.sum("ext_sales_price").alias("ext_price"))
    )
    df = conform(df, "brand_id int, brand string, t_hour int, t_minute int, ext_price decimal(17,2)")
    return ordered(df, ["ext_price desc", "brand_id"])


def null_key_sales(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Count and value of lines missing a store (store channel), a ship-to
    customer (web) or a ship-to address (catalog), per year, quarter and category.

    ``col_name`` carries the missing key itself, so it is always NULL."""
    t = tables(spark, source)
    picks = [
        ("store", "store_sales", "ss", "ss_store_sk"),
        ("web", "web_sales", "ws", "ws_ship_customer_sk"),
        ("catalog", "catalog_sales", "cs", "cs_ship_addr_sk"),
    ]
    frames = []
    for channel, table, p, key in picks:
        frames.append(
            t[table].filter(F.col(key).isNull()).select(
                F.lit(channel).alias("channel"), F.col(key).alias("col_name"),
                F.col(f"{p}_sold_date_sk").alias("date_sk"), F.col(f"{p}_item_sk").alias("item_sk"),
                F.col(f"{p}_ext_sales_price").alias("ext_sales_price"),
            )
        )
    lines = frames[0].unionByName(frames[1]).unionByName(frames[2])
    d = F.broadcast(t["date_dim"].select("d_date_sk", "d_year", "d_qoy"))
    items = t["item"].select("i_item_sk", "i_category")
    df = (
        lines.join(d, lines.date_sk == d.d_date_sk)
        .join(items, F.col("item_sk") == items.i_item_sk)
        .groupBy("channel", "col_name", "d_year", "d_qoy", "i_category")
        .agg(F.count(F.lit(1)).alias("sales_cnt"), F.sum("ext_sales_price").alias("sales_amt"))
    )
    df = conform(df, "channel string, col_name bigint, d_year int, d_qoy int, i_category string, "
                     "sales_cnt bigint, sales_amt decimal(17,2)")
    return top(df, ["channel", "col_name", "d_year", "d_qoy", "i_category"])


def store_sales_key_profile(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Row count, non-NULL sold dates and the largest value of each of the nine
    dimension keys of the store sales fact, in one aggregate pass."""
    t = tables(spark, source)
    keys = ["ss_sold_date_sk", "ss_sold_time_sk", "ss_item_sk", "ss_customer_sk", "ss_cdemo_sk",
            "ss_hdemo_sk", "ss_addr_sk", "ss_store_sk", "ss_promo_sk"]
    df = t["store_sales"].agg(
        F.count(F.lit(1)).alias("total"),
        F.count("ss_sold_date_sk").alias("not_null_total"),
        *[F.max(k).cast("bigint").alias(f"max_{k}") for k in keys],
    )
    return df


# Date key and item key of each fact table.
FACT_KEYS = {
    "store_sales": ("ss_sold_date_sk", "ss_item_sk"),
    "store_returns": ("sr_returned_date_sk", "sr_item_sk"),
    "catalog_sales": ("cs_sold_date_sk", "cs_item_sk"),
    "catalog_returns": ("cr_returned_date_sk", "cr_item_sk"),
    "web_sales": ("ws_sold_date_sk", "ws_item_sk"),
    "web_returns": ("wr_returned_date_sk", "wr_item_sk"),
    "inventory": ("inv_date_sk", "inv_item_sk"),
}


def fact_key_profiles(spark: SparkSession, source: str | Tables) -> DataFrame:
    """The key profile of every fact table in one job: rows, rows with a date key,
    first and last date key, and the number of distinct items."""
    t = tables(spark, source)
    parts = []
    for name, (date_key, item_key) in FACT_KEYS.items():
        parts.append(t[name].agg(
            F.count(F.lit(1)).alias("row_count"), F.count(date_key).alias("dated_rows"),
            F.min(date_key).alias("first_date_sk"), F.max(date_key).alias("last_date_sk"),
            F.count_distinct(item_key).alias("items")).select(F.lit(name).alias("table_name"), "*"))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return conform(df, "table_name string, row_count bigint, dated_rows bigint, first_date_sk bigint, "
                       "last_date_sk bigint, items bigint")
