"""Cross-channel reports: the three sales channels stacked or compared as sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, top
from tillroll.operators.channels import CHANNELS, sales, stack_channels
from tillroll.operators.overlap import membership
from tillroll.operators.star import dated
from tillroll.sources.tables import Tables, tables


def _gmt_channel_sales(t: Tables, year: int, month: int, gmt_offset: float, items: DataFrame, key: str) -> DataFrame:
    """Three channels' lines of one month bought from addresses in one time zone, for
    ``items``, summed per ``key`` over the stacked channels."""
    frames = {}
    for ch in CHANNELS:
        lines = sales(t, ch, ["sold_date_sk", "addr_sk", "item_sk", "ext_sales_price"])
        frames[ch] = dated(lines, t["date_dim"], "sold_date_sk",
                           (F.col("d_year") == year) & (F.col("d_moy") == month), cal.month_keys(year, month))
    stacked = stack_channels(frames)
    addrs = t["customer_address"].filter(F.col("ca_gmt_offset") == F.lit(gmt_offset)).select("ca_address_sk")
    # Items first: they leave few lines for the join with the far larger address table.
    return (stacked.join(items, stacked.item_sk == items.i_item_sk)
            .join(addrs, F.col("addr_sk") == addrs.ca_address_sk)
            .groupBy(key).agg(F.sum("ext_sales_price").alias("total_sales")))


def _items_sharing(t: Tables, key: str, where) -> DataFrame:
    """Item rows whose ``key`` value is shared by some item row matching ``where``."""
    wanted = t["item"].filter(where).select(key)
    return t["item"].select("i_item_sk", key).join(wanted, key, "left_semi")


def manufacturer_sales_all_channels(spark: SparkSession, source: str | Tables, category: str = "Electronics",
                                    year: int = 1998, month: int = 5, gmt_offset: float = -5) -> DataFrame:
    """One month's sales in all channels at addresses of one time zone, per
    manufacturer, for manufacturers that also make items of one category."""
    t = tables(spark, source)
    items = _items_sharing(t, "i_manufact_id", F.col("i_category") == category)
    df = _gmt_channel_sales(t, year, month, gmt_offset, items, "i_manufact_id")
    return top(conform(df, "i_manufact_id int, total_sales decimal(17,2)"), ["total_sales"])


def color_sales_all_channels(spark: SparkSession, source: str | Tables, colors=("slate", "blanched", "burnished"),
                             year: int = 2001, month: int = 2, gmt_offset: float = -5) -> DataFrame:
    """One month's sales in all channels at addresses of one time zone, per item id,
    for item ids of which some version has one of the colours."""
    t = tables(spark, source)
    items = _items_sharing(t, "i_item_id", F.col("i_color").isin(*colors))
    df = _gmt_channel_sales(t, year, month, gmt_offset, items, "i_item_id")
    return top(conform(df, "i_item_id string, total_sales decimal(17,2)"), ["total_sales", "i_item_id"])


def category_sales_all_channels(spark: SparkSession, source: str | Tables, category: str = "Music",
                                year: int = 1998, month: int = 9, gmt_offset: float = -5) -> DataFrame:
    """One month's sales in all channels at addresses of one time zone, per item id,
    for item ids of which some version is in the category."""
    t = tables(spark, source)
    items = _items_sharing(t, "i_item_id", F.col("i_category") == category)
    df = _gmt_channel_sales(t, year, month, gmt_offset, items, "i_item_id")
    return top(conform(df, "i_item_id string, total_sales decimal(17,2)"), ["i_item_id", "total_sales"])


def _customer_days(t: Tables, first_seq: int, last_seq: int) -> tuple[DataFrame, list[dict[str, str]]]:
    """Per (last name, first name), a mask of the days with lines for each channel and
    month; and the mask columns, one dict of channels per month.

    Lines are reduced to one row of masks per customer and channel before anything is
    joined, and these are combined per name."""
    shoppers = t["shopper"].select("c_customer_sk", "c_last_name", "c_first_name")
    months = {seq: {ch: f"{ch}_{seq}" for ch in CHANNELS} for seq in range(first_seq, last_seq + 1)}
    parts = []
    for ch in CHANNELS:
        lines = dated(sales(t, ch, ["sold_date_sk", "customer_sk"]), t["date_dim"], "sold_date_sk",
                      F.col("d_month_seq").between(first_seq, last_seq), cal.month_seq_keys(first_seq, last_seq),
                      ["d_month_seq", "d_dom"])
        day = F.expr("shiftleft(1, d_dom - 1)")
        parts.append(lines.filter("customer_sk is not null").groupBy("customer_sk").agg(
            *[F.bit_or(F.when(F.col("d_month_seq") == seq, day)).alias(columns[ch]) for seq, columns in months.items()]))
    masks = [column for columns in months.values() for column in columns.values()]
    stacked = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    names = (stacked.join(shoppers, stacked.customer_sk == shoppers.c_customer_sk).groupBy("c_last_name", "c_first_name")
             .agg(*[F.coalesce(F.bit_or(c), F.lit(0)).alias(c) for c in masks]))
    return names, list(months.values())


def _count_days(names: DataFrame, days: list[Column]) -> DataFrame:
    """One row: days set in the masks ``days``, over all names."""
    return names.agg(F.coalesce(F.sum(reduce(Column.__add__, [F.bit_count(d) for d in days])), F.lit(0)).cast("bigint").alias("cnt"))


def all_channel_customer_days(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211) -> DataFrame:
    """Number of (last name, first name, date) triples present in all three channels."""
    names, months = _customer_days(tables(spark, source), first_seq, last_seq)
    return _count_days(names, [F.col(m["store"]).bitwiseAND(F.col(m["catalog"])).bitwiseAND(F.col(m["web"])) for m in months])


def store_only_customer_days(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211) -> DataFrame:
    """Number of store (last name, first name, date) triples absent from both other channels."""
    names, months = _customer_days(tables(spark, source), first_seq, last_seq)
    return _count_days(names, [F.col(m["store"]).bitwiseAND(F.bitwise_not(F.col(m["catalog"]).bitwiseOR(F.col(m["web"])))) for m in months])


def store_catalog_overlap(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211) -> DataFrame:
    """Distinct (customer, item) pairs bought only in stores, only by catalog, or in
    both; pairs without a customer count in none."""
    t = tables(spark, source)
    frames = {}
    for ch in ("store", "catalog"):
        lines = dated(sales(t, ch, ["sold_date_sk", "customer_sk", "item_sk"]), t["date_dim"], "sold_date_sk",
                      F.col("d_month_seq").between(first_seq, last_seq), cal.month_seq_keys(first_seq, last_seq))
        frames[ch] = lines.filter(F.col("customer_sk").isNotNull())
    m = membership(frames, ["customer_sk", "item_sk"])
    s, c = F.col("in_store") == 1, F.col("in_catalog") == 1
    return m.agg(F.count(F.when(s & ~c, 1)).alias("store_only"), F.count(F.when(~s & c, 1)).alias("catalog_only"),
                 F.count(F.when(s & c, 1)).alias("store_and_catalog"))


_IDS = ["i_brand_id", "i_class_id", "i_category_id"]


def _channel_item_groups(t: Tables, first_year: int, last_year: int, periods: dict[str, tuple[Column, tuple[int, int]]],
                         calendar: DataFrame | None = None) -> DataFrame:
    """One pass over the three channels: per (channel, brand, class, category ids)
    the lines and the quantity x list price totals within the years, plus line count
    and sales of each named period.

    Every statistic the cross-channel reports need is a conditional sum, so each fact is
    scanned once. Lines are summed per item key before they meet the item table.
    Lines whose item is unknown form a group with NULL ids (they still count in the
    years' line value)."""
    year_keys = cal.year_keys(first_year, last_year)
    keys = cal.cover(year_keys, *[k for _, k in periods.values()])
    dd = calendar if calendar is not None else t["date_dim"]
    flags = [F.col("d_year").between(first_year, last_year).alias("in_years"),
             *[cond.alias(f"in_{name}") for name, (cond, _) in periods.items()]]
    days = F.broadcast(dd.filter(F.col("d_date_sk").between(*keys)).select("d_date_sk", *flags))
    items = t["item"].select("i_item_sk", *_IDS)
    value = F.col("quantity") * F.col("list_price")
    aggs = [F.count(F.when(F.col("in_years"), 1)).alias("n_years"),
            F.sum(F.when(F.col("in_years"), value)).alias("value_sum"),
            F.count(F.when(F.col("in_years"), value)).alias("value_cnt")]
    for name in periods:
        aggs += [F.sum(F.when(F.col(f"in_{name}"), value)).alias(f"sales_{name}"),
                 F.count(F.when(F.col(f"in_{name}"), 1)).alias(f"number_{name}")]
    parts = []
    for ch in CHANNELS:
        lines = sales(t, ch, ["sold_date_sk", "item_sk", "quantity", "list_price"]).filter(
            cal.in_keys("sold_date_sk", keys))
        per_item = lines.join(days, lines.sold_date_sk == days.d_date_sk).groupBy("item_sk").agg(*aggs)
        parts.append(per_item.select(F.lit(ch).alias("channel"), "*"))
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    measures = [c for c in stacked.columns if c not in ("channel", "item_sk")]
    groups = (stacked.join(items, stacked.item_sk == items.i_item_sk, "left").groupBy("channel", *_IDS)
              .agg(*[F.sum(c).alias(c) for c in measures]))
    # Groups without a line in the years or a period count for nothing. As the condition names
    # every measure, all uses of the groups need the same columns, and the facts are read once.
    counts = [c for c in measures if c.startswith(("n_", "number_", "value_cnt"))]
    return groups.filter(F.coalesce(*[c for c in measures if c not in counts]).isNotNull() | (F.greatest(*counts) > 0))


def _cross_sales(groups: DataFrame, periods: list[str]) -> DataFrame:
    """Per (channel, ids) of brand/class/category groups sold in every channel over
    the years: each period's sales and line count, with the mean line value of the
    years. A window over the per-group rows (one row per channel and ids) attaches the
    channel count per ids; the overall mean is a one-row aggregate."""
    present = F.when((F.col("n_years") > 0) & F.col("i_brand_id").isNotNull() & F.col("i_class_id").isNotNull()
                     & F.col("i_category_id").isNotNull(), 1)
    mean = groups.agg((F.sum("value_sum") / F.sum("value_cnt")).alias("average_sales"))
    out = (groups.withColumn("_channels", F.count(present).over(Window.partitionBy(*_IDS))).crossJoin(F.broadcast(mean))
           .filter(F.col("_channels") == len(CHANNELS)))
    return out.select("channel", *_IDS, "average_sales",
                      *[c for p in periods for c in (F.col(f"sales_{p}"), F.col(f"number_{p}"))])


def _kept(cross: DataFrame, period: str) -> DataFrame:
    """Groups with lines in the period whose sales exceed the mean line value."""
    return (cross.filter((F.col(f"number_{period}") > 0) & (F.col(f"sales_{period}") > F.col("average_sales")))
            .select("channel", *_IDS, F.col(f"sales_{period}").alias("sales"),
                    F.col(f"number_{period}").alias("number_sales")))


def cross_channel_item_rollup(spark: SparkSession, source: str | Tables, first_year: int = 1999, last_year: int = 2001,
                              year: int = 2001, month: int = 11) -> DataFrame:
    """One month's sales of brand/class/category groups sold in all channels, kept
    above the period's mean line value, rolled up over channel and ids."""
    t = tables(spark, source)
    month_where = (F.col("d_year") == year) & (F.col("d_moy") == month)
    groups = _channel_item_groups(t, first_year, last_year, {"month": (month_where, cal.month_keys(year, month))})
    picked = _kept(_cross_sales(groups, ["month"]), "month")
    df = (picked.rollup("channel", *_IDS)
          .agg(F.sum("sales").alias("sum_sales"), F.sum("number_sales").alias("number_sales")))
    df = conform(df, "channel string, i_brand_id int, i_class_id int, i_category_id int, sum_sales decimal(38,2), "
                     "number_sales bigint")
    return top(df, ["channel", "i_brand_id", "i_class_id", "i_category_id"])


def cross_channel_item_yoy(spark: SparkSession, source: str | Tables, first_year: int = 1999, last_year: int = 2001,
                           this_week_of: str = "2000-12-11", last_week_of: str = "1999-12-11") -> DataFrame:
    """Store sales of cross-channel brand/class/category groups in one week beside
    the same week a year earlier, both kept above the period's mean line value."""
    t = tables(spark, source)
    dd = t["date_dim"]

    def week_of(day: str, name: str) -> DataFrame:
        return dd.filter(F.col("d_date") == F.lit(day).cast("date")).select(F.col("d_week_seq").alias(name))

    # The calendar carries the week numbers of both dates (one-row frames), so each
    # day knows whether it falls in either week.
    calendar = dd.crossJoin(F.broadcast(week_of(this_week_of, "_ty"))).crossJoin(F.broadcast(week_of(last_week_of, "_ly")))
    periods = {"ty": (F.col("d_week_seq") == F.col("_ty"), cal.week_keys(this_week_of)),
               "ly": (F.col("d_week_seq") == F.col("_ly"), cal.week_keys(last_week_of))}
    groups = _channel_item_groups(t, first_year, last_year, periods, calendar)
    cross = _cross_sales(groups, ["ty", "ly"]).filter(F.col("channel") == "store")

    # Each group is one row that holds both weeks, so the weeks pair up without a join.
    kept = [(F.col(f"number_{p}") > 0) & (F.col(f"sales_{p}") > F.col("average_sales")) for p in ("ty", "ly")]
    df = cross.filter(kept[0] & kept[1]).select(*[c for p in ("ty", "ly") for c in (
        F.col("channel").alias(f"{p}_channel"), *[F.col(i).alias(f"{p}_{i.removeprefix('i_')}") for i in _IDS],
        F.col(f"sales_{p}").alias(f"{p}_sales"), F.col(f"number_{p}").alias(f"{p}_number_sales"))])
    df = conform(df, "ty_channel string, ty_brand_id int, ty_class_id int, ty_category_id int, ty_sales decimal(28,2), "
                     "ty_number_sales bigint, ly_channel string, ly_brand_id int, ly_class_id int, ly_category_id int, "
                     "ly_sales decimal(28,2), ly_number_sales bigint")
    return top(df, ["ty_brand_id", "ty_class_id", "ty_category_id"])
