"""Rolled-up reports: subtotals over product or geography levels, with the level
number and a rank within the parent subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, int_div, top
from tillroll.operators.hierarchy import hierarchy_order, rank_within_parent, rollup_sums
from tillroll.operators.star import dated
from tillroll.sources.tables import Tables, tables


def gross_margin_hierarchy(spark: SparkSession, source: str | Tables, year: int = 2001, state: str = "TN") -> DataFrame:
    """Store margin (profit / sales) of one year and state rolled up by category and
    class, ranked lowest first within its parent."""
    t = tables(spark, source)
    lines = dated(t["store_sales"], t["date_dim"], "ss_sold_date_sk", F.col("d_year") == year, cal.year_keys(year))
    stores = t["store"].filter(F.col("s_state") == state).select("s_store_sk")
    items = t["item"].select("i_item_sk", "i_category", "i_class")
    joined = (lines.join(stores, lines.ss_store_sk == stores.s_store_sk)
              .join(items, F.col("ss_item_sk") == items.i_item_sk))
    levels = ["i_category", "i_class"]
    rolled = rollup_sums(joined, levels, {"profit": F.col("ss_net_profit"), "sales": F.col("ss_ext_sales_price")})
    rolled = rolled.withColumn("gross_margin", F.try_divide(F.col("profit"), F.col("sales")).cast("double"))
    ranked = rank_within_parent(rolled, levels, "gross_margin", ascending=True)
    df = conform(ranked, "gross_margin double, i_category string, i_class string, lochierarchy int, rank_within_parent int")
    return top(df, hierarchy_order(levels))


def profit_geo_hierarchy(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211) -> DataFrame:
    """Store profit rolled up by state and county, ranked highest first within its
    parent. Stores without a state are left out."""
    t = tables(spark, source)
    lines = dated(t["store_sales"], t["date_dim"], "ss_sold_date_sk",
                  F.col("d_month_seq").between(first_seq, last_seq), cal.month_seq_keys(first_seq, last_seq))
    stores = t["store"].filter(F.col("s_state").isNotNull()).select("s_store_sk", "s_state", "s_county")
    joined = lines.join(stores, lines.ss_store_sk == stores.s_store_sk)
    levels = ["s_state", "s_county"]
    rolled = rollup_sums(joined, levels, {"total_sum": F.col("ss_net_profit")})
    ranked = rank_within_parent(rolled, levels, "total_sum", ascending=False)
    df = conform(ranked, "total_sum decimal(17,2), s_state string, s_county string, lochierarchy int, rank_within_parent int")
    return top(df, hierarchy_order(levels))


def web_paid_hierarchy(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211) -> DataFrame:
    """Web net paid rolled up by category and class, ranked highest first within
    its parent."""
    t = tables(spark, source)
    lines = dated(t["web_sales"], t["date_dim"], "ws_sold_date_sk",
                  F.col("d_month_seq").between(first_seq, last_seq), cal.month_seq_keys(first_seq, last_seq))
    items = t["item"].select("i_item_sk", "i_category", "i_class")
    joined = lines.join(items, lines.ws_item_sk == items.i_item_sk)
    levels = ["i_category", "i_class"]
    rolled = rollup_sums(joined, levels, {"total_sum": F.col("ws_net_paid")})
    ranked = rank_within_parent(rolled, levels, "total_sum", ascending=False)
    df = conform(ranked, "total_sum decimal(17,2), i_category string, i_class string, lochierarchy int, rank_within_parent int")
    return top(df, hierarchy_order(levels))


def inventory_product_rollup(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211) -> DataFrame:
    """Integer mean stock on hand rolled up by product name, brand, class and category.

    Readings are first reduced to (sum, count) per item, so the join to the item
    table and the rollup handle one row per item rather than one per reading."""
    t = tables(spark, source)
    inv = dated(t["inventory"].filter(F.col("inv_warehouse_sk").isNotNull()), t["date_dim"], "inv_date_sk",
                F.col("d_month_seq").between(first_seq, last_seq), cal.month_seq_keys(first_seq, last_seq))
    per_item = inv.groupBy("inv_item_sk").agg(
        F.sum(F.col("inv_quantity_on_hand").cast("bigint")).alias("q_sum"),
        F.count("inv_quantity_on_hand").alias("q_cnt"))
    items = t["item"].select("i_item_sk", "i_product_name", "i_brand", "i_class", "i_category")
    joined = per_item.join(items, per_item.inv_item_sk == items.i_item_sk)
    levels = ["i_product_name", "i_brand", "i_class", "i_category"]
    rolled = rollup_sums(joined, levels, {"q_sum": F.col("q_sum"), "q_cnt": F.col("q_cnt")})
    df = rolled.withColumn("qoh", int_div("q_sum", "q_cnt"))
    df = conform(df, "i_product_name string, i_brand string, i_class string, i_category string, qoh bigint")
    return top(df, ["qoh", "i_product_name", "i_brand", "i_class", "i_category"])


def top_rollup_cells(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211,
                     keep: int = 100) -> DataFrame:
    """Store sales value rolled up over eight product, calendar and store levels,
    keeping the ``keep`` largest cells per category.

    The rank filter lets Spark cut each category to its top cells inside every
    task before the window's shuffle."""
    t = tables(spark, source)
    lines = dated(t["store_sales"], t["date_dim"], "ss_sold_date_sk",
                  F.col("d_month_seq").between(first_seq, last_seq), cal.month_seq_keys(first_seq, last_seq),
                  ["d_year", "d_qoy", "d_moy"])
    items = t["item"].select("i_item_sk", "i_category", "i_class", "i_brand", "i_product_name")
    stores = t["store"].select("s_store_sk", "s_store_id")
    joined = (lines.join(items, lines.ss_item_sk == items.i_item_sk)
              .join(stores, F.col("ss_store_sk") == stores.s_store_sk))
    levels = ["i_category", "i_class", "i_brand", "i_product_name", "d_year", "d_qoy", "d_moy", "s_store_id"]
    value = F.coalesce(F.col("ss_sales_price") * F.col("ss_quantity"), F.lit(0))
    rolled = rollup_sums(joined, levels, {"sumsales": value})
    w = Window.partitionBy("i_category").orderBy(F.col("sumsales").desc())
    ranked = rolled.withColumn("rk", F.rank().over(w)).filter(F.col("rk") <= keep)
    df = conform(ranked, "i_category string, i_class string, i_brand string, i_product_name string, d_year int, "
                         "d_qoy int, d_moy int, s_store_id string, sumsales decimal(28,2), rk int")
    return top(df, [*levels, "sumsales", "rk"])
