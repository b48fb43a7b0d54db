"""Order and return reports: split-warehouse orders with or without returns,
and store sales net of returned units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, top
from tillroll.operators.orders import net_of_returns, split_orders
from tillroll.operators.star import dated
from tillroll.sources.tables import Tables, tables

_SPLIT_DDL = "order_count bigint, total_shipping_cost decimal(17,2), total_net_profit decimal(17,2)"


def _split_report(t: Tables, fact: str, returns: str, p: str, rp: str, outlet: str, start: str, days: int, state: str,
                  returned: bool) -> DataFrame:
    keys = cal.day_keys(start, days)
    lines = dated(t[fact].filter(F.col(outlet).isNotNull()), t["date_dim"], f"{p}_ship_date_sk",
                  F.col("d_date_sk").between(*keys), keys)
    addrs = t["customer_address"].filter(F.col("ca_state") == state).select("ca_address_sk")
    lines = lines.join(addrs, lines[f"{p}_ship_addr_sk"] == addrs.ca_address_sk).select(
        f"{p}_order_number", f"{p}_warehouse_sk", f"{p}_ext_ship_cost", f"{p}_net_profit")
    kept = split_orders(lines, t[fact], t[returns], f"{p}_order_number", f"{p}_warehouse_sk",
                        f"{rp}_order_number", returned)
    df = kept.agg(F.count_distinct(f"{p}_order_number").alias("order_count"),
                  F.sum(f"{p}_ext_ship_cost").alias("total_shipping_cost"),
                  F.sum(f"{p}_net_profit").alias("total_net_profit"))
    return conform(df, _SPLIT_DDL)


def split_orders_kept_catalog(spark: SparkSession, source: str | Tables, start: str = "2002-02-01", days: int = 60,
                              state: str = "GA") -> DataFrame:
    """Catalog lines shipped to one state in ``days + 1`` days (with a call center)
    whose order also used another warehouse and was never returned."""
    return _split_report(tables(spark, source), "catalog_sales", "catalog_returns", "cs", "cr", "cs_call_center_sk",
                         start, days, state, returned=False)


def split_orders_kept_web(spark: SparkSession, source: str | Tables, start: str = "1999-02-01", days: int = 60,
                          state: str = "IL") -> DataFrame:
    """Web lines shipped to one state in ``days + 1`` days (with a web site) whose
    order also used another warehouse and was never returned."""
    return _split_report(tables(spark, source), "web_sales", "web_returns", "ws", "wr", "ws_web_site_sk",
                         start, days, state, returned=False)


def split_orders_returned_web(spark: SparkSession, source: str | Tables, start: str = "1999-02-01", days: int = 60,
                              state: str = "IL") -> DataFrame:
    """Web lines shipped to one state in ``days + 1`` days whose order used two
    warehouses and has a return."""
    return _split_report(tables(spark, source), "web_sales", "web_returns", "ws", "wr", "ws_web_site_sk",
                         start, days, state, returned=True)


def sales_net_of_returns(spark: SparkSession, source: str | Tables, reason_sk: int = 28) -> DataFrame:
    """Per customer, store sales value net of returned units, over lines returned
    for one reason."""
    t = tables(spark, source)
    sold = t["store_sales"].select("ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_quantity", "ss_sales_price")
    rets = t["store_returns"].filter(F.col("sr_reason_sk") == reason_sk).select(
        "sr_ticket_number", "sr_item_sk", "sr_return_quantity")
    joined = net_of_returns(sold, rets, [("ss_ticket_number", "sr_ticket_number"), ("ss_item_sk", "sr_item_sk")], "inner")
    act = F.when(F.col("sr_return_quantity").isNotNull(),
                 (F.col("ss_quantity") - F.col("sr_return_quantity")) * F.col("ss_sales_price")).otherwise(
        F.col("ss_quantity") * F.col("ss_sales_price"))
    df = joined.groupBy("ss_customer_sk").agg(F.sum(act).alias("sumsales"))
    return top(conform(df, "ss_customer_sk bigint, sumsales decimal(28,2)"), ["sumsales", "ss_customer_sk"])
