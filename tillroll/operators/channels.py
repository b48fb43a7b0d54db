"""The three sales channels under common column names (stack_channels).

Store, catalog and web facts carry the same measures under different prefixes
and, for catalog and web, separate bill-to and ship-to roles. ``sales`` and
``returns`` project one channel's fact onto logical names so that cross-channel
reports union or join them by name. Only the requested columns are selected, so
each channel's scan reads just those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import Tables

CHANNELS = ("store", "catalog", "web")

SALES_TABLE = {"store": "store_sales", "catalog": "catalog_sales", "web": "web_sales"}
RETURNS_TABLE = {"store": "store_returns", "catalog": "catalog_returns", "web": "web_returns"}

# Logical name -> stored column, per channel. Bill-to roles stand for "the buyer".
_SALES_SPECIAL = {
    "store": {
        "order_number": "ss_ticket_number",
        "customer_sk": "ss_customer_sk",
        "addr_sk": "ss_addr_sk",
        "cdemo_sk": "ss_cdemo_sk",
        "hdemo_sk": "ss_hdemo_sk",
        "outlet_sk": "ss_store_sk",
    },
    "catalog": {
        "customer_sk": "cs_bill_customer_sk",
        "addr_sk": "cs_bill_addr_sk",
        "cdemo_sk": "cs_bill_cdemo_sk",
        "hdemo_sk": "cs_bill_hdemo_sk",
        "outlet_sk": "cs_catalog_page_sk",
    },
    "web": {
        "customer_sk": "ws_bill_customer_sk",
        "addr_sk": "ws_bill_addr_sk",
        "cdemo_sk": "ws_bill_cdemo_sk",
        "hdemo_sk": "ws_bill_hdemo_sk",
        "outlet_sk": "ws_web_site_sk",
    },
}

_RETURNS_SPECIAL = {
    "store": {
        "order_number": "sr_ticket_number",
        "customer_sk": "sr_customer_sk",
        "returned_time_sk": "sr_return_time_sk",
        "outlet_sk": "sr_store_sk",
    },
    "catalog": {
        "customer_sk": "cr_returning_customer_sk",
        "return_amt": "cr_return_amount",
        "outlet_sk": "cr_catalog_page_sk",
    },
    "web": {
        "customer_sk": "wr_returning_customer_sk",
        "outlet_sk": "wr_web_page_sk",
    },
}

_PREFIX = {"store": ("ss", "sr"), "catalog": ("cs", "cr"), "web": ("ws", "wr")}


def sales_column(channel: str, name: str) -> str:
    """Stored column of the channel's sales fact for a logical name."""
    return _SALES_SPECIAL[channel].get(name, f"{_PREFIX[channel][0]}_{name}")


def returns_column(channel: str, name: str) -> str:
    """Stored column of the channel's returns fact for a logical name."""
    return _RETURNS_SPECIAL[channel].get(name, f"{_PREFIX[channel][1]}_{name}")


def sales(t: Tables, channel: str, cols: Sequence[str]) -> DataFrame:
    """One channel's sales lines with ``cols`` under their logical names."""
    return t[SALES_TABLE[channel]].select(*[F.col(sales_column(channel, c)).alias(c) for c in cols])


def returns(t: Tables, channel: str, cols: Sequence[str]) -> DataFrame:
    """One channel's return rows with ``cols`` under their logical names."""
    return t[RETURNS_TABLE[channel]].select(*[F.col(returns_column(channel, c)).alias(c) for c in cols])


def stack_channels(frames: dict[str, DataFrame], label: str = "channel") -> DataFrame:
    """Bag union of per-channel frames (same logical columns), tagged with the channel."""
    out = None
    for channel, df in frames.items():
        df = df.withColumn(label, F.lit(channel))
        out = df if out is None else out.unionByName(df)
    return out
