"""Sales, returns and profit per outlet with subtotals (channel_pnl)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outlet_ledger(sales_rows: DataFrame, return_rows: DataFrame, outlet: str) -> DataFrame:
    """Sales rows (``outlet``, ``sales_price``, ``profit``) and return rows
    (``outlet``, ``return_amt``, ``net_loss``) stacked with zero-filled measures and
    summed per outlet: sales, returns and profit less losses. Sales and returns are
    counted on their own dates and never paired line by line."""
    z = F.lit(0).cast("decimal(7,2)")
    s = sales_rows.select(outlet, F.col("sales_price"), F.col("profit"), z.alias("return_amt"), z.alias("net_loss"))
    r = return_rows.select(outlet, z.alias("sales_price"), z.alias("profit"), F.col("return_amt"), F.col("net_loss"))
    return (s.unionByName(r).groupBy(outlet)
            .agg(F.sum("sales_price").alias("sales"), F.sum("return_amt").alias("returns"),
                 (F.sum("profit") - F.sum("net_loss")).alias("profit")))


def pnl_rollup(outlets: DataFrame) -> DataFrame:
    """Per-outlet rows (``channel``, ``id``, ``sales``, ``returns``, ``profit``) with
    one subtotal per channel (``id`` NULL) and a total (both NULL)."""
    return outlets.rollup("channel", "id").agg(F.sum("sales").alias("sales"), F.sum("returns").alias("returns"),
                                               F.sum("profit").alias("profit"))
