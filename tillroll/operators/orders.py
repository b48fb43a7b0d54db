"""Order-level tests on multi-line orders (split_orders) and sale lines net of
their returns (net_of_returns).

"Another line of the same order used a different warehouse" is answered from
each order's smallest and largest warehouse key instead of a self-join of the
order's lines (which is quadratic in the lines per order). Only orders of the
already-filtered lines are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_warehouse_span(all_lines: DataFrame, orders: DataFrame, order_col: str, warehouse_col: str) -> DataFrame:
    """Per order of ``orders``: smallest and largest non-NULL warehouse over all of
    that order's lines in ``all_lines``."""
    wanted = orders.select(order_col).distinct()
    return (all_lines.select(order_col, warehouse_col)
            .join(wanted, order_col, "left_semi")
            .groupBy(order_col)
            .agg(F.min(warehouse_col).alias("_wh_min"), F.max(warehouse_col).alias("_wh_max")))


def other_warehouse(own: Column) -> Column:
    """True when the order has a non-NULL warehouse different from ``own`` (non-NULL)."""
    return own.isNotNull() & ((F.col("_wh_min") != own) | (F.col("_wh_max") != own))


def split_orders(lines: DataFrame, all_lines: DataFrame, returns: DataFrame, order_col: str, warehouse_col: str,
                 return_order_col: str, returned: bool) -> DataFrame:
    """Lines of ``lines`` whose order spans warehouses, with (``returned=True``) or
    without a return row for the order.

    Unreturned: the line's own warehouse differs from another line's.
    Returned: the order has two different non-NULL warehouses (an order-level test).
    """
    span = order_warehouse_span(all_lines, lines, order_col, warehouse_col)
    out = lines.join(span, order_col)
    if returned:
        out = out.filter(F.col("_wh_min") != F.col("_wh_max"))
        rets = returns.select(F.col(return_order_col).alias(order_col))
        out = out.join(rets, order_col, "left_semi")
    else:
        out = out.filter(other_warehouse(F.col(warehouse_col)))
        rets = returns.select(F.col(return_order_col).alias(order_col))
        out = out.join(rets, order_col, "left_anti")
    return out.drop("_wh_min", "_wh_max")


def net_of_returns(sales: DataFrame, returns: DataFrame, keys: list[tuple[str, str]], how: str = "left") -> DataFrame:
    """Sale lines joined to their return rows on the line key pairs (sale col,
    return col); each matching return yields a row, unmatched sales keep NULLs."""
    cond = None
    for s, r in keys:
        c = sales[s] == returns[r]
        cond = c if cond is None else cond & c
    return sales.join(returns, cond, how)
