"""Channel profit-and-loss ledgers with subtotals, and stock-based item reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, ordered, top
from tillroll.operators.pnl import outlet_ledger, pnl_rollup
from tillroll.operators.stock import in_stock, stock_volatility
from tillroll.operators.star import dated, restrict
from tillroll.sources.tables import Tables, tables

_LEDGER_DDL = "channel string, id string, sales decimal(17,2), returns decimal(17,2), profit decimal(17,2)"


def channel_pnl_ledger(spark: SparkSession, source: str | Tables, start: str = "2000-08-23", days: int = 14) -> DataFrame:
    """Sales, returns and profit net of return losses per store, catalog page and web
    site over ``days + 1`` days, with channel subtotals and a total.

    Sales count on their sold date and returns on their returned date; a web
    return takes the web site of the sale it returns."""
    t = tables(spark, source)
    keys = cal.day_keys(start, days)
    dd = t["date_dim"]
    in_days = F.col("d_date_sk").between(*keys)

    def sold(table: str, p: str, outlet: str) -> DataFrame:
        lines = dated(t[table].select(f"{p}_sold_date_sk", outlet, f"{p}_ext_sales_price", f"{p}_net_profit"),
                      dd, f"{p}_sold_date_sk", in_days, keys)
        return lines.select(F.col(outlet).alias("outlet"), F.col(f"{p}_ext_sales_price").alias("sales_price"),
                            F.col(f"{p}_net_profit").alias("profit"))

    def returned(df: DataFrame, p: str, outlet: str, amount: str) -> DataFrame:
        rows = dated(df, dd, f"{p}_returned_date_sk", in_days, keys)
        return rows.select(F.col(outlet).alias("outlet"), F.col(amount).alias("return_amt"),
                           F.col(f"{p}_net_loss").alias("net_loss"))

    stores = t["store"].select("s_store_sk", "s_store_id")
    store = outlet_ledger(sold("store_sales", "ss", "ss_store_sk"),
                           returned(t["store_returns"], "sr", "sr_store_sk", "sr_return_amt"), "outlet")
    store = store.join(stores, store.outlet == stores.s_store_sk).select(
        F.lit("store channel").alias("channel"), F.concat_ws("", F.lit("store"), F.col("s_store_id")).alias("id"),
        "sales", "returns", "profit")
    catalog = outlet_ledger(sold("catalog_sales", "cs", "cs_catalog_page_sk"),
                             returned(t["catalog_returns"], "cr", "cr_catalog_page_sk", "cr_return_amount"), "outlet")
    catalog = catalog.filter(F.col("outlet").isNotNull()).select(
        F.lit("catalog channel").alias("channel"),
        F.concat_ws("", F.lit("catalog_page"), F.col("outlet").cast("string")).alias("id"), "sales", "returns", "profit")
    web_sales_sites = t["web_sales"].select("ws_order_number", "ws_item_sk", "ws_web_site_sk")
    web_returns = t["web_returns"].select("wr_returned_date_sk", "wr_order_number", "wr_item_sk", "wr_return_amt",
                                          "wr_net_loss")
    web_returns = dated(web_returns, dd, "wr_returned_date_sk", in_days, keys)
    web_returns = web_returns.join(web_sales_sites, (web_returns.wr_order_number == web_sales_sites.ws_order_number)
                                   & (web_returns.wr_item_sk == web_sales_sites.ws_item_sk))
    web_returns = web_returns.select(F.col("ws_web_site_sk").alias("outlet"), F.col("wr_return_amt").alias("return_amt"),
                                     F.col("wr_net_loss").alias("net_loss"))
    web = outlet_ledger(sold("web_sales", "ws", "ws_web_site_sk"), web_returns, "outlet")
    web = web.filter(F.col("outlet").isNotNull()).select(
        F.lit("web channel").alias("channel"),
        F.concat_ws("", F.lit("web_site"), F.col("outlet").cast("string")).alias("id"), "sales", "returns", "profit")
    outlets = store.unionByName(catalog).unionByName(web)
    return top(conform(pnl_rollup(outlets), _LEDGER_DDL), ["channel", "id"])


def channel_pnl_summary(spark: SparkSession, source: str | Tables, start: str = "2000-08-23", days: int = 30) -> DataFrame:
    """Sales, returns and profit per store, call center and web page over ``days + 1``
    days, aggregated apart and joined per outlet, with subtotals.

    Catalog sales and returns share no outlet key in the ledger, so every call
    center's sales count once per call center with returns, and all of those returns
    count for it. That follows from the returns' totals; no pairs are built."""
    t = tables(spark, source)
    keys = cal.day_keys(start, days)
    dd = t["date_dim"]
    in_days = F.col("d_date_sk").between(*keys)
    stores = t["store"].select("s_store_sk")

    def agg(df: DataFrame, date_col: str, key: str, measures: dict[str, str]) -> DataFrame:
        rows = dated(df, dd, date_col, in_days, keys)
        return rows.groupBy(F.col(key).alias("id")).agg(*[F.sum(c).alias(n) for n, c in measures.items()])

    ss = agg(t["store_sales"], "ss_sold_date_sk", "ss_store_sk", {"sales": "ss_ext_sales_price", "profit": "ss_net_profit"})
    ss = ss.join(stores, ss.id == stores.s_store_sk, "left_semi")
    sr = agg(t["store_returns"], "sr_returned_date_sk", "sr_store_sk", {"returns": "sr_return_amt", "loss": "sr_net_loss"})
    sr = sr.join(stores, sr.id == stores.s_store_sk, "left_semi")
    z = F.lit(0)
    store = ss.join(sr, "id", "left").select(
        F.lit("store channel").alias("channel"), "id", "sales", F.coalesce("returns", z).alias("returns"),
        (F.col("profit") - F.coalesce("loss", z)).alias("profit"))
    cs = agg(t["catalog_sales"], "cs_sold_date_sk", "cs_call_center_sk", {"sales": "cs_ext_sales_price",
                                                                          "profit": "cs_net_profit"})
    cr = agg(t["catalog_returns"], "cr_returned_date_sk", "cr_call_center_sk", {"returns": "cr_return_amount",
                                                                                "loss": "cr_net_loss"})
    cr = cr.agg(F.count(F.lit(1)).alias("centers"), F.sum("returns").alias("returns"), F.count("loss").alias("losses"),
                F.sum("loss").alias("loss"))  # one row
    catalog = cs.crossJoin(F.broadcast(cr)).filter("centers > 0").select(
        F.lit("catalog channel").alias("channel"), "id", (F.col("sales") * F.col("centers")).alias("sales"), "returns",
        (F.col("profit") * F.col("losses") - F.col("loss")).alias("profit"))
    ws = agg(t["web_sales"].filter(F.col("ws_web_page_sk").isNotNull()), "ws_sold_date_sk", "ws_web_page_sk",
             {"sales": "ws_ext_sales_price", "profit": "ws_net_profit"})
    wr = agg(t["web_returns"].filter(F.col("wr_web_page_sk").isNotNull()), "wr_returned_date_sk", "wr_web_page_sk",
             {"returns": "wr_return_amt", "loss": "wr_net_loss"})
    web = ws.join(wr, "id", "left").select(
        F.lit("web channel").alias("channel"), "id", "sales", F.coalesce("returns", z).alias("returns"),
        (F.col("profit") - F.coalesce("loss", z)).alias("profit"))
    outlets = store.unionByName(catalog).unionByName(web)
    df = conform(pnl_rollup(outlets), "channel string, id bigint, sales decimal(17,2), returns decimal(17,2), profit decimal(17,2)")
    return top(df, ["channel", "id"])


def _stocked_items(t: Tables, fact: str, item_col: str, price: tuple[float, float], makers: tuple[int, ...],
                   start: str, days: int, stock: tuple[int, int]) -> DataFrame:
    keys = cal.day_keys(start, days)
    items = t["item"].filter(F.col("i_current_price").between(*price) & F.col("i_manufact_id").isin(*makers)).select(
        "i_item_sk", "i_item_id", "i_item_desc", "i_current_price")
    readings = dated(t["inventory"], t["date_dim"], "inv_date_sk", F.col("d_date_sk").between(*keys), keys)
    stocked = in_stock(items, readings, quantity=stock)
    # The few items in question cut the fact down before its keys are shuffled, each once.
    sold = restrict(t[fact].select(item_col), items.select(F.col("i_item_sk").alias("wanted")), item_col, "wanted").distinct()
    df = restrict(stocked, sold, "i_item_sk", item_col).select("i_item_id", "i_item_desc", "i_current_price").distinct()
    return top(conform(df, "i_item_id string, i_item_desc string, i_current_price decimal(7,2)"), ["i_item_id"])


def stocked_items_catalog(spark: SparkSession, source: str | Tables, price: tuple[float, float] = (68, 98),
                          makers: tuple[int, ...] = (677, 940, 694, 808), start: str = "2000-02-01", days: int = 60,
                          stock: tuple[int, int] = (100, 500)) -> DataFrame:
    """Items in a price range from listed manufacturers with a moderate stock reading
    in a date range and at least one catalog line."""
    return _stocked_items(tables(spark, source), "catalog_sales", "cs_item_sk", price, makers, start, days, stock)


def stocked_items_store(spark: SparkSession, source: str | Tables, price: tuple[float, float] = (62, 92),
                        makers: tuple[int, ...] = (129, 270, 821, 423), start: str = "2000-05-25", days: int = 60,
                        stock: tuple[int, int] = (100, 500)) -> DataFrame:
    """Items in a price range from listed manufacturers with a moderate stock reading
    in a date range and at least one store line."""
    return _stocked_items(tables(spark, source), "store_sales", "ss_item_sk", price, makers, start, days, stock)


def _volatility(t: Tables, year: int, months: tuple[int, int], first_cov: float | None) -> DataFrame:
    """Warehouse-item pairs whose stock coefficient of variation exceeds 1 in both
    months. Both months' statistics come from one conditional aggregation per
    (warehouse, item), so the months pair up without a self-join."""
    keys = cal.month_keys(year, months[0], months[1] - months[0] + 1)
    inv = dated(t["inventory"], t["date_dim"], "inv_date_sk",
                (F.col("d_year") == year) & F.col("d_moy").isin(*months), keys, ["d_moy"])
    items = t["item"].select("i_item_sk")
    inv = inv.filter(F.col("inv_warehouse_sk").isNotNull()).join(items, inv.inv_item_sk == items.i_item_sk, "left_semi")
    per = stock_volatility(inv, ["inv_warehouse_sk", "inv_item_sk"], "d_moy", months)
    kept = per.filter((F.col("rows1") > 0) & (F.col("rows2") > 0) & (F.col("cov1") > 1) & (F.col("cov2") > 1))
    if first_cov is not None:
        kept = kept.filter(F.col("cov1") > first_cov)
    df = kept.select(F.col("inv_warehouse_sk").alias("w_warehouse_sk1"), F.col("inv_item_sk").alias("i_item_sk1"),
                     F.lit(months[0]).alias("d_moy1"), "mean1", "cov1",
                     F.col("inv_warehouse_sk").alias("w_warehouse_sk2"), F.col("inv_item_sk").alias("i_item_sk2"),
                     F.lit(months[1]).alias("d_moy2"), "mean2", "cov2")
    df = conform(df, "w_warehouse_sk1 bigint, i_item_sk1 bigint, d_moy1 int, mean1 bigint, cov1 double, "
                     "w_warehouse_sk2 bigint, i_item_sk2 bigint, d_moy2 int, mean2 bigint, cov2 double")
    return ordered(df, ["w_warehouse_sk1", "i_item_sk1", "d_moy1", "mean1", "cov1", "d_moy2", "mean2", "cov2"])


def volatile_inventory(spark: SparkSession, source: str | Tables, year: int = 2001, months: tuple[int, int] = (1, 2)) -> DataFrame:
    """Warehouse-item pairs whose stock deviation exceeded its (integer) mean in both
    of two consecutive months."""
    return _volatility(tables(spark, source), year, months, None)


def very_volatile_inventory(spark: SparkSession, source: str | Tables, year: int = 2001, months: tuple[int, int] = (1, 2),
                            first_cov: float = 1.5) -> DataFrame:
    """``volatile_inventory`` with the first month's variation above ``first_cov``."""
    return _volatility(tables(spark, source), year, months, first_cov)

# Item profiles of the maker report: (category, colours, units, sizes).
MAKER_PROFILES = (
    ("Women", ("powder", "khaki"), ("Ounce", "Oz"), ("medium", "extra large")),
    ("Women", ("brown", "honeydew"), ("Bunch", "Ton"), ("N/A", "small")),
    ("Men", ("floral", "deep"), ("N/A", "Dozen"), ("petite", "large")),
    ("Men", ("light", "cornflower"), ("Box", "Pound"), ("medium", "extra large")),
    ("Women", ("midnight", "snow"), ("Pallet", "Gross"), ("medium", "extra large")),
    ("Women", ("cyan", "papaya"), ("Cup", "Dram"), ("N/A", "small")),
    ("Men", ("orange", "frosted"), ("Each", "Tbl"), ("petite", "large")),
    ("Men", ("forest", "ghost"), ("Lb", "Bundle"), ("medium", "extra large")),
)


def products_of_matching_makers(spark: SparkSession, source: str | Tables, makers: tuple[int, int] = (738, 778),
                                profiles=MAKER_PROFILES) -> DataFrame:
    """Distinct product names of manufacturers in an id range whose manufacturer name
    also makes an item matching one of the profiles."""
    t = tables(spark, source)
    cond = None
    for category, colors, units, sizes in profiles:
        c = ((F.col("i_category") == category) & F.col("i_color").isin(*colors) & F.col("i_units").isin(*units)
             & F.col("i_size").isin(*sizes))
        cond = c if cond is None else cond | c
    names = t["item"].filter(cond & F.col("i_manufact").isNotNull()).select("i_manufact").distinct()
    df = (t["item"].filter(F.col("i_manufact_id").between(*makers))
          .join(names, "i_manufact", "left_semi").select("i_product_name").distinct())
    return top(conform(df, "i_product_name string"), ["i_product_name"])
