"""Fact-to-fact reports: a sale, its return and a later purchase of the same item;
channel mixes per item; customer value segments; ranked extremes; running totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.functions.arith import conform, int_div, ordered, top
from tillroll.operators.channels import CHANNELS, returns, sales, stack_channels
from tillroll.operators.extremes import rank_extremes, rank_overall
from tillroll.operators.mix import channel_mix
from tillroll.operators.peers import exact
from tillroll.operators.rebuy import moment_stats, rebuy_totals, summed_moments, weighted_moments
from tillroll.operators.running import cumulative_crossover
from tillroll.operators.segments import top_spenders, value_segments
from tillroll.operators.star import dated, name_totals
from tillroll.sources.tables import Tables, tables


def _rebuy_chain(t: Tables, store_days, store_keys, later_days, later_keys, catalog_days, catalog_keys,
                 store_cols: list[str]) -> DataFrame:
    """Store line -> its return (same ticket, item and customer) -> catalog lines of
    the same item billed to the returning customer.

    Every matching triple counts as a row. Catalog lines are first reduced to one
    row per (customer, item) with their count and sums, so a customer or item with
    many catalog lines adds one row to the join instead of a row per triple; the
    reports multiply store-side measures by that count."""
    dd = t["date_dim"]
    ss = dated(t["store_sales"].select("ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_customer_sk",
                                       "ss_ticket_number", "ss_quantity", "ss_net_profit"),
               dd, "ss_sold_date_sk", store_days, store_keys)
    sr = dated(t["store_returns"].select("sr_returned_date_sk", "sr_item_sk", "sr_customer_sk", "sr_ticket_number",
                                         "sr_return_quantity", "sr_net_loss"),
               dd, "sr_returned_date_sk", later_days, later_keys)
    cs = dated(t["catalog_sales"].select("cs_sold_date_sk", "cs_item_sk", "cs_bill_customer_sk", "cs_quantity",
                                         "cs_net_profit"),
               dd, "cs_sold_date_sk", catalog_days, catalog_keys)
    cs_agg = rebuy_totals(cs, ["cs_bill_customer_sk", "cs_item_sk"], {"cs_profit": F.col("cs_net_profit")},
                          {"catalog_sales_quantity": F.col("cs_quantity")})
    items = t["item"].select("i_item_sk", "i_item_id", "i_item_desc")
    stores = t["store"].select("s_store_sk", *store_cols)
    chain = (ss.join(sr, (ss.ss_customer_sk == sr.sr_customer_sk) & (ss.ss_item_sk == sr.sr_item_sk)
                     & (ss.ss_ticket_number == sr.sr_ticket_number))
             .join(cs_agg, (F.col("sr_customer_sk") == cs_agg.cs_bill_customer_sk)
                   & (F.col("sr_item_sk") == cs_agg.cs_item_sk)))
    return (chain.join(items, F.col("ss_item_sk") == items.i_item_sk)
            .join(stores, F.col("ss_store_sk") == stores.s_store_sk))


def rebuy_quantity_stats(spark: SparkSession, source: str | Tables, year: int = 2001) -> DataFrame:
    """Items bought in store in the first quarter, returned and bought again by
    catalog by the third: count, integer mean, deviation and variation of the three
    quantities per item and store state."""
    t = tables(spark, source)
    q1 = F.col("d_quarter_name") == f"{year}Q1"
    q13 = F.col("d_quarter_name").isin(f"{year}Q1", f"{year}Q2", f"{year}Q3")
    k1, k13 = cal.quarter_keys(year, 1), cal.quarter_keys(year, 1, 3)
    chain = _rebuy_chain(t, q1, k1, q13, k13, q13, k13, ["s_state"])
    grouped = chain.groupBy("i_item_id", "i_item_desc", "s_state").agg(
        *weighted_moments("store_sales_quantity", F.col("ss_quantity"), F.col("n_rebuys")),
        *weighted_moments("store_returns_quantity", F.col("sr_return_quantity"), F.col("n_rebuys")),
        *summed_moments("catalog_sales_quantity"))
    for src in ("store_sales_quantity", "store_returns_quantity", "catalog_sales_quantity"):
        grouped = moment_stats(grouped, src, src)
    # The catalog deviation column reports the coefficient of variation.
    grouped = grouped.withColumn("catalog_sales_quantitystdev", F.col("catalog_sales_quantitycov"))
    cols = ["i_item_id string", "i_item_desc string", "s_state string"]
    for src in ("store_sales_quantity", "store_returns_quantity", "catalog_sales_quantity"):
        cols += [f"{src}count bigint", f"{src}ave bigint", f"{src}stdev double", f"{src}cov double"]
    df = conform(grouped, ", ".join(cols))
    return top(df, ["i_item_id", "i_item_desc", "s_state"])


def rebuy_profit(spark: SparkSession, source: str | Tables, year: int = 2001, month: int = 4, last_month: int = 10) -> DataFrame:
    """Items bought in store in one month, returned and bought by catalog by a later
    month: store profit, return loss and catalog profit per item and store."""
    t = tables(spark, source)
    m = (F.col("d_year") == year) & (F.col("d_moy") == month)
    later = (F.col("d_year") == year) & F.col("d_moy").between(month, last_month)
    km, kl = cal.month_keys(year, month), cal.month_keys(year, month, last_month - month + 1)
    chain = _rebuy_chain(t, m, km, later, kl, later, kl, ["s_store_id", "s_store_name"])
    df = (chain.groupBy("i_item_id", "i_item_desc", "s_store_id", "s_store_name")
          .agg(F.sum(F.col("ss_net_profit") * F.col("n_rebuys")).alias("store_sales_profit"),
               F.sum(F.col("sr_net_loss") * F.col("n_rebuys")).alias("store_returns_loss"),
               F.sum("cs_profit").alias("catalog_sales_profit")))
    df = conform(df, "i_item_id string, i_item_desc string, s_store_id string, s_store_name string, "
                     "store_sales_profit decimal(17,2), store_returns_loss decimal(17,2), catalog_sales_profit decimal(17,2)")
    return top(df, ["i_item_id", "i_item_desc", "s_store_id", "s_store_name"])


def rebuy_quantities(spark: SparkSession, source: str | Tables, year: int = 1999, month: int = 9, last_month: int = 12,
                     catalog_years: int = 3) -> DataFrame:
    """Items bought in store in one month, returned by a later month and bought by
    catalog within ``catalog_years`` years: quantities per item and store."""
    t = tables(spark, source)
    m = (F.col("d_year") == year) & (F.col("d_moy") == month)
    later = (F.col("d_year") == year) & F.col("d_moy").between(month, last_month)
    cat_years = F.col("d_year").between(year, year + catalog_years - 1)
    chain = _rebuy_chain(t, m, cal.month_keys(year, month), later,
                         cal.month_keys(year, month, last_month - month + 1), cat_years,
                         cal.year_keys(year, year + catalog_years - 1), ["s_store_id", "s_store_name"])
    df = (chain.groupBy("i_item_id", "i_item_desc", "s_store_id", "s_store_name")
          .agg(F.sum(F.col("ss_quantity") * F.col("n_rebuys")).alias("store_sales_quantity"),
               F.sum(F.col("sr_return_quantity") * F.col("n_rebuys")).alias("store_returns_quantity"),
               F.sum("catalog_sales_quantity_s").cast("bigint").alias("catalog_sales_quantity")))
    df = conform(df, "i_item_id string, i_item_desc string, s_store_id string, s_store_name string, "
                     "store_sales_quantity bigint, store_returns_quantity bigint, catalog_sales_quantity bigint")
    return top(df, ["i_item_id", "i_item_desc", "s_store_id", "s_store_name"])


def _days_of_weeks(t: Tables, days: tuple[str, ...]) -> DataFrame:
    """Calendar rows of the weeks (``d_week_seq``) holding the given dates."""
    dd = t["date_dim"]
    weeks = dd.filter(F.col("d_date").isin(*[F.lit(d).cast("date") for d in days])).select(
        F.col("d_week_seq").alias("_wk")).distinct()
    return dd.join(F.broadcast(weeks), F.col("d_week_seq") == F.col("_wk"), "left_semi")


def balanced_channel_items(spark: SparkSession, source: str | Tables, week_of: str = "2000-01-03",
                           band: tuple[float, float] = (0.9, 1.1)) -> DataFrame:
    """Items whose store, catalog and web revenue in one week are pairwise within
    ``band`` of each other, with each channel's share and the mean."""
    t = tables(spark, source)
    days = _days_of_weeks(t, (week_of,))
    keys = cal.week_keys(week_of)
    frames = {ch: dated(sales(t, ch, ["sold_date_sk", "item_sk", "ext_sales_price"]), days, "sold_date_sk", None, keys)
              for ch in CHANNELS}
    stacked = stack_channels(frames)
    items = t["item"].select("i_item_sk", "i_item_id")
    joined = stacked.join(items, stacked.item_sk == items.i_item_sk)
    per = channel_mix(joined, F.col("i_item_id").alias("item_id"), "ext_sales_price",
                      {"store": "ss_item_rev", "catalog": "cs_item_rev", "web": "ws_item_rev"})
    lo, hi = exact(band[0]), exact(band[1])
    cond = None
    for a in ("ss", "cs", "ws"):
        for b in ("ss", "cs", "ws"):
            if a != b:
                c = F.col(f"{a}_item_rev").between(lo * F.col(f"{b}_item_rev"), hi * F.col(f"{b}_item_rev"))
                cond = c if cond is None else cond & c
    total = F.col("ss_item_rev") + F.col("cs_item_rev") + F.col("ws_item_rev")
    df = per.filter(cond).select(
        "item_id",
        *[x for p in ("ss", "cs", "ws") for x in (
            F.col(f"{p}_item_rev"),
            (F.try_divide(F.col(f"{p}_item_rev").cast("double"), total.cast("double")) / 3 * 100).alias(f"{p}_dev"))],
        (total.cast("double") / 3).alias("average"))
    df = conform(df, "item_id string, ss_item_rev decimal(17,2), ss_dev double, cs_item_rev decimal(17,2), "
                     "cs_dev double, ws_item_rev decimal(17,2), ws_dev double, average double")
    return top(df, ["item_id", "ss_item_rev"])


def return_mix_by_channel(spark: SparkSession, source: str | Tables,
                          days: tuple[str, ...] = ("2000-06-30", "2000-09-27", "2000-11-17")) -> DataFrame:
    """Returned quantity per item id in all three channels during the weeks of the
    given dates, with each channel's share (integer quotient, so 0 unless one
    channel holds every unit) and the mean."""
    t = tables(spark, source)
    cal_rows = _days_of_weeks(t, days)
    keys = cal.cover(*[cal.week_keys(d) for d in days])
    frames = {ch: dated(returns(t, ch, ["returned_date_sk", "item_sk", "return_quantity"]), cal_rows,
                        "returned_date_sk", None, keys) for ch in CHANNELS}
    stacked = stack_channels(frames)
    items = t["item"].select("i_item_sk", "i_item_id")
    joined = stacked.join(items, stacked.item_sk == items.i_item_sk)
    joined = joined.withColumn("return_quantity", F.col("return_quantity").cast("bigint"))
    per = channel_mix(joined, F.col("i_item_id").alias("item_id"), "return_quantity",
                      {"store": "sr_item_qty", "catalog": "cr_item_qty", "web": "wr_item_qty"})
    total = F.col("sr_item_qty") + F.col("cr_item_qty") + F.col("wr_item_qty")
    df = per.select("item_id", *[x for p in ("sr", "cr", "wr") for x in (
        F.col(f"{p}_item_qty"), (int_div(F.col(f"{p}_item_qty"), total).cast("double") / 3.0 * 100).alias(f"{p}_dev"))],
        (total / 3.0).alias("average"))
    df = conform(df, "item_id string, sr_item_qty bigint, sr_dev double, cr_item_qty bigint, cr_dev double, "
                     "wr_item_qty bigint, wr_dev double, average double")
    return top(df, ["item_id", "sr_item_qty"])


def store_loyalty_ratio(spark: SparkSession, source: str | Tables, year: int = 2000) -> DataFrame:
    """Unreturned store purchases of one year per item and customer who also bought
    the item unreturned by web or catalog, with the store-to-other quantity ratio."""
    t = tables(spark, source)
    keys = cal.year_keys(year)
    groups = {}
    for ch in CHANNELS:
        lines = sales(t, ch, ["sold_date_sk", "item_sk", "customer_sk", "order_number", "quantity",
                              "wholesale_cost", "sales_price"])
        lines = dated(lines, t["date_dim"], "sold_date_sk", F.col("d_year") == year, keys, ["d_year"])
        rets = returns(t, ch, ["order_number", "item_sk"])
        kept = lines.join(rets, ["order_number", "item_sk"], "left_anti")
        groups[ch] = kept.groupBy("d_year", "item_sk", "customer_sk").agg(
            F.sum("quantity").alias(f"{ch}_qty"), F.sum("wholesale_cost").alias(f"{ch}_wc"),
            F.sum("sales_price").alias(f"{ch}_sp"))
    on = ["d_year", "item_sk", "customer_sk"]
    joined = groups["store"].join(groups["web"], on, "left").join(groups["catalog"], on, "left")
    z = F.lit(0)
    other_qty = F.coalesce(F.col("web_qty"), z) + F.coalesce(F.col("catalog_qty"), z)
    df = joined.filter((F.coalesce(F.col("web_qty"), z) > 0) | (F.coalesce(F.col("catalog_qty"), z) > 0)).select(
        F.col("d_year").alias("ss_sold_year"), F.col("item_sk").alias("ss_item_sk"),
        F.col("customer_sk").alias("ss_customer_sk"),
        int_div(F.col("store_qty"), other_qty).alias("ratio"),
        F.col("store_qty"), F.col("store_wc").alias("store_wholesale_cost"), F.col("store_sp").alias("store_sales_price"),
        other_qty.alias("other_chan_qty"),
        (F.coalesce(F.col("web_wc"), z) + F.coalesce(F.col("catalog_wc"), z)).alias("other_chan_wholesale_cost"),
        (F.coalesce(F.col("web_sp"), z) + F.coalesce(F.col("catalog_sp"), z)).alias("other_chan_sales_price"))
    df = conform(df, "ss_sold_year int, ss_item_sk bigint, ss_customer_sk bigint, ratio bigint, store_qty bigint, "
                     "store_wholesale_cost decimal(17,2), store_sales_price decimal(17,2), other_chan_qty bigint, "
                     "other_chan_wholesale_cost decimal(17,2), other_chan_sales_price decimal(17,2)")
    return top(df, ["ss_sold_year", "ss_item_sk", "ss_customer_sk", "store_qty desc", "store_wholesale_cost desc",
                    "store_sales_price desc", "other_chan_qty", "other_chan_wholesale_cost", "other_chan_sales_price",
                    "ratio"])


def _best_customer_lines(t: Tables, first_year: int, last_year: int, year: int, month: int, fraction: float,
                         min_lines: int) -> DataFrame:
    """Catalog and web lines of one month (channel tagged, with ``sales`` = quantity x
    list price) of frequently sold items bought by the best store customers."""
    dd = t["date_dim"]
    keys = cal.year_keys(first_year, last_year)
    ss = t["store_sales"].select("ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_quantity", "ss_sales_price")
    # Frequent items: more than ``min_lines`` store lines on one day. Lines are counted by
    # item key, and only the frequent keys are looked up.
    days = dated(ss, dd, "ss_sold_date_sk", F.col("d_year").between(first_year, last_year), keys, ["d_date"])
    often = (days.groupBy("ss_item_sk", "d_date").agg(F.count(F.lit(1)).alias("cnt"))
             .filter(F.col("cnt") > min_lines).select("ss_item_sk").distinct())
    frequent = t["item"].select("i_item_sk").join(often, F.col("i_item_sk") == F.col("ss_item_sk"), "left_semi")
    # Best customers: one pass over all store lines gives each customer's all-time
    # spend and spend within the years (calendar rows flag the years).
    shoppers = t["shopper"].select("c_customer_sk")
    in_years = F.broadcast(dd.filter(F.col("d_year").between(first_year, last_year)).select(
        F.col("d_date_sk").alias("year_day"), F.lit(True).alias("in_years")))
    spent = ss.join(in_years, F.col("ss_sold_date_sk") == F.col("year_day"), "left")
    best = top_spenders(spent, "ss_customer_sk", F.col("ss_quantity") * F.col("ss_sales_price"),
                        F.col("in_years").isNotNull(), fraction, shoppers).select(F.col("ss_customer_sk").alias("best_sk"))
    mkeys = cal.month_keys(year, month)
    frames = {}
    for ch in ("catalog", "web"):
        frames[ch] = dated(sales(t, ch, ["sold_date_sk", "item_sk", "customer_sk", "quantity", "list_price"]), dd,
                           "sold_date_sk", (F.col("d_year") == year) & (F.col("d_moy") == month), mkeys)
    lines = stack_channels(frames)
    return (lines.join(frequent, lines.item_sk == frequent.i_item_sk, "left_semi")
            .join(best, F.col("customer_sk") == best.best_sk, "left_semi")
            .withColumn("sales", F.col("quantity") * F.col("list_price")))


def best_customer_frequent_sales(spark: SparkSession, source: str | Tables, first_year: int = 2000, last_year: int = 2003,
                                 year: int = 2000, month: int = 2, fraction: float = 0.95, min_lines: int = 4) -> DataFrame:
    """One month's catalog plus web sales of frequently sold items to customers whose
    all-time store spend exceeds ``fraction`` of the top spender's."""
    lines = _best_customer_lines(tables(spark, source), first_year, last_year, year, month, fraction, min_lines)
    return conform(lines.agg(F.sum("sales").alias("total")), "total decimal(38,2)")


def best_customer_frequent_detail(spark: SparkSession, source: str | Tables, first_year: int = 2000, last_year: int = 2003,
                                  year: int = 2000, month: int = 2, fraction: float = 0.95, min_lines: int = 4) -> DataFrame:
    """The same sales per customer name; catalog and web stay separate rows."""
    t = tables(spark, source)
    lines = _best_customer_lines(t, first_year, last_year, year, month, fraction, min_lines)
    shoppers = t["shopper"].select("c_customer_sk", "c_last_name", "c_first_name")
    df = (lines.join(shoppers, lines.customer_sk == shoppers.c_customer_sk)
          .groupBy("channel", "c_last_name", "c_first_name").agg(F.sum("sales").alias("sales"))
          .drop("channel"))
    return top(conform(df, "c_last_name string, c_first_name string, sales decimal(38,2)"),
               ["c_last_name", "c_first_name", "sales"])


def revenue_segments(spark: SparkSession, source: str | Tables, category: str = "Women", klass: str = "maternity",
                     year: int = 1998, month: int = 12, width: int = 50) -> DataFrame:
    """Customers who bought items of one category and class by catalog or web in one
    month, binned by their store revenue over the next three months.

    A store line counts once per store in the customer's home county and state, so
    stores are counted per (county, state) and multiply the line's amount."""
    t = tables(spark, source)
    dd = t["date_dim"]
    mkeys = cal.month_keys(year, month)
    items = t["item"].filter((F.col("i_category") == category) & (F.col("i_class") == klass)).select("i_item_sk")
    frames = {}
    for ch in ("catalog", "web"):
        lines = dated(sales(t, ch, ["sold_date_sk", "item_sk", "customer_sk"]), dd, "sold_date_sk",
                      (F.col("d_year") == year) & (F.col("d_moy") == month), mkeys)
        frames[ch] = lines.join(items, lines.item_sk == items.i_item_sk, "left_semi").select("customer_sk")
    buyers = frames["catalog"].unionByName(frames["web"])
    shoppers = t["shopper"].select("c_customer_sk", "c_current_addr_sk")
    cohort = shoppers.join(buyers, shoppers.c_customer_sk == buyers.customer_sk, "left_semi")
    seq = (year - 1900) * 12 + month - 1
    later = dated(t["store_sales"].select("ss_sold_date_sk", "ss_customer_sk", "ss_ext_sales_price"), dd,
                  "ss_sold_date_sk", F.col("d_month_seq").between(seq + 1, seq + 3), cal.month_seq_keys(seq + 1, seq + 3))
    addrs = t["customer_address"].select("ca_address_sk", "ca_county", "ca_state")
    store_counts = t["store"].groupBy("s_county", "s_state").agg(F.count(F.lit(1)).alias("n_stores"))
    located = (cohort.join(addrs, cohort.c_current_addr_sk == addrs.ca_address_sk)
               .join(store_counts, (F.col("ca_county") == store_counts.s_county) & (F.col("ca_state") == store_counts.s_state))
               .select("c_customer_sk", "n_stores"))
    revenue = (later.join(located, later.ss_customer_sk == located.c_customer_sk)
               .groupBy("c_customer_sk").agg(F.sum(F.col("ss_ext_sales_price") * F.col("n_stores")).alias("revenue")))
    df = value_segments(revenue, "revenue", width)
    return top(conform(df, "segment int, num_customers bigint, segment_base int"), ["segment", "num_customers"])


def best_worst_items(spark: SparkSession, source: str | Tables, store_sk: int = 4, factor: float = 0.9,
                     keep: int = 10) -> DataFrame:
    """At one store, items with mean profit above ``factor`` times the mean profit of
    the store's lines without an address, ranked from the bottom and the top and
    paired by rank (ties multiply or leave ranks unpaired)."""
    t = tables(spark, source)
    lines = t["store_sales"].filter(F.col("ss_store_sk") == store_sk).select("ss_item_sk", "ss_addr_sk", "ss_net_profit")
    # One pass: each item's mean profit, and its share of the no-address lines from
    # which the baseline mean is summed.
    no_addr = F.when(F.col("ss_addr_sk").isNull(), F.col("ss_net_profit"))
    # An exact quotient tells means apart that agree in the decimals an average keeps.
    mean = F.try_divide(F.sum("ss_net_profit").cast("decimal(19,2)"), F.count("ss_net_profit").cast("decimal(19,0)"))
    per_item = lines.groupBy("ss_item_sk").agg(mean.alias("rank_col"),
                                               F.sum(no_addr).alias("_base_sum"), F.count(no_addr).alias("_base_cnt"))
    # Items without any profit count for nothing. As the condition names every total, all uses
    # of the totals need the same columns, and the store's lines are read once.
    per_item = per_item.filter(F.coalesce("rank_col", "_base_sum").isNotNull() | (F.col("_base_cnt") > 0))
    baseline = per_item.agg((F.sum("_base_sum") / F.sum("_base_cnt")).alias("baseline"))
    means = (per_item.crossJoin(F.broadcast(baseline))
             .filter(F.col("rank_col") > exact(factor) * F.col("baseline")).drop("_base_sum", "_base_cnt"))
    pairs = rank_extremes(means, "ss_item_sk", "rank_col", keep)
    items = t["item"].select("i_item_sk", "i_product_name")
    low = items.select(F.col("i_item_sk").alias("low_sk"), F.col("i_product_name").alias("best_performing"))
    high = items.select(F.col("i_item_sk").alias("high_sk"), F.col("i_product_name").alias("worst_performing"))
    df = (name_totals(name_totals(pairs, low, "low_ss_item_sk", "low_sk"), high, "high_ss_item_sk", "high_sk")
          .select("rnk", "best_performing", "worst_performing"))
    return top(conform(df, "rnk int, best_performing string, worst_performing string"), ["rnk"])


def return_ratio_ranks(spark: SparkSession, source: str | Tables, year: int = 2001, month: int = 12,
                       min_return: float = 10000, keep: int = 10) -> DataFrame:
    """Per channel, one month's items with the lowest ``keep`` ranks of returned
    quantity ratio or returned money ratio, over profitable lines with large returns."""
    t = tables(spark, source)
    keys = cal.month_keys(year, month)
    per_channel = []
    for ch in ("web", "catalog", "store"):
        lines = dated(sales(t, ch, ["sold_date_sk", "item_sk", "order_number", "quantity", "net_paid", "net_profit"]),
                      t["date_dim"], "sold_date_sk", (F.col("d_year") == year) & (F.col("d_moy") == month), keys)
        lines = lines.filter((F.col("net_profit") > 1) & (F.col("net_paid") > 0) & (F.col("quantity") > 0))
        rets = returns(t, ch, ["order_number", "item_sk", "return_quantity", "return_amt"]).filter(
            F.col("return_amt") > F.lit(min_return))
        per_channel.append(lines.join(rets, ["order_number", "item_sk"]).groupBy("item_sk").agg(
            (F.sum(F.coalesce(F.col("return_quantity"), F.lit(0))).cast("decimal(19,0)")
             / F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("decimal(19,0)")).alias("return_ratio"),
            (F.sum(F.coalesce(F.col("return_amt"), F.lit(0))) / F.sum(F.coalesce(F.col("net_paid"), F.lit(0)))).alias("currency_ratio"))
            .select(F.lit(ch).alias("channel"), "*"))
    per = reduce(DataFrame.unionByName, per_channel)
    low = (rank_overall(per, {"return_rank": "return_ratio", "currency_rank": "currency_ratio"}, ["channel"])
           .filter((F.col("return_rank") <= keep) | (F.col("currency_rank") <= keep))
           .select("channel", F.col("item_sk").alias("item"), F.col("return_ratio").cast("double").alias("return_ratio"),
                   "return_rank", "currency_rank"))
    # The web channel shows 100 rows at most.
    place = F.row_number().over(Window.partitionBy("channel").orderBy("return_rank", "currency_rank", "item"))
    df = low.withColumn("place", place).filter((F.col("channel") != "web") | (F.col("place") <= 100))
    df = conform(df, "channel string, item bigint, return_ratio double, return_rank int, currency_rank int")
    return ordered(df, ["channel", "return_rank", "currency_rank", "item"])


def cumulative_web_over_store(spark: SparkSession, source: str | Tables, first_seq: int = 1200, last_seq: int = 1211) -> DataFrame:
    """Item-days when cumulative web sales exceed cumulative store sales, carrying the
    last known totals across days one channel did not sell the item."""
    t = tables(spark, source)
    keys = cal.month_seq_keys(first_seq, last_seq)

    def daily(ch: str) -> DataFrame:
        lines = dated(sales(t, ch, ["sold_date_sk", "item_sk", "sales_price"]).filter(F.col("item_sk").isNotNull()),
                      t["date_dim"], "sold_date_sk", F.col("d_month_seq").between(first_seq, last_seq), keys, ["d_date"])
        return lines.select("item_sk", "d_date", "sales_price")

    df = (cumulative_crossover(daily("web"), daily("store"), "item_sk", "d_date", "sales_price", "web_sales",
                               "store_sales")
          .withColumnRenamed("web_sales_cumulative", "web_cumulative")
          .withColumnRenamed("store_sales_cumulative", "store_cumulative"))
    df = conform(df, "item_sk bigint, d_date date, web_sales decimal(17,2), store_sales decimal(17,2), "
                     "web_cumulative decimal(17,2), store_cumulative decimal(17,2)")
    return top(df, ["item_sk", "d_date"])
