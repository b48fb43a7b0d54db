"""Fact rows that reports lose: keys that are NULL or have no row in their table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.arith import conform
from tillroll.sources import schema as _schema
from tillroll.sources.tables import Tables, tables

# Ending of a fact's key column -> the table it points into and that table's key.
TARGETS = {
    "date_sk": ("date_dim", "d_date_sk"),
    "item_sk": ("item", "i_item_sk"),
    "store_sk": ("store", "s_store_sk"),
    "customer_sk": ("shopper", "c_customer_sk"),
    "addr_sk": ("customer_address", "ca_address_sk"),
    "cdemo_sk": ("customer_demographics", "cd_demo_sk"),
    "hdemo_sk": ("household_demographics", "hd_demo_sk"),
    "promo_sk": ("promotion", "p_promo_sk"),
}

# Returns -> the sales they belong to, joined on ticket or order number and item.
RETURNS = {
    "store_returns": (("sr_ticket_number", "sr_item_sk"), "store_sales", ("ss_ticket_number", "ss_item_sk")),
    "catalog_returns": (("cr_order_number", "cr_item_sk"), "catalog_sales", ("cs_order_number", "cs_item_sk")),
    "web_returns": (("wr_order_number", "wr_item_sk"), "web_sales", ("ws_order_number", "ws_item_sk")),
}


def _faults(counted: DataFrame, known: DataFrame, on: list[str]) -> DataFrame:
    """Rows and distinct keys per check ``of`` in ``counted`` (one row per key, ``n`` rows each) that ``known`` lacks."""
    unset = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in on])
    lost = ~unset & F.col("found").isNull()
    rows = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0))
    return (counted.join(known.withColumn("found", F.lit(True)), on, "left").groupBy("of")
            .agg(F.sum("n").alias("row_count"), rows(unset).alias("null_rows"), rows(lost).alias("orphan_rows"),
                 F.count(F.when(lost, 1)).alias("orphan_keys")))


def orphan_key_report(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per fact and key column: rows, rows without a key, and rows and distinct keys
    that the table they point into lacks. Returns are also checked against their sales.

    Every fact is read once for all its keys, and rows are counted per key before
    anything is joined, so a key that very many rows share costs one row. Checks and
    tables go by number until the end: numbers are counted much faster than names."""
    t = tables(spark, source)
    number_of = {table: k for k, (table, _) in enumerate(TARGETS.values())}
    counted, checked = [], []
    for fact in _schema.FACTS:
        keys = [(c, table) for c in _schema.columns(fact) for end, (table, _) in TARGETS.items() if c.endswith("_" + end)]
        key = F.explode(F.array(*[F.struct(F.lit(len(checked) + k).alias("of"), F.lit(number_of[table]).alias("target"), F.col(c).alias("key"))
                                  for k, (c, table) in enumerate(keys)])).alias("k")
        checked += [(fact, c, table) for c, table in keys]
        counted.append(t[fact].select(key).select("k.*").groupBy("of", "target", "key").agg(F.count(F.lit(1)).alias("n")))
    # A fact without rows still reports its keys.
    counted.append(spark.createDataFrame([(k, number_of[table], None, 0) for k, (_, _, table) in enumerate(checked)],
                                         "of int, target int, key bigint, n bigint"))
    known = reduce(DataFrame.unionByName, [t[table].select(F.lit(number_of[table]).alias("target"), F.col(key).cast("bigint").alias("key"))
                                           for table, key in TARGETS.values()]).distinct()
    parts = [_faults(reduce(DataFrame.unionByName, counted), known, ["target", "key"])]
    for fact, ((number, item), sales, (sold_number, sold_item)) in RETURNS.items():
        pairs = t[fact].groupBy(F.col(number).alias("number"), F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("n"))
        pairs = pairs.unionByName(spark.createDataFrame([(None, None, 0)], "number bigint, item bigint, n bigint"))
        sold = t[sales].select(F.col(sold_number).alias("number"), F.col(sold_item).alias("item")).distinct()
        parts.append(_faults(pairs.withColumn("of", F.lit(len(checked))), sold, ["number", "item"]))
        checked.append((fact, number, sales))
    names = spark.createDataFrame([(k, *c) for k, c in enumerate(checked)], "of int, table_name string, key_column string, target string")
    return conform(reduce(DataFrame.unionByName, parts).join(F.broadcast(names), "of"),
                   "table_name string, key_column string, target string, row_count bigint, null_rows bigint, "
                   "orphan_rows bigint, orphan_keys bigint")
