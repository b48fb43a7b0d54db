"""Enlarge the retail dataset with new items, customers, addresses and orders, so that
joins and distinct counts grow with it.

Every copy after the first has keys of its own, shifted or marked alike in all tables
that hold them. Each copy therefore joins within itself as the source does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import schema as _schema
from tillroll.sources.tables import Tables, tables
from tillroll.sources.workspace import finish_output, run_id, work_path

GROWN = (*_schema.FACTS, "item", "shopper", "customer_address")
KEPT = ("date_dim", "store", "customer_demographics", "household_demographics", "income_band", "promotion")

# Key -> endings of the columns that hold it.
NUMBERS = {
    "item": ("_item_sk",),
    "customer": ("_customer_sk",),
    "address": ("_addr_sk", "_address_sk"),
    "ticket": ("_ticket_number",),
    "order": ("_order_number",),
}
IDS = ("i_item_id", "c_customer_id", "ca_address_id")


def _number(column: str) -> str | None:
    return next((key for key, ends in NUMBERS.items() if column.endswith(ends)), None)


def key_column(name: str, columns: list[str]) -> str:
    """The key that tells a table's growth: ticket or order number, the item of stock readings, else the first column."""
    if name == "inventory":
        return "inv_item_sk"
    return next((c for c in columns if _number(c) in ("ticket", "order")), columns[0])


def key_spans(t: Tables) -> dict[str, int]:
    """Per key, how far apart copies must be: the width of the range its values take in any table.

    For ids, one more than the longest run of ``+`` that ends any of them."""
    parts = []
    for name in GROWN:
        df = t[name]
        marks = {c: _number(c) for c in df.columns if _number(c)}
        sides = [F.struct(F.lit(key).alias("key"), F.min(c).cast("long").alias("lo"), F.max(c).cast("long").alias("hi"))
                 for c, key in marks.items()]
        sides += [F.struct(F.lit("id").alias("key"), F.lit(0).cast("long").alias("lo"),
                           F.max(F.length(F.regexp_extract(c, r"(\+*)$", 1))).cast("long").alias("hi"))
                  for c in df.columns if c in IDS]
        parts.append(df.agg(F.array(*sides).alias("s")).select(F.explode("s").alias("s")).select("s.*"))
    spans = reduce(DataFrame.unionByName, parts).groupBy("key").agg((F.max("hi") - F.min("lo") + 1).alias("span"))
    return {r["key"]: r["span"] or 1 for r in spans.collect()}  # one row per kind of key


def _own(column: str, spans: dict[str, int]) -> Column:
    """The column's value in copy ``copy``; the first copy keeps the stored one."""
    if column in IDS:
        # No stored id ends in that many "+", and the number before them tells the copies apart.
        mark = F.concat(F.lit("."), F.col("copy").cast("string"), F.lit("+" * spans["id"]))
        return F.when(F.col("copy") == 0, F.col(column)).otherwise(F.concat(column, mark)).alias(column)
    key = _number(column)
    return (F.col(column) + F.col("copy") * F.lit(spans[key])).alias(column) if key else F.col(column)


def grow_tables(t: Tables, factor: int, partitions: int | None = None) -> dict[str, DataFrame]:
    """Every table, those in ``GROWN`` ``factor`` times. ``partitions`` spreads their rows
    before they multiply, which evens out the tasks of a large factor."""
    if factor < 1 or factor != int(factor):
        raise ValueError("factor must be a whole number from 1")
    out = {name: t[name] for name in t.names(GROWN + KEPT)}
    if factor == 1:
        return out
    spans = key_spans(t)
    for name in GROWN:
        df = t[name].repartition(partitions) if partitions else t[name]
        copies = df.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(factor - 1).cast("long"))))
        out[name] = copies.select(*[_own(c, spans) for c in df.columns])
    return out


def grow_retail_dataset(spark: SparkSession, source: str | Tables, factor: int = 2, out: str | None = None,
                        partitions: int | None = None) -> DataFrame:
    """Write the enlarged dataset, one Parquet folder per table, and report per table its
    rows before and after and the distinct values of its key.

    A rerun takes the place of the output before: readers of ``out`` (default: a folder in
    the session's shared work folder) find the last finished run."""
    t = tables(spark, source)
    base = (out or work_path(spark, "grown")).rstrip("/")
    root = f"{base}/run={run_id()}"
    rows = []
    for name, df in grow_tables(t, factor, partitions).items():
        df.write.parquet(f"{root}/{name}")
        key = key_column(name, df.columns)
        written = spark.read.schema(df.schema).parquet(f"{root}/{name}").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("key_count"))
        rows.append(t[name].agg(F.count(F.lit(1)).alias("source_rows")).crossJoin(written)  # one row each
                    .select(F.lit(name).alias("table_name"), "source_rows", "row_count", F.lit(key).alias("key_column"), "key_count"))
    finish_output(spark, base, root)
    return reduce(DataFrame.unionByName, rows)
