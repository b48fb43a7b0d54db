"""Serving layouts: load the raw tables into staging and serving databases with a
distribution and ordering per table, warm the replicated tables, and write a
date-partitioned copy of the store sales fact.

Distributions map onto Spark table layouts:

* ``hash``: bucketed on the item key (equal bucket counts, so sales and returns
  join bucket to bucket without a shuffle), optionally sorted by a date key so
  Parquet min/max statistics skip row groups on date filters;
* ``replicate``: a small table in as few files as its size allows, broadcast at
  join time and cached by ``warm_replicated_dimensions``;
* ``round_robin``: spread evenly over a fixed number of files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import schema as _schema
from tillroll.sources.tables import SOURCE_PROPERTY, Tables, table_properties, tables
from tillroll.sources.views import table_counts
from tillroll.sources.workspace import finish_output, run_id, work_path

# Per table: (distribution, hash key, sort key).
LAYOUT = {
    "store_sales": ("hash", "ss_item_sk", "ss_sold_date_sk"),
    "store_returns": ("hash", "sr_item_sk", "sr_returned_date_sk"),
    "catalog_sales": ("hash", "cs_item_sk", "cs_sold_date_sk"),
    "catalog_returns": ("hash", "cr_item_sk", None),
    "web_sales": ("hash", "ws_item_sk", None),
    "web_returns": ("hash", "wr_item_sk", None),
    "inventory": ("hash", "inv_item_sk", None),
    "store": ("replicate", None, "s_store_sk"),
    "date_dim": ("replicate", None, None),
    "item": ("replicate", None, None),
    "shopper": ("round_robin", None, None),
    "customer_address": ("round_robin", None, None),
}

# Alternative profiles keep the facts as above and change the dimensions: every
# dimension replicated and ordered by its key, or replicated without an order.
_DIMENSION_KEYS = {"store": "s_store_sk", "date_dim": "d_date_sk", "item": "i_item_sk", "shopper": "c_customer_sk",
                   "customer_address": "ca_address_sk"}
PROFILES = {
    "default": LAYOUT,
    "replicate_ordered": {**LAYOUT, **{n: ("replicate", None, k) for n, k in _DIMENSION_KEYS.items()}},
    "replicate_unordered": {**LAYOUT, **{n: ("replicate", None, None) for n in _DIMENSION_KEYS}},
}

_PROP = "tillroll.layout"


def write_bucketed(rows: DataFrame, name: str, buckets: int, path: str, table: str, layout: dict = LAYOUT, keep: bool = False) -> None:
    """Write fact rows under ``path``, bucketed and ordered as ``layout`` says for ``name``.

    Bucketed files are written through a table entry, ``table``; unless kept, it goes again
    and the files stay."""
    _, hash_key, sort_key = layout[name]
    # Rebalancing on the bucket key groups each bucket's rows, while adaptive
    # execution splits a bucket that holds a hot key over several writers
    # (several files in that bucket) instead of one straggling task.
    writer = rows.hint("rebalance", hash_key).write.mode("overwrite").format("parquet").bucketBy(buckets, hash_key)
    if sort_key:
        writer = writer.sortBy(sort_key)
    writer.option("path", path).saveAsTable(table)
    if not keep:
        rows.sparkSession.sql(f"DROP TABLE {table}")


def create_serving_table(spark: SparkSession, table: str, name: str, buckets: int, path: str, origin: str, part: str) -> None:
    """An empty serving table for a fact, in its layout, with partitions by the number ``part``."""
    _, hash_key, sort_key = LAYOUT[name]
    order = f"SORTED BY ({sort_key})" if sort_key else ""
    spark.sql(f"CREATE TABLE {table} ({_schema.DDL[name]}, {part} BIGINT) USING parquet PARTITIONED BY ({part}) "
              f"CLUSTERED BY ({hash_key}) {order} INTO {buckets} BUCKETS LOCATION {_quoted(path)}")
    _describe(spark, table, LAYOUT[name], origin)


def _describe(spark: SparkSession, table: str, layout: tuple, origin: str) -> None:
    """Record layout and source on a serving table."""
    value = ",".join(x or "" for x in layout)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_PROP}' = '{value}', '{SOURCE_PROPERTY}' = {_quoted(origin)})")


def _write_serving(spark: SparkSession, staged: DataFrame, table: str, name: str, buckets: int,
                   layout: dict, path: str, origin: str) -> None:
    distribution, _, sort_key = layout[name]
    if distribution == "hash":
        write_bucketed(staged, name, buckets, path, table, layout, keep=True)
    else:
        # Without a partition count adaptive execution merges partitions by size: one
        # file for a small table, more for a large one.
        df = (staged.repartition(buckets) if distribution == "round_robin" else
              staged.repartitionByRange(F.col(sort_key)).sortWithinPartitions(sort_key) if sort_key else staged.hint("rebalance"))
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    _describe(spark, table, layout[name], origin)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _empty_database(spark: SparkSession, database: str) -> None:
    """Create ``database``, or drop all its table entries; files of earlier loads stay.

    Dropping a managed table would delete its files, so a database that holds one is
    refused: no load made it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    held = spark.catalog.listTables(database)
    held = [x for x in held if not x.isTemporary]
    if any(x.tableType != "EXTERNAL" for x in held):
        raise ValueError(f"database {database!r} holds tables that no load made; name another one")
    for x in held:
        spark.sql(f"DROP TABLE {database}.`{x.name}`")


def layout_of(spark: SparkSession, table: str) -> tuple[str, str | None, str | None] | None:
    """(distribution, hash key, sort key) recorded on a serving table, or None."""
    props = table_properties(spark, table)
    if _PROP not in props:
        return None
    distribution, hash_key, sort_key = props[_PROP].split(",")
    return distribution, hash_key or None, sort_key or None


def load_serving_warehouse(spark: SparkSession, source: str | Tables, staging: str = "retail_staging",
                           serving: str = "retail_serving", buckets: int | None = None, parallel: int = 4,
                           profile: str = "default") -> DataFrame:
    """Full refresh: empty the staging and the serving database, copy every raw table
    unchanged into staging, then write each serving table from staging with its
    layout. ``store_sales`` loads first; the other tables then load concurrently. A
    rerun after a stop part-way ends in the same state. ``profile`` picks the
    dimension layouts (see ``PROFILES``). Databases that hold tables of another kind
    are refused."""
    t = tables(spark, source)
    layout = PROFILES[profile]
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for database in (staging, serving):
        _empty_database(spark, database)
    # Each load writes its files under a new folder of the shared work area and
    # points the catalog tables there, so it never collides with files left behind
    # by a stopped one.
    root = work_path(spark, "warehouse", f"run={run_id()}")

    def load(name: str) -> None:
        (t[name].write.mode("overwrite").format("parquet").option("path", f"{root}/{staging}/{name}")
         .saveAsTable(f"{staging}.{name}"))
        _write_serving(spark, spark.table(f"{staging}.{name}"), f"{serving}.{name}", name, n, layout,
                       f"{root}/{serving}/{name}", t.origin)

    names = list(_schema.TABLES)
    load("store_sales")
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(load, [x for x in names if x != "store_sales"]))
    return serving_summary(spark, serving, layout)


def serving_summary(spark: SparkSession, serving: str = "retail_serving", layout: dict = LAYOUT) -> DataFrame:
    """One row per serving table: row count and its recorded layout."""
    counts = table_counts({name: spark.table(f"{serving}.{name}") for name in _schema.TABLES})
    layouts = spark.createDataFrame([(name, *layout[name]) for name in _schema.TABLES],
                                    "table_name string, distribution string, hash_key string, sort_key string")
    return counts.join(F.broadcast(layouts), "table_name").select(
        "table_name", "row_count", "distribution", "hash_key", "sort_key")


def serving_tables(spark: SparkSession, source: str | Tables, serving: str = "retail_serving") -> Tables:
    """Serving tables as a ``Tables`` source, loaded first unless a complete load of the
    same source is there. Tables that a load leaves out are read from the source.

    Files that changed in place since the load are not noticed: load again after that."""
    t = tables(spark, source)
    present = {x.name for x in spark.catalog.listTables(serving)} if spark.catalog.databaseExists(serving) else set()
    loaded = t.origin and set(_schema.TABLES) <= present and all(
        table_properties(spark, f"{serving}.{name}").get(SOURCE_PROPERTY) == t.origin for name in _schema.TABLES)
    if not loaded:
        load_serving_warehouse(spark, t, serving=serving)
    return Tables(spark, database=serving, beside=t)


def warm_replicated_dimensions(spark: SparkSession, source: str | Tables, serving: str = "retail_serving") -> DataFrame:
    """Find the serving tables stored replicated, cache each and read it once so later
    joins find it in memory. One row per replicated table with the rows read."""
    serving_tables(spark, source, serving)
    replicated = []
    for name in _schema.TABLES:
        layout = layout_of(spark, f"{serving}.{name}")
        if layout and layout[0] == "replicate":
            spark.catalog.cacheTable(f"{serving}.{name}")
            replicated.append(name)
    counts = table_counts({name: spark.table(f"{serving}.{name}") for name in replicated})
    return counts.select("table_name", "row_count")


def write_partitioned(df: DataFrame, out: str, key: str, drop_null_keys: bool = False) -> None:
    """Write ``df`` under ``out`` partitioned by ``key``, one file per key value.
    Rows with a NULL key go to the NULL partition unless dropped. ``out`` must not
    exist yet, so nothing is overwritten."""
    if drop_null_keys:
        df = df.filter(F.col(key).isNotNull())
    # Hash-partitioning on the key puts each key in one task, hence one file per key.
    df.repartition(key).write.mode("errorifexists").partitionBy(key).parquet(out)


def scan_partitioned(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed scan of a partitioned copy of ``table``; the partition column is
    recovered from the folder names (``key=value``, NULL for the default partition)."""
    return spark.read.schema(_schema.schema(table)).parquet(path)


def partition_store_sales_by_date(spark: SparkSession, source: str | Tables, out: str | None = None,
                                  drop_null_keys: bool = False) -> DataFrame:
    """Write store sales partitioned by sold-date key, one file per partition value,
    and read it back with the key recovered from the partition paths.

    A rerun takes the place of the output before: it is written to a new folder under
    ``out`` (default: the session's shared work folder), which ``latest_output`` finds
    once it is complete. Rows without a date key go to the NULL partition unless dropped. Reports
    given the partitioned copy prune partitions from their date filters."""
    t = tables(spark, source)
    root = out or work_path(spark, "store_sales_by_date")
    target = f"{root.rstrip('/')}/run={run_id()}"
    write_partitioned(t["store_sales"], target, "ss_sold_date_sk", drop_null_keys)
    finish_output(spark, root, target)
    back = scan_partitioned(spark, target, "store_sales")
    return (back.groupBy("ss_sold_date_sk")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("ss_net_paid").alias("net_paid"))
            .select(F.col("ss_sold_date_sk").cast("bigint"), "row_count", F.col("net_paid").cast("decimal(17,2)")))
