"""Serving facts that follow folders which gain files.

Each fact's folder is read as a stream of files. The rows of a batch of new files are
written to a folder of their own, bucketed and ordered as a full load does it, and then
entered in the fact's list of batches. That entry is one small file that appears whole or
not at all, so it decides what counts: a batch that stopped half-way left no entry and is
written again elsewhere, one that has its entry is never written twice. The serving table
has one partition per entry, so its rows appear all at once and reports can read it
while files arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import schema as _schema
from tillroll.sources.layout import LAYOUT, create_serving_table, write_bucketed
from tillroll.sources.tables import SOURCE_PROPERTY, table_properties
from tillroll.sources.workspace import kept_rows, run_id, work_path

#: Column that tells the batches of a serving table apart; reports don't see it.
BATCH = "ingested_batch"

#: Table property with the folder that holds a followed fact's batches.
FOLLOWED = "tillroll.batches"

ENTRIES = "batch long, folder string"

#: Date key of each fact.
DATE_KEYS = {
    "store_sales": "ss_sold_date_sk", "store_returns": "sr_returned_date_sk", "catalog_sales": "cs_sold_date_sk",
    "catalog_returns": "cr_returned_date_sk", "web_sales": "ws_sold_date_sk", "web_returns": "wr_returned_date_sk",
    "inventory": "inv_date_sk",
}


def entered_batches(spark: SparkSession, work: str) -> DataFrame:
    """``batch`` and ``folder`` of every batch that counts under a fact's work folder."""
    return kept_rows(spark, f"{work}/entries", ENTRIES).groupBy("batch").agg(F.min("folder").alias("folder"))


def open_serving_table(spark: SparkSession, database: str, name: str, work: str, buckets: int, origin: str) -> None:
    """The fact's serving table with one partition per entered batch, also after its catalog entry was lost.

    An entry that a load or another source left under this name is replaced; its files stay."""
    table = f"{database}.{name}"
    held = table_properties(spark, table) if spark.catalog.tableExists(table) else {}
    if held.get(FOLLOWED) != work:
        if spark.catalog.tableExists(table):
            if SOURCE_PROPERTY not in held:
                raise ValueError(f"no load made table {table!r}; name another database")
            spark.sql(f"DROP TABLE {table}")
        create_serving_table(spark, table, name, buckets, f"{work}/table", origin, BATCH)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{FOLLOWED}' = '{work}')")
    for r in entered_batches(spark, work).collect():  # one row per batch
        publish(spark, table, r["batch"], r["folder"])


def publish(spark: SparkSession, table: str, batch: int, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({BATCH} = {batch}) LOCATION '{folder}'")


def follow_fact(spark: SparkSession, root: str, name: str, database: str, work: str, buckets: int,
                files_per_batch: int | None = None) -> StreamingQuery:
    """Start adding all files under ``root`` that the fact's serving table lacks; ends once none is left."""
    def add(rows: DataFrame, batch: int) -> None:
        if entered_batches(spark, work).filter(F.col("batch") == batch).isEmpty():
            folder = f"{work}/batches/{batch}-{run_id()}"
            write_bucketed(rows, name, buckets, folder, f"{database}.{name}_arriving")
            spark.createDataFrame([(batch, folder)], ENTRIES).coalesce(1).write.mode("append").parquet(f"{work}/entries")
        for r in entered_batches(spark, work).filter(F.col("batch") == batch).collect():
            publish(spark, f"{database}.{name}", batch, r["folder"])

    # A pattern finds a single file as well as a folder. Files count however old they are.
    files = (spark.readStream.schema(_schema.schema(name)).option("maxFileAge", "100000d")
             .option("maxFilesPerTrigger", files_per_batch or 2**31 - 1).parquet(f"{root.rstrip('/')}/{{{name},{name}.parquet}}"))
    return (files.writeStream.foreachBatch(add).option("checkpointLocation", f"{work}/progress")
            .trigger(availableNow=True).queryName(f"ingest {database}.{name} {run_id()}").start())


def ingest_new_fact_files(spark: SparkSession, source: str, database: str = "retail_live", work: str | None = None,
                          buckets: int | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Bring the serving facts in ``database`` up to date with the files under ``source``.

    Only files that no earlier call has added are read. One row per fact: its rows and its
    first and last date key. ``work`` keeps the rows and the progress between calls (default:
    a folder for this source and database in the session's shared work folder); a new
    session with an empty catalog finds everything there. Reports read the result with
    ``Tables(spark, database=database)``; dimensions come from ``source``.

    ``buckets`` is fixed by the first call (default: the session's shuffle partitions).
    ``files_per_batch`` bounds what one batch adds (default: all new files).
    """
    origin = source.rstrip("/")
    known = spark.range(1).select(F.sha2(F.lit(f"{database} {origin}").cast("binary"), 256)).first()[0][:16]
    root = (work or work_path(spark, "ingested", known)).rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    n = settled_buckets(spark, root, buckets)
    started = []
    for name in DATE_KEYS:
        open_serving_table(spark, database, name, f"{root}/{name}", n, origin)
        started.append(follow_fact(spark, source, name, database, f"{root}/{name}", n, files_per_batch))
    for query in started:
        query.awaitTermination()
    return reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"), F.min(key).alias("first_date_key"), F.max(key).alias("last_date_key"))
        .select(F.lit(name).alias("table_name"), "*") for name, key in DATE_KEYS.items()])


def settled_buckets(spark: SparkSession, root: str, buckets: int | None) -> int:
    """The number of buckets that the first call chose: all batches of a table must agree."""
    path, columns = f"{root}/buckets", "chosen timestamp, buckets int"
    if kept_rows(spark, path, columns).isEmpty():
        first = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.current_timestamp().alias("chosen"), F.lit(first).alias("buckets")).write.mode("append").parquet(path)
    return kept_rows(spark, path, columns).orderBy("chosen", "buckets").first()["buckets"]
