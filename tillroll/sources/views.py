"""Expose the raw tables in place: one typed temporary view and one external
table per table, both over the stored files (nothing is copied).

Registration drops and recreates each view and external table, so a rerun, or a
restart after a stop part-way, ends in the same state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import schema as _schema
from tillroll.sources.tables import Tables, locate


def register_views(spark: SparkSession, root: str, names=_schema.TABLES) -> dict[str, str]:
    """Create or replace one temporary view per table over its files; returns name → location."""
    found = {}
    for name in names:
        path, df = locate(spark, root, name)
        df.createOrReplaceTempView(name)
        found[name] = path
    return found


def register_external(spark: SparkSession, root: str, database: str = "retail_files", names=_schema.TABLES) -> Tables:
    """Drop and recreate one external Parquet table per table in ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        path, _ = locate(spark, root, name)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=_schema.schema(name))
    return Tables(spark, database=database, beside=Tables(spark, root=root))


def table_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, stored row count (repeats included) and column count.
    The counts of all tables are computed by a single job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def register_table_views(spark: SparkSession, source: str, database: str = "retail_files") -> DataFrame:
    """Register every retail table as a typed view and as an external table over its
    files, and report what each holds."""
    register_views(spark, source)
    external = register_external(spark, source, database)
    return table_counts({name: external[name] for name in _schema.TABLES}).select(
        "table_name", "row_count", F.col("column_count").cast("int"))
