"""Write a retail dataset of any size, made from nothing, for load and scale tests.

Optionally decimals are written as doubles and dates as ISO strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from tillroll.sources.synthesis import CHANNELS, FIXED, make_tables
from tillroll.sources.tables import Tables, tables
from tillroll.sources.views import table_counts
from tillroll.sources.workspace import finish_output, run_id, work_path


def retype(df: DataFrame, decimal_as_double: bool = False, date_as_string: bool = False) -> DataFrame:
    """Substitute decimal columns by doubles and date columns by ISO strings."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if decimal_as_double and isinstance(f.dataType, DecimalType):
            c = c.cast("double")
        elif date_as_string and isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def sizes_like(t: Tables, scale: float) -> dict:
    """Arguments of ``make_tables`` for ``scale`` times the orders, items, customers and addresses of ``t``."""
    counted = {name: t[name].agg(F.count(F.lit(1)).alias("n")) for name in ("item", "store", "shopper", "customer_address")}
    counted |= {name: t[name].agg(F.approx_count_distinct(number).alias("n")) for name, (_, number, _, _) in CHANNELS.items()}
    held = {name: max(1, round(scale * df.first()["n"])) for name, df in counted.items()}  # one number per table
    return {"orders": {name: held[name] for name in CHANNELS}, "items": held["item"], "stores": held["store"],
            "customers": held["shopper"], "addresses": held["customer_address"]}


def generate_retail_dataset(spark: SparkSession, source: str | Tables, scale: float = 1, out: str | None = None,
                            names: Sequence[str] | None = None, partitions: int | None = None, seed: int = 1,
                            decimal_as_double: bool = False, date_as_string: bool = False, fmt: str = "parquet") -> DataFrame:
    """Generate the chosen tables (default: all) and report each one's rows and location.

    The new dataset is ``scale`` times as large as ``source``, of which only row and order
    counts are used; no value is copied. Tables are written in format ``fmt``, each to a
    folder of its own. A rerun takes the place of the output before: readers of ``out``
    (default: a folder in the session's shared work folder) find the last finished run."""
    made = make_tables(spark, **sizes_like(tables(spark, source), scale), seed=seed)
    unknown = set(names or ()) - set(made)
    if unknown:
        raise ValueError(f"no such tables: {sorted(unknown)}")
    root = (out or work_path(spark, "generated")).rstrip("/")
    target = f"{root}/run={run_id()}"
    written = {}
    for name in names or made:
        df = retype(made[name](), decimal_as_double, date_as_string)
        if name in FIXED:
            df = df.coalesce(1)
        elif partitions:
            df = df.repartition(partitions)
        written[name] = f"{target}/{name}"
        df.write.format(fmt).save(written[name])
    finish_output(spark, root, target)
    counts = table_counts({name: spark.read.format(fmt).load(path) for name, path in written.items()})
    paths = spark.createDataFrame(list(written.items()), "table_name string, path string")
    return counts.join(F.broadcast(paths), "table_name").select("table_name", "row_count", "column_count", "path")
