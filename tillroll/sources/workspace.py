"""Where jobs that write data put their output.

Jobs take an explicit output location when given one. Otherwise they write under
the shared folder the session names in ``spark.checkpoint.dir`` (the cluster's
durable scratch area), else under the catalog warehouse folder. Nothing is ever
written to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output: ``spark.checkpoint.dir``, else the warehouse."""
    for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir or spark.sql.warehouse.dir to a shared folder")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), *parts])


def run_id() -> str:
    """A new, sortable id for one run's output folder."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def kept_rows(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Rows appended under ``path`` so far; none before the first."""
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException:  # nothing is there yet
        return spark.createDataFrame([], columns)


_FINISHED = "finished_at timestamp, folder string"


def finish_output(spark: SparkSession, out: str, folder: str) -> None:
    """Let ``folder``, a run's complete output under ``out``, take the place of earlier runs' output.

    Nothing is deleted: one small file names the folder, and ``latest_output`` reads it."""
    row = spark.range(1).select(F.current_timestamp().alias("finished_at"), F.lit(folder).alias("folder"))
    row.write.mode("append").parquet(f"{out.rstrip('/')}/finished")


def latest_output(spark: SparkSession, out: str) -> str | None:
    """The folder of the last run that finished under ``out``; None before the first."""
    last = kept_rows(spark, f"{out.rstrip('/')}/finished", _FINISHED).agg(F.max_by("folder", F.struct("finished_at", "folder")).alias("folder")).first()
    return last["folder"]
