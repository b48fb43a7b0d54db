"""How the text operators name rows, keep intermediate tables and read groups.

A document is identified by its id *and* a fingerprint of its text. Rows equal in
both are repeated rows of one document and always share a verdict; rows that share
an id but differ in text are different documents, ordered by fingerprint. A missing
id sorts before every other id, and a missing text counts as empty.
"""

from __future__ import annotations

import ctypes
import sys
import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.workspace import run_id, work_path

#: Stands for a missing id in keys that must not be NULL.
NO_ID = -(2**63)

#: Columns that identify a document inside the operators.
KEY = ["id", "fp"]

#: The characters that separate words, as a regular expression class.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_of(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def key_of(id_col: str, text_col: str) -> list[Column]:
    """The identity of a document as two columns that are never NULL: ``id`` and ``fp``."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text_of(text_col)).alias("fp")]


def shown_id(name: str) -> Column:
    """The id as callers know it: NULL where it was missing."""
    return F.nullif(F.col("id"), F.lit(NO_ID)).alias(name)


_shipped: set[str] = set()


def on_executors(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so Python tasks can import it there."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for path in package.rglob("*.py"):
            z.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def texts(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``id``, ``fp`` and the whole text as UTF-8 ``bytes``, with any ``more`` columns; input of the Python tasks."""
    on_executors(docs.sparkSession)
    return docs.select(*key_of(id_col, text_col), *more, text_of(text_col).cast("binary").alias("bytes"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    The table cuts the lineage: a lost executor costs its own tasks, never the
    stages behind the table.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose (``id``, ``fp``) is in ``kept``, with their own columns; repeated rows once.

    The row travels as one struct, so no column name of ``docs`` can clash with the key.
    """
    rows = docs.select(*key_of(id_col, text_col), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(kept.select(*KEY), KEY, "left_semi").dropDuplicates(KEY).select("row.*")


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def release_memory() -> None:
    """Give freed memory back to the system, so Python workers that wait for tasks stay small."""
    if sys.platform == "linux":
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def batched(batches: Iterator[pa.RecordBatch], size: int = 1 << 19) -> Iterator[list[dict]]:
    """Rows as dictionaries, in lists that hold about ``size`` bytes of text (one row at least)."""
    held, total = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            held.append(row)
            total += len(row["bytes"] or b"") + 64
            if total >= size:
                yield held
                held, total = [], 0
    if held:
        yield held


def grouped(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[list[dict]]:
    """Whole groups of a partition sorted by ``key``, several groups together up to about ``size`` payload bytes."""
    held, total, last = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if total >= size and row[key] != last:
                yield held
                held, total = [], 0
                release_memory()
            last = row[key]
            held.append(row)
            total += len(row["payload"] or b"") + 16
    if held:
        yield held
    release_memory()
