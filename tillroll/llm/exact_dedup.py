"""Exact deduplication through keyed streaming state.

Every arriving document is reduced to the digest of its normalised text. A
Structured Streaming query keeps one state entry per digest, without expiry, in the
disk-backed RocksDB store: how many documents have arrived with it, and which one
stays (its id, fingerprint and length, and the file that holds its content). Where
a digest is hit again, the full normalised texts are compared, so two texts are
equal because their bytes are, not because their digests are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import rows
from tillroll.sources.workspace import kept_rows, run_id, work_path

# The state lives in RocksDB files; memory per state partition stays small.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    # Many small stores: no file space reserved ahead.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Texts are compared for repeated digests only. A Bloom filter of those documents, of 4 MB at
# most, drops the other texts before they are normalised and sent. Beyond some ten million
# repeated documents it lets more of them through to the join, which is exact.
FILTER_OPTIONS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "100g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 25),
    "spark.sql.optimizer.runtimeFilter.number.threshold": "1",
}


@contextmanager
def options(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session options that hold inside a ``with`` block."""
    saved = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def normalised(text: Column) -> Column:
    """The text without any white space, in which equal documents agree."""
    return F.regexp_replace(text, rows.BLANK + "+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", state_dir: str | None = None,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fp``, ``digest``, ``keep_id``, ``keep_fp``, ``group_size``, ``kept``.

    Texts are equal when they agree after their white space is removed. Of equal
    texts the longest original (in code points) stays, then the smallest id.
    Missing texts count as empty; a missing id is the smallest. Repeated rows count
    in ``group_size`` and share one verdict. An empty table gives no rows.

    ``state_dir`` keeps arrivals, their normalised texts and the state between calls: a
    later call with new documents judges them, and everything before them, together. A
    document (id and text) that an earlier call brought has arrived already, so a call that
    is repeated, after a stop too, changes nothing. Without ``state_dir`` the call has a
    fresh folder in the session's shared work area.
    """
    spark = docs.sparkSession
    root = state_dir or work_path(spark, "llm", f"exact-dedup-{run_id()}")
    text = rows.text_of(text_col)
    arrivals = docs.select(*rows.key_of(id_col, text_col), digest(normalised(text)).alias("digest"),
                           F.length(text).cast("long").alias("length"), F.input_file_name().alias("file"))
    content = docs.select(*rows.key_of(id_col, text_col), normalised(text).alias("norm"))
    if state_dir:
        before = kept_rows(spark, f"{root}/arrivals", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in arrivals.schema)).select(*rows.KEY).distinct()
        arrivals = arrivals.join(before, rows.KEY, "left_anti")
        # Texts first: whatever has arrived can be compared, and a text kept twice does no harm.
        content.join(before, rows.KEY, "left_anti").write.mode("append").parquet(f"{root}/content")
        content = spark.read.schema(content.schema).parquet(f"{root}/content")
    arrivals.write.mode("append").parquet(f"{root}/arrivals")
    arrived = spark.read.schema(arrivals.schema).parquet(f"{root}/arrivals")
    groups = _advance_state(spark, root, arrivals.schema)
    judged = rows.stored(arrived.join(groups, "digest").select(
        "id", "fp", "digest", "length", F.expr("~keep.rank_id").alias("keep_id"), F.col("keep.fp").alias("keep_fp"), "group_size"), "judged")
    return _compare_bytes(judged, content, digest).withColumn(
        "kept", (F.col("id") == F.col("keep_id")) & (F.col("fp") == F.col("keep_fp")))


def _best() -> Column:
    # The longest text, then the smallest id: ~id orders ids downwards without overflow.
    return F.max(F.struct(F.col("length"), F.expr("~id").alias("rank_id"), "fp", "file"))


def _advance_state(spark: SparkSession, root: str, schema) -> DataFrame:
    """Feed the arrivals not yet seen to the state; the latest entry of every digest."""
    with options(spark, STATE_OPTIONS):
        state = (spark.readStream.schema(schema).parquet(f"{root}/arrivals").groupBy("digest")
                 .agg(F.count(F.lit(1)).alias("group_size"), _best().alias("keep")))
        query = (state.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{root}/state")
                 .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{root}/groups/batch={batch}"))
                 .start())
        query.awaitTermination()
    entries = spark.read.schema(state.schema.add("batch", "long")).parquet(f"{root}/groups")
    # A digest is written again by each later batch that hits it; counts only grow.
    return entries.groupBy("digest").agg(F.max_by(F.struct("group_size", "keep"), "batch").alias("e")).select("digest", "e.*")


def repeated_texts(judged: DataFrame, content: DataFrame) -> DataFrame:
    """Rows of ``content`` whose digest was hit again. The filter is made for the first key, the fingerprint."""
    return content.join(judged.filter("group_size > 1").select(*rows.KEY), ["fp", "id"], "left_semi")


def _compare_bytes(judged: DataFrame, content: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Check the full texts of every digest that was hit again; split digests whose texts differ.

    The smallest and largest text of a digest are equal only if all its texts are.
    Both are combined before the shuffle, so a digest of very many copies sends one
    text per task.
    """
    compared = repeated_texts(judged, content).select(digest(F.col("norm")).alias("digest"), "norm")
    differing = (compared.groupBy("digest").agg(F.min("norm").alias("lo"), F.max("norm").alias("hi"))
                 .filter("lo <> hi").select("digest"))
    with options(judged.sparkSession, FILTER_OPTIONS):
        differing = rows.stored(differing, "differing-digests")
    if differing.isEmpty():
        return judged.drop("length")
    # Different texts under one digest: regroup those documents by the text itself.
    clash = judged.join(differing, "digest", "left_semi").join(content.dropDuplicates(rows.KEY), rows.KEY)
    best = (clash.groupBy("norm").agg(F.count(F.lit(1)).alias("n"),
                                      F.max(F.struct(F.col("length"), F.expr("~id").alias("rank_id"), "fp")).alias("k")))
    split = clash.join(best, "norm").select("id", "fp", F.sha2(F.col("norm").cast("binary"), 256).alias("digest"),
                                            F.expr("~k.rank_id").alias("keep_id"), F.col("k.fp").alias("keep_fp"), F.col("n").alias("group_size"))
    return judged.join(differing, "digest", "left_anti").drop("length").select(split.columns).unionByName(split)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays for it: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    found = exact_dedup(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(rows.shown_id("doc_id"), F.nullif("keep_id", F.lit(rows.NO_ID)).alias("keep_id"), "group_size", "kept",
                        F.col("digest").alias("text_sha256"))
