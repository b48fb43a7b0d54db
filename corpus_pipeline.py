"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. ``run`` writes every stage's documents
to the session's shared work folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_dedup, packing, quality_rules, rows, simhash, source_mix


def follow_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality_rules.clean_documents(docs, quality_rules.quality_rules(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return rows.keep_rows(docs, exact_dedup.exact_dedup(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked by at most three differing bits."""
    return rows.keep_rows(docs, simhash.one_of_each(simhash.near_duplicates(docs, shingle=3, max_bits=3)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to its target."""
    return source_mix.repeat_rows(docs, source_mix.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 1024: one row per piece of a document, with its place."""
    packed = packing.pack_documents(docs)
    return packed.select(rows.shown_id("doc_id"), "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


STAGES = [
    ("quality rules", follow_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = rows.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
