"""What the trained classifiers share: folds, bounded training samples, fitting in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import rows


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document by the checksum of its id; a missing id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, size: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``bytes`` and ``y`` of at most ``size`` labelled documents, always the same ones.

    Rows of ``labels`` without an id or a label teach nothing; where an id is labelled
    twice, 1 counts. Only the chosen ids and their labels are broadcast.
    """
    chosen = (labels.filter(usable & F.col(id_col).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(F.col(label).cast("double")).alias("y"))
              .orderBy(F.xxhash64("id"), "id").limit(size))
    return rows.texts(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("id", "fp", "bytes", "y")


def fit(sample: DataFrame, learn: Callable[[list[bytes], np.ndarray], np.ndarray]) -> np.ndarray:
    """Fit in one task on a bounded sample, in an order that doesn't depend on the input's layout."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (hash((r["id"], r["fp"])), r["id"], r["fp"]))
        weights = learn([r["bytes"] for r in held], np.array([r["y"] for r in held], np.float64))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()], pa.binary())], ["model"])

    models = sample.repartition(1).mapInArrow(task, "model binary").collect()
    return np.frombuffer(models[0]["model"], "<f4") if models else learn([], np.zeros(0))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
