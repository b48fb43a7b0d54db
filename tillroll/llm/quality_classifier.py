"""Text quality by logistic regression on hashed word n-grams.

The weights are learned by follow-the-regularised-leader updates, which leave most
of them at exactly zero; a document's score is the sparse dot product of its n-gram
counts with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import labelled, rows
from tillroll.llm.strings import Words

BITS = 18
GRAMS = (1, 2)
SYMBOLS = re.compile(rb"([!-/:-@\[-`{-~]+)")


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed n-gram) for every n-gram; runs of symbols are words of their own."""
    words = Words([SYMBOLS.sub(rb" \1 ", t).split() for t in texts])
    found = [words.windows(n) for n in GRAMS]
    owner = np.concatenate([words.owner[at] for at, _ in found])
    return owner, np.concatenate([h >> np.uint64(64 - BITS) for _, h in found]).astype(np.int64)


def _scale(owner: np.ndarray, n: int) -> np.ndarray:
    """Counts are divided by the root of a text's number of n-grams, so long texts don't outweigh short ones."""
    return 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=n), 1))


def learn(texts: list[bytes], y: np.ndarray, epochs: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> np.ndarray:
    """Weights for every n-gram hash, and the intercept as the last one."""
    z, n, w = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    examples = []
    for k in range(0, len(texts), 256):
        owner, index = grams(texts[k : k + 256])
        scale = _scale(owner, len(texts[k : k + 256]))
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(scale) + 1))
        for i, s in enumerate(scale):
            ids, counts = np.unique(index[order[cuts[i] : cuts[i + 1]]], return_counts=True)
            examples.append((np.append(ids, 1 << BITS).astype(np.int32), np.append(counts * s, 1.0).astype(np.float32)))
    for _ in range(epochs):
        for (ids, x), label in zip(examples, y):
            # The leader's weights for the features at hand, then one step of its sums.
            w = np.where(np.abs(z[ids]) <= l1, 0, -(z[ids] - np.sign(z[ids]) * l1) / ((beta + np.sqrt(n[ids])) / alpha + l2))
            g = (labelled.sigmoid(w @ x) - label) * x
            z[ids] += g - (np.sqrt(n[ids] + g * g) - np.sqrt(n[ids])) / alpha * w
            n[ids] += g * g
    return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))


def quality_scores(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fp``, ``score`` (0 to 1) per row of ``docs``. Texts without words get the intercept's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB, fixed by the number of hash bits

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for held in rows.batched(batches):
            owner, index = grams([r["bytes"] for r in held])
            z = np.bincount(owner, w[index], len(held)) * _scale(owner, len(held)) + w[-1]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in held], pa.int64()) for c in rows.KEY] + [pa.array(labelled.sigmoid(z))], [*rows.KEY, "score"])

    return rows.texts(docs, id_col, text_col).mapInArrow(score, "id long, fp long, score double")


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", sample: int = 10_000,
                  id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Model from at most ``sample`` of the labelled documents that ``usable`` (a condition on ``labels``) allows.

    Without any labelled document every text scores 0.5.
    """
    return labelled.fit(labelled.training_sample(docs, labels, label, usable, sample, id_col, text_col), learn)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is never learned from."""
    docs, held_out = spark.read.parquet(f"{sf_dir}/documents.parquet"), labelled.fold("doc_id", 4) == 2
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    return (quality_scores(docs, model).select(rows.shown_id("doc_id"), "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
