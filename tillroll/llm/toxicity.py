"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not which of its sentences are. A document
counts as toxic if any sentence is: its score is the noisy-or of its sentences'
scores. The sentence model is trained through that combination, from document
labels alone, and can then point at the offending sentences.

Harmless sentences score a little above 0 too, and thousands of them would add up. The
training texts show what such sentences reach. Up to there sentences can only order
texts at the low end of the scale; what exceeds it makes a text toxic at any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import labelled, rows
from tillroll.llm.strings import Words

BITS = 20
#: Besides whole words, their first bytes are features: inflected and compounded forms share them.
BEGINNINGS = (4, 5, 6, 7)
ENDS = np.isin(np.arange(256), list(b".!?"))
MARKS = np.isin(np.arange(256), list(b".!?,;:\"'()"))


class Sentences:
    """Sentences of several texts and the hashed features of their words."""

    def __init__(self, texts: list[bytes]):
        # A line's end ends a sentence too.
        self.words = words = Words([t.decode("utf-8", "replace").lower().encode().replace(b"\n", b". ").split() for t in texts])
        data, n = words.buffer.data, len(words.owner)
        end = words.end.copy()
        last = ENDS[data[end - 1]] if n else np.zeros(0, bool)
        for _ in range(3):
            end -= (end - words.start > 1) & MARKS[data[end - 1]] if n else 0
        new = np.concatenate([[True], last[:-1] | (words.owner[1:] != words.owner[:-1])])[:n]
        of_word = (np.cumsum(new) - 1).astype(np.int32)
        self.first = np.flatnonzero(new)
        self.owner = words.owner[self.first]
        length, of, ids = end - words.start, [of_word], [words.buffer.hashes(words.start, end)]
        for k in BEGINNINGS:
            long = np.flatnonzero(length > k)
            of.append(of_word[long])
            ids.append(words.buffer.hashes(words.start[long], words.start[long] + k) + np.uint64(k << 50))
        self.of, self.ids = np.concatenate(of), (np.concatenate(ids) >> np.uint64(64 - BITS)).astype(np.int32)

    def scores(self, w: np.ndarray) -> np.ndarray:
        return labelled.sigmoid(np.bincount(self.of, w[self.ids], len(self.first)) + w[-1])

    def text(self, k: int) -> str:
        stop = self.first[k + 1] if k + 1 < len(self.first) else len(self.words.owner)
        return self.words.buffer.data[self.words.start[self.first[k]] : self.words.end[stop - 1]].tobytes().decode("utf-8", "replace")


#: Harmless sentences reach twice the score that all but this share of those in the training texts stay below.
RARE = 1e-4


def combined(scores: np.ndarray, owner: np.ndarray, n: int, reach: float) -> np.ndarray:
    """Score of each text: the noisy-or of what its sentences exceed ``reach`` by, and at most ``reach`` for the rest of them."""
    mild = reach * noisy_or(np.minimum(scores, reach), owner, n)
    return 1 - (1 - mild) * (1 - noisy_or(np.maximum(scores - reach, 0) / (1 - reach), owner, n))


def noisy_or(scores: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Chance that at least one sentence of each text is toxic."""
    return -np.expm1(np.bincount(owner, np.log1p(-np.minimum(scores, 1 - 1e-12)), n))


def learn(texts: list[bytes], y: np.ndarray, epochs: int = 6, rate: float = 0.3, shrink: float = 2e-4) -> np.ndarray:
    """Sentence weights, the intercept and what harmless sentences reach, by gradient steps on the documents' likelihood."""
    w, squares = np.zeros((1 << BITS) + 1), np.full((1 << BITS) + 1, 1e-3)
    w[-1] = -5.0  # most sentences are harmless
    groups = []
    for k in range(0, len(texts), 64):
        groups.append((Sentences(texts[k : k + 64]), y[k : k + 64]))
        groups[-1][0].words = None  # every group stays for all epochs: keep its features, not its texts
    for _ in range(epochs):
        for s, label in groups:
            p = s.scores(w)
            toxic = np.clip(noisy_or(p, s.owner, len(label)), 1e-9, 1)
            # A toxic text's blame goes to its sentences by their scores.
            slope = np.where(label > 0, -(1 - toxic) / toxic, 1.0)[s.owner] * p
            ids, at = np.unique(s.ids, return_inverse=True)
            g = np.append(np.bincount(at, slope[s.of]), slope.sum())
            ids = np.append(ids, 1 << BITS)
            squares[ids] += g * g
            step = rate / np.sqrt(squares[ids])
            new = w[ids] - step * g
            w[ids] = np.append(np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step[:-1] * shrink * len(label), 0), new[-1])
    harmless = np.concatenate([np.zeros(1), *[s.scores(w)[label[s.owner] == 0] for s, label in groups]])
    return np.append(w, min(0.4, 2 * np.quantile(harmless, 1 - RARE)))


def toxicity_scores(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text", offending: float = 0.5) -> DataFrame:
    """``id``, ``fp``, ``score`` and the ``offending`` sentences (lower case) per row of ``docs``.

    Texts without words have no sentence and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32))  # 4 MB, fixed by the number of hash bits

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in rows.batched(batches):
            s = Sentences([r["bytes"] for r in held])
            p = s.scores(shared.value[:-1])
            found: list[list[str]] = [[] for _ in held]
            for k in np.flatnonzero(p >= offending).tolist():
                found[s.owner[k]].append(s.text(k))
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in held], pa.int64()) for c in rows.KEY]
                                             + [pa.array(combined(p.astype(np.float64), s.owner, len(held), float(shared.value[-1]))), pa.array(found, pa.list_(pa.string()))], [*rows.KEY, "score", "offending"])

    return rows.texts(docs, id_col, text_col).mapInArrow(score, "id long, fp long, score double, offending array<string>")


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", sample: int = 10_000,
                   id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Model from at most ``sample`` of the labelled documents that ``usable`` (a condition on ``labels``) allows."""
    return labelled.fit(labelled.training_sample(docs, labels, label, usable, sample, id_col, text_col), learn)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document and its offending sentences; a fifth of the ids is never learned from."""
    docs, held_out = spark.read.parquet(f"{sf_dir}/documents.parquet"), labelled.fold("doc_id", 5) == 0
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    return (toxicity_scores(docs, model).select(rows.shown_id("doc_id"), "score", "offending")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"))
