"""Repeated passages of words, found from anchors.

Every window of words is anchored at one shorter block inside it, chosen by hash. Windows
whose block occurs more than once are compared by 96-bit hashes of their words, and those
that an earlier place repeats are marked; overlapping ones make up the longest repeated runs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import anchors, rows
from tillroll.llm.strings import Words

BLANK = re.compile(rb"[ \t-\r]")
WINDOW = np.dtype([("a", "<u8"), ("b", "<u4"), ("id", "<i8"), ("fp", "<i8"), ("at", "<i4")])

#: Candidate windows a task gathers before it combines and sends them.
GATHER = 1 << 19


def sections(text: bytes, overlap: int, size: int = 1 << 21) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first word, words) of a text in sections that share ``overlap`` words."""
    at, n, carry = 0, 0, []
    while at < len(text):
        cut = BLANK.search(text, at + size)
        end = cut.start() if cut else len(text)
        words = text[at:end].split()
        yield n - len(carry), carry + words
        n, carry, at = n + len(words), (carry + words)[-overlap:] if overlap else [], end


def _laid_out(held: list[dict], width: int, kinds: int = 1) -> tuple[list[tuple[dict, int]], Words]:
    parts = [(r, first, words) for r in held for first, words in sections(r["bytes"], width - 1)]
    return [(r, first) for r, first, _ in parts], Words([w for _, _, w in parts], kinds)


def repeated_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text", index_megabytes: float = 512) -> DataFrame:
    """``id``, ``fp``, ``cover``: where each document's words lie in ``width``-word windows that start earlier elsewhere.

    Earlier means in a document with a smaller id (then fingerprint), or earlier in
    the same document. Documents without such windows have no row. Repeated rows are
    one document: neither counts as earlier than the other.
    """
    texts = rows.texts(docs, id_col, text_col)
    block = width // 2

    def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(first word, hash) of every window, which block each has, and the hashes of all blocks."""
        at, h = words.windows(block)
        start, a = words.windows(width)
        return start, a, anchors.chosen(h, width - block + 1)[np.searchsorted(at, start)], h

    def blocks(held: list[dict]) -> np.ndarray:
        _, words = _laid_out(held, width)
        _, _, which, h = windows(words)
        return h[anchors.distinct(which)]

    index = texts.sparkSession.sparkContext.broadcast(anchors.index_blocks(texts, blocks, index_megabytes))
    bits = anchors.shard_bits(texts)

    def candidates(held: list[dict]) -> np.ndarray:
        parts, words = _laid_out(held, width, 2)
        start, a, which, h = windows(words)
        hit, some = np.zeros(len(h), bool), anchors.distinct(which)
        hit[some] = index.value.holds(h[some])
        near = hit[which]
        start, of = start[near], words.owner[start[near]]
        out = np.empty(len(start), WINDOW)
        out["a"], out["b"] = a[near], words.buffer.hashes(words.start[start], words.end[start + width - 1], 1) >> np.uint64(32)
        for name in rows.KEY:
            out[name] = np.array([r[name] for r, _ in parts], np.int64)[of]
        out["at"] = start - words.first[of] + np.array([first for _, first in parts], np.int64)[of]
        return out

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        gathered, n = [], 0
        for held in rows.batched(batches):
            gathered.append(candidates(held))
            n += len(gathered[-1])
            if n >= GATHER:
                yield send(np.concatenate(gathered))
                gathered, n = [], 0
                rows.release_memory()
        if n:
            yield send(np.concatenate(gathered))
        del gathered
        rows.release_memory()

    def send(windows: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        # A passage that very many documents share leaves each task once.
        first, later = earliest(windows)
        shard = (first["a"] >> np.uint64(64 - bits)).astype(np.int64)
        shards, cuts = np.unique(shard, return_index=True)
        payloads = [first[x:y].tobytes() for x, y in zip(cuts, np.append(cuts[1:], len(first)))]
        return shards, payloads, anchors.marks(later["id"], later["fp"], later["at"])

    def solve(payloads: list[bytes]) -> np.ndarray:
        _, later = earliest(np.frombuffer(b"".join(payloads), WINDOW))
        return anchors.marks(later["id"], later["fp"], later["at"])

    return anchors.search(texts, probe, solve, 1 << 23)


def earliest(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct window, in order of hash, and all later places."""
    w = windows[np.lexsort((windows["at"], windows["fp"], windows["id"], windows["b"], windows["a"]))]
    new = np.ones(len(w), bool)
    new[1:] = (w["a"][1:] != w["a"][:-1]) | (w["b"][1:] != w["b"][:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(w)), 0))
    # Repeated rows hold the same window at the same place; that place isn't later than itself.
    same = (w["id"] == w["id"][start]) & (w["fp"] == w["fp"][start]) & (w["at"] == w["at"][start])
    return w[new], w[~same]


def without_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True, **options) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fp``, ``n_words``, ``n_removed``, ``kept_sha256`` and the remaining ``kept`` text.

    Remaining words are joined by one blank. Missing and empty texts have no words.
    """
    cover = repeated_passages(docs, width, id_col, text_col, **options)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in rows.batched(batches):
            out = []
            for r in held:
                words = r["bytes"].split()
                gone = anchors.marked(r["cover"], len(words), width) if r["cover"] else None
                kept = b" ".join(words if gone is None else [w for w, g in zip(words, gone.tolist()) if not g])
                out.append((r["id"], r["fp"], len(words), 0 if gone is None else int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace") if with_text else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 4 + (pa.string(),) * 2)], ["id", "fp", "n_words", "n_removed", "kept_sha256", "kept"])

    return rows.texts(docs, id_col, text_col).join(cover, rows.KEY, "left").mapInArrow(cut, "id long, fp long, n_words long, n_removed long, kept_sha256 string, kept string")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document inside passages of 20 words that appear earlier, and what remains."""
    found = without_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_text=False)
    return found.select(rows.shown_id("doc_id"), "n_words", "n_removed", "kept_sha256")
