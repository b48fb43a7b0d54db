"""Long repeated strings of bytes, found with run-length compressed suffix indexes.

Windows that may be repeated are cut into short parts around the smallest hash
inside each window. Equal windows have equal smallest hashes, so a window and all
its repetitions meet in one shard, where an index of the shard's distinct parts
tells which windows start earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import anchors, rows
from tillroll.llm.run_index import RunIndex
from tillroll.llm.strings import Buffer, mix

#: Bytes under the hash that a part is chosen by.
SEED_WIDTH = 16
PART = np.dtype([("id", "<i8"), ("fp", "<i8"), ("at", "<i4"), ("size", "<i4")])

#: Bytes of parts a task gathers before it combines and sends them.
GATHER = 1 << 23


def sections(held: list[dict], width: int, size: int = 1 << 21) -> tuple[list[tuple[dict, int, int]], bytes]:
    """(row, first byte, length) of sections that share ``width - 1`` bytes, and all of them in one buffer."""
    out, data = [], []
    for r in held:
        text = r["bytes"]
        for at in range(0, max(1, len(text) - width + 1), size):
            part = text[at : at + size + width - 1]
            out.append((r, at, len(part)))
            data.append(part)
    return out, b"".join(data)


def repeated_strings(docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text", index_megabytes: float = 512) -> DataFrame:
    """``id``, ``fp``, ``cover``: where each text's UTF-8 bytes hold ``width``-byte strings that start earlier elsewhere.

    Earlier means in a document with a smaller id (then fingerprint), or earlier in
    the same document. Texts without such strings have no row. Repeated rows are one
    document: neither counts as earlier than the other.
    """
    texts = rows.texts(docs, id_col, text_col)
    block = width // 2

    def laid_out(held: list[dict]):
        parts, data = sections(held, width)
        lengths = np.array([n for _, _, n in parts], np.int64)
        first = np.cumsum(lengths) - lengths
        return parts, Buffer(data), first, lengths, np.repeat(np.arange(len(parts)), lengths)

    def windows(buffer: Buffer, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which windows lie within one section, where the block of each starts, and the hashes of all blocks."""
        h = buffer.rolling(block)
        return owner[: 1 - width] == owner[width - 1 :], anchors.chosen(h, width - block + 1), h

    def blocks(held: list[dict]) -> np.ndarray:
        _, buffer, _, _, owner = laid_out(held)
        inside, at, h = windows(buffer, owner)
        return h[anchors.distinct(at[inside])]

    index = texts.sparkSession.sparkContext.broadcast(anchors.index_blocks(texts, blocks, index_megabytes))
    bits = anchors.shard_bits(texts)

    def candidates(held: list[dict]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Parts that hold all windows around a hit: where they lie, their shards and their bytes."""
        parts, buffer, first, lengths, owner = laid_out(held)
        n = len(owner) - width + 1
        if n <= 0:
            return np.zeros(0, PART), np.zeros(0, np.int64), []
        inside, at, h = windows(buffer, owner)
        hit, some = np.zeros(len(h), bool), anchors.distinct(at[inside])
        hit[some] = index.value.holds(h[some])
        near = hit[at] & inside
        start = np.flatnonzero(near)
        if not len(start):
            return np.zeros(0, PART), np.zeros(0, np.int64), []
        seed = buffer.rolling(SEED_WIDTH)
        chosen = anchors.chosen(seed, width - SEED_WIDTH + 1)[start]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1] + 1) | (chosen[1:] != chosen[:-1])
        a = np.flatnonzero(new)
        begin, end = start[a], start[np.append(a[1:], len(start)) - 1] + width
        of = owner[begin]
        out = np.empty(len(begin), PART)
        for name in rows.KEY:
            out[name] = np.array([r[name] for r, _, _ in parts], np.int64)[of]
        out["at"], out["size"] = begin - first[of] + np.array([x for _, x, _ in parts], np.int64)[of], end - begin
        data = buffer.data.tobytes()
        # Smallest hashes are small; mixed again they spread evenly over the shards.
        return out, (mix(seed[chosen[a]]) >> np.uint64(64 - bits)).astype(np.int64), [data[x:y] for x, y in zip(begin.tolist(), end.tolist())]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        gathered, n = [], 0
        for held in rows.batched(batches, 1 << 18):
            gathered.append(candidates(held))
            n += int(gathered[-1][0]["size"].sum())
            if n >= GATHER:
                yield send(gathered)
                gathered, n = [], 0
                rows.release_memory()
        if n:
            yield send(gathered)
        del gathered
        rows.release_memory()

    def send(gathered) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        # A string that very many documents share leaves each task once.
        where, shard = np.concatenate([w for w, _, _ in gathered]), np.concatenate([s for _, s, _ in gathered])
        first, later, strings = earliest(where, [x for _, _, s in gathered for x in s])
        order = np.argsort(shard[first], kind="stable")
        first, strings = first[order], [strings[k] for k in order.tolist()]
        shards, cuts = np.unique(shard[first], return_index=True)
        payloads = [packed(where[first[x:y]], strings[x:y]) for x, y in zip(cuts.tolist(), [*cuts[1:].tolist(), len(first)])]
        return shards, payloads, whole(where[later])

    def whole(parts: np.ndarray) -> np.ndarray:
        return anchors.marks(parts["id"], parts["fp"], parts["at"], parts["size"] - width + 1)

    def solve(payloads: list[bytes]) -> np.ndarray:
        opened = [unpacked(p) for p in payloads]
        where = np.concatenate([w for w, _ in opened])
        first, later, strings = earliest(where, [x for _, s in opened for x in s])
        # In order of place, so that a smaller text position of the index is an earlier place.
        order = np.lexsort((where["at"][first], where["fp"][first], where["id"][first]))
        part, offset = RunIndex([strings[k] for k in order.tolist()], width).repeated()
        inner = where[first[order[part]]]
        return np.concatenate([anchors.marks(inner["id"], inner["fp"], inner["at"] + offset), whole(where[later])])

    return anchors.search(texts, probe, solve, 1 << 19)


def packed(where: np.ndarray, strings: list[bytes]) -> bytes:
    return b"".join([np.int64(len(where)).tobytes(), where.tobytes(), *strings])


def unpacked(payload: bytes) -> tuple[np.ndarray, list[bytes]]:
    n = int(np.frombuffer(payload, np.int64, 1)[0])
    where = np.frombuffer(payload, PART, n, 8)
    ends = (8 + n * PART.itemsize + np.cumsum(where["size"])).tolist()
    return where, [payload[a:b] for a, b in zip([8 + n * PART.itemsize, *ends], ends)]


def earliest(where: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Of equal strings the index of the first in order of place, the indexes of the later ones, and the distinct strings."""
    order = np.lexsort((where["at"], where["fp"], where["id"]))
    known: dict[bytes, int] = {}
    first = np.fromiter((known.setdefault(strings[k], k) for k in order.tolist()), np.int64, len(order))
    # Repeated rows hold the same string at the same place; that place isn't later than itself.
    later = np.any([where[c][first] != where[c][order] for c in ("id", "fp", "at")], axis=0)
    return np.fromiter(known.values(), np.int64, len(known)), order[later], list(known)


def without_repeats(docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True, **options) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fp``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the remaining ``kept`` text.

    A cut may fall inside a character; ``kept`` shows its rest as a replacement
    character, while the digest is that of the remaining bytes. Missing texts count as empty.
    """
    cover = repeated_strings(docs, width, id_col, text_col, **options)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in rows.batched(batches):
            out = []
            for r in held:
                text, removed, spans = r["bytes"], 0, 0
                if r["cover"]:
                    gone = anchors.marked(r["cover"], len(text), width)
                    removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] > gone[:-1]).sum())
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((r["id"], r["fp"], len(r["bytes"]), removed, spans, hashlib.sha256(text).hexdigest(), text.decode("utf-8", "replace") if with_text else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 5 + (pa.string(),) * 2)],
                                             ["id", "fp", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return rows.texts(docs, id_col, text_col).join(cover, rows.KEY, "left").mapInArrow(
        cut, "id long, fp long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document inside strings of 100 bytes that appear earlier, and what remains."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_text=False)
    return found.select(rows.shown_id("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
