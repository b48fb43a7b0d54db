"""Parts shared by the searches for repeated passages.

Both searches first ask which windows could be repeated at all. Every window has a
block: the one with the smallest hash of those inside it. Equal windows have equal
blocks, so only windows whose block occurs at several places can be repeated. The
blocks' hashes are compared by a shuffle; a bit table of those that occur more than
once goes to all tasks, and only windows with such a block travel further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm import rows
from tillroll.llm.strings import mix


def _smallest(keys: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` consecutive keys."""
    width, low = 1, keys
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[: len(keys) - span + 1], low[span - width :][: len(keys) - span + 1])


def chosen(h: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of every ``span`` consecutive hashes lies, by their upper 32 bits; of equal ones the first."""
    if len(h) < span:
        return np.zeros(0, np.int64)
    place = np.uint64(32)
    return (_smallest((h >> place << place) | np.arange(len(h), dtype=np.uint64), span) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def distinct(at: np.ndarray) -> np.ndarray:
    """Ascending places, each once."""
    return at[np.append(True, at[1:] != at[:-1])] if len(at) else at


class BlockIndex:
    """Which block hashes occur more than once.

    Hashes are dealt over slices by their upper bits. A hash sets four bits in the table
    of its slice, which has 8 to 16 bits for each hash, up to a limit. Collisions only let
    more windows through.
    """

    def __init__(self, tables: list[np.ndarray]):
        sizes = np.array([8 * len(t) for t in tables], np.int64)
        self.table, self.first, self.mask = np.concatenate(tables), np.cumsum(sizes) - sizes, (sizes - 1).astype(np.uint64)
        self.shift = np.uint64(64 - (len(tables) - 1).bit_length())

    @staticmethod
    def filled(h: np.ndarray, most: int) -> np.ndarray:
        """The table of a slice that holds the hashes ``h``, of ``most`` bytes at most."""
        size = min(1 << max(0, len(h) - 1).bit_length(), 1 << max(1, most).bit_length() - 1)
        bits = np.zeros(8 * size, bool)
        for x in BlockIndex._spread(h):
            bits[(x & np.uint64(8 * size - 1)).astype(np.int64)] = True
        return np.packbits(bits, bitorder="little")

    @staticmethod
    def _spread(h: np.ndarray) -> Iterator[np.ndarray]:
        other = h * np.uint64(0xFF51AFD7ED558CCD)
        for x, shift in ((h, 0), (h, 23), (other, 9), (other, 36)):
            yield x >> np.uint64(shift)

    def holds(self, h: np.ndarray) -> np.ndarray:
        """Whether each hash is in the index."""
        of = (h >> self.shift).astype(np.int64)
        first, mask, out = self.first[of], self.mask[of], np.ones(len(h), bool)
        for x in self._spread(h):
            bit = first + (x & mask).astype(np.int64)
            out &= (self.table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
        return out


def index_blocks(texts: DataFrame, blocks: Callable[[list[dict]], np.ndarray], megabytes: float = 512) -> BlockIndex:
    """Index the hashes that ``blocks`` gives more than once for lists of rows.

    Tasks compare the hashes slice by slice; the driver sees only finished bits, about a
    byte for each repeated hash and ``megabytes`` at most."""
    bits = max(6, shard_bits(texts))
    shift, most = np.uint64(64 - bits), int(megabytes * 2**20) >> bits

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def sliced() -> Iterator[pa.RecordBatch]:
            h, counts = np.unique(np.concatenate(held), return_counts=True)
            # However often a task meets a block, it reports it at most twice.
            for part in (h, h[counts > 1]):
                which, cuts = np.unique((part >> shift).astype(np.int64), return_index=True)
                yield _keyed("slice", which, [part[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(part)))])

        for some in rows.batched(batches):
            held.append(blocks(some))
            n += len(held[-1])
            if n >= 1 << 20:
                yield from sliced()
                held, n = [], 0
        if n:
            yield from sliced()
        rows.release_memory()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in rows.grouped(batches, "slice", 1 << 22):
            h, counts = np.unique(np.frombuffer(b"".join([r["payload"] for r in held]), np.uint64), return_counts=True)
            h = h[counts > 1]
            which, cuts = np.unique((h >> shift).astype(np.int64), return_index=True)
            yield _keyed("slice", which, [BlockIndex.filled(h[a:b], most).tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(h)))])

    filled = (texts.mapInArrow(hashes, "slice int, payload binary").repartition(rows.partitions(texts), "slice").sortWithinPartitions("slice")
              .mapInArrow(fill, "slice int, payload binary"))
    tables = [np.zeros(1, np.uint8)] * (1 << bits)
    for r in filled.collect():
        tables[r["slice"]] = np.frombuffer(r["payload"], np.uint8)
    return BlockIndex(tables)


#: Repeated windows of a document: the first one's start and how many follow each other.
MARK = np.dtype([("id", "<i8"), ("fp", "<i8"), ("start", "<i4"), ("count", "<i4")])


def shard_bits(df: DataFrame) -> int:
    """Enough shards to spread them evenly over the session's shuffle partitions."""
    return min(30, max(4, (16 * rows.partitions(df) - 1).bit_length()))


def marks(ids: np.ndarray, fps: np.ndarray, starts: np.ndarray, counts: np.ndarray | int = 1) -> np.ndarray:
    out = np.empty(len(ids), MARK)
    out["id"], out["fp"], out["start"], out["count"] = ids, fps, starts, counts
    return out


def in_runs(found: np.ndarray) -> np.ndarray:
    """Marks by document and start, with those that follow each other as one."""
    if not len(found):
        return found
    m = found[np.lexsort((found["start"], found["fp"], found["id"]))]
    follows = (m["id"][1:] == m["id"][:-1]) & (m["fp"][1:] == m["fp"][:-1]) & (m["start"][1:] == m["start"][:-1] + m["count"][:-1])
    first = np.flatnonzero(np.append(True, ~follows))
    counts = np.add.reduceat(m["count"], first)
    m = m[first]
    m["count"] = counts
    return m


def marked(cover: bytes, n: int, width: int) -> np.ndarray:
    """Which of ``n`` units lie in a repeated window of ``width`` units."""
    pairs = np.frombuffer(cover, "<i4").reshape(-1, 2).astype(np.int64)
    edge = np.bincount(pairs[:, 0], minlength=n + 1)[: n + 1] - np.bincount(pairs[:, 0] + pairs[:, 1] - 1 + width, minlength=n + 1)[: n + 1]
    return np.cumsum(edge)[:n] > 0


def _keyed(name: str, keys: np.ndarray, payloads: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(payloads, pa.binary())], [name, "payload"])


def search(texts: DataFrame, probe: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]],
           solve: Callable[[list[bytes]], np.ndarray], batch_bytes: int) -> DataFrame:
    """``id``, ``fp``, ``cover``: the repeated windows of each document that has any.

    ``probe`` turns a task's texts into shards, a payload for each, and marks of
    windows it already found repeated; ``solve`` turns the payloads of whole shards
    into marks. A document's windows spread over all shards, so marks travel back in
    one row per bucket of documents, not one per document and shard.
    """
    n = rows.partitions(texts)
    buckets = np.uint64(2 * n)

    def by_bucket(found: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        found = in_runs(found)
        bucket = (mix(found["id"].astype(np.uint64) ^ mix(found["fp"].astype(np.uint64))) % buckets).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        which, cuts = np.unique(bucket[order], return_index=True)
        found = found[order]
        return which, [found[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(found)))]

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards, payloads, found in probe(batches):
            # Marks need no solving: they pass the next stage under shards below 0.
            which, ready = by_bucket(found)
            yield _keyed("shard", np.concatenate([shards, -1 - which]), payloads + ready)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in rows.grouped(batches, "shard", batch_bytes):
            ready = [r for r in held if r["shard"] < 0]
            if ready:
                yield _keyed("bucket", np.array([-1 - r["shard"] for r in ready]), [r["payload"] for r in ready])
            work = [r["payload"] for r in held if r["shard"] >= 0]
            if work:
                yield _keyed("bucket", *by_bucket(solve(work)))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in rows.grouped(batches, "bucket", 1 << 22):
            m = in_runs(np.frombuffer(b"".join([r["payload"] for r in held]), MARK))
            cuts = np.flatnonzero(np.append(True, (m["id"][1:] != m["id"][:-1]) | (m["fp"][1:] != m["fp"][:-1])))
            pairs = np.column_stack([m["start"], m["count"]])
            covers = [pairs[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(m)))]
            yield pa.RecordBatch.from_arrays([pa.array(m["id"][cuts]), pa.array(m["fp"][cuts]), pa.array(covers, pa.binary())], ["id", "fp", "cover"])

    work = texts.mapInArrow(probed, "shard int, payload binary").repartition(n, "shard").sortWithinPartitions("shard")
    found = work.mapInArrow(solved, "bucket int, payload binary").repartition(n, "bucket").sortWithinPartitions("bucket")
    return found.mapInArrow(gathered, "id long, fp long, cover binary")
