"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with a cosine of at least t lie within a squared distance of 2 - 2t.
Rotated and split into blocks, they are within their share of it in one block at least.
So vectors are joined block by block over that short range, in which few unrelated ones
fall, and each pair found is checked exactly. A pair counts in the first block that
brings it together, so no list of pairs has to be freed of repeats.

For the range join, vectors are sorted by their cell in the block and cut into chunks.
Chunks whose bounding boxes come close enough meet in a task, which returns a count of
links and a component label for each vector: the links of a dense group never leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tillroll.llm import rows
from tillroll.llm.components import connected_components

BLOCKS = 4

#: Vectors in a chunk, those compared with a chunk at once, and pairs checked at once.
CHUNK, STRIP, CHECKED = 16_384, 512, 1 << 15

#: Room for rounding in single and in double precision.
SLACK, EXACT = 1e-5, 1e-9

CHUNKS = "chunk long, dims int, block int, lo array<double>, hi array<double>, payload binary"


def unit(v: np.ndarray) -> np.ndarray:
    """Rows of ``v`` with length 1, in double precision."""
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.sqrt((v * v).sum(1, keepdims=True))


def rotated(u: np.ndarray, blocks: int = BLOCKS) -> np.ndarray:
    """Rows of ``u`` under one fixed rotation that spreads every direction over all coordinates.

    Random signs, then sums and differences in a butterfly. These work number by number, so
    a row comes out the same to the last bit whatever rows it is computed with.
    """
    size = 1 << (max(u.shape[1], blocks) - 1).bit_length()
    # A coordinate of all rows lies in one piece, so each step works on long runs of numbers.
    out = np.zeros((size, len(u)))
    out[: u.shape[1]] = (u * np.random.default_rng(1).choice([-1.0, 1.0], u.shape[1])).T
    half = 1
    while half < size:
        x = out.reshape(size // (2 * half), 2, half, len(u))
        total = x[:, 0] + x[:, 1]
        x[:, 1] = x[:, 0] - x[:, 1]
        x[:, 0] = total
        half *= 2
    return np.ascontiguousarray(out.T) / np.sqrt(size)


def _binary(rows_of: np.ndarray) -> pa.Array:
    """One binary value for each row of a two-dimensional array."""
    width = rows_of.shape[1] * rows_of.itemsize
    ends = np.arange(len(rows_of) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows_of), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows_of))])


def _coded(batches: Iterator[pa.RecordBatch], blocks: int, reach: float) -> Iterator[pa.RecordBatch]:
    """Every vector once per block, with a code that is alike for vectors that are close in the block."""
    for batch in batches:
        sizes = batch.column("dims").to_numpy()
        for dims in np.unique(sizes):
            part = batch.filter(pa.array(sizes == dims))
            given = part.column("v").flatten().to_numpy().reshape(-1, dims)
            turned = rotated(unit(given.astype(np.float64)), blocks)
            side = turned.shape[1] // blocks
            for block in range(blocks):
                # Two bits a coordinate: first the sides of all, then whether they are near the middle.
                cell = np.clip(np.floor(turned[:, block * side : block * side + min(side, 31)] / reach) + 2, 0, 3).astype(np.int64)
                code = np.zeros(len(given), np.int64)
                for bits in (cell >> 1, cell & 1):
                    for c in bits.T:
                        code = code << 1 | c
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(given), dims, np.int32)), pa.array(np.full(len(given), block, np.int32)), pa.array(code),
                     part.column("node"), part.column("copies"), _binary(given)], ["dims", "block", "code", "node", "copies", "vector"])


def _chunked(batches: Iterator[pa.RecordBatch], blocks: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Consecutive vectors of one block as one row, with the bounding box of their coordinates in it."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def chunk() -> pa.RecordBatch:
        nonlocal number
        number += 1
        dims, block = (int(held[0].column(name)[0].as_py()) for name in ("dims", "block"))
        nodes, copies = (np.concatenate([b.column(name).to_numpy() for b in held]).astype(np.int64) for name in ("node", "copies"))
        data = b"".join(x.as_buffer() for b in held for x in b.column("vector"))
        turned = rotated(unit(np.frombuffer(data, kind).reshape(-1, dims).astype(np.float64)), blocks)
        side = turned.shape[1] // blocks
        own = turned[:, block * side : (block + 1) * side]
        values = [number, dims, block, own.min(0), own.max(0), nodes.tobytes() + copies.tobytes() + data]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["chunk", "dims", "block", "lo", "hi", "payload"])

    last = None
    for batch in batches:
        group = batch.column("dims").to_numpy().astype(np.int64) << 8 | batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            while a < b:
                if size == CHUNK or (held and group[a] != last):
                    yield chunk()
                    held, size = [], 0
                take = min(b - a, CHUNK - size)
                held.append(batch.slice(a, take))
                size, last, a = size + take, group[a], a + take
    if held:
        yield chunk()
    rows.release_memory()


def _close(boxes: DataFrame, budget: float) -> DataFrame:
    """Pairs of chunks (``left`` <= ``right``) whose boxes come within the budget in their block."""
    reach = float(np.sqrt(budget)) + SLACK
    cells = lambda lo, hi: F.explode(F.sequence(F.floor(F.expr(lo) / reach), F.floor(F.expr(hi) / reach)))
    own = boxes.select("dims", "block", cells("lo[0]", "hi[0]").alias("cell"), F.col("chunk").alias("left"), "lo", "hi")
    near = boxes.select("dims", "block", cells(f"lo[0] - {reach}", f"hi[0] + {reach}").alias("cell"), F.col("chunk").alias("right"),
                        F.col("lo").alias("lo2"), F.col("hi").alias("hi2"))
    gaps = "zip_with(zip_with(lo, hi2, (a, b) -> a - b), zip_with(lo2, hi, (a, b) -> a - b), (a, b) -> greatest(a, b, 0D))"
    return (own.join(near, ["dims", "block", "cell"]).filter("left <= right")
            .filter(F.expr(f"aggregate({gaps}, 0D, (s, x) -> s + x * x) <= {budget + SLACK}")).select("left", "right").distinct())


class Chunk:
    """A chunk's vectors, as they were and rotated."""

    def __init__(self, row: dict, blocks: int, kind: str):
        payload, width = row["payload"], 16 + row["dims"] * np.dtype(kind).itemsize
        n = len(payload) // width
        self.nodes, self.copies = np.frombuffer(payload, np.int64, 2 * n).reshape(2, n)
        self.unit = unit(np.frombuffer(payload, kind, offset=16 * n).reshape(n, -1).astype(np.float64))
        self.turned = rotated(self.unit, blocks)
        side = self.turned.shape[1] // blocks
        self.own = self.turned[:, row["block"] * side : (row["block"] + 1) * side].astype(np.float32)
        self.half = (self.own * self.own).sum(1, keepdims=True) / 2
        self.ones = np.ones_like(self.half)


def linked(left: Chunk, right: Chunk, block: int, blocks: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``left``, in ``right``) of all linked pairs that this block is the first to bring together."""
    budget = (2 - 2 * least) / blocks
    # The product of these two is minus half the squared distance in the block.
    a, b = np.hstack([left.own, -left.half, -left.ones]), np.hstack([right.own, right.ones, right.half]).T
    for k in range(0, len(a), STRIP):
        start = k if left is right else 0  # pairs within a chunk count once
        close = a[k : k + STRIP] @ b[:, start:] >= -(budget + SLACK) / 2
        # Few places are set, which numpy finds far faster in one dimension than in two.
        x, y = np.divmod(np.flatnonzero(close), close.shape[1])
        x, y = x + k, y + start
        if left is right:
            x, y = x[x < y], y[x < y]
        for s in range(0, len(x), CHECKED):
            i, j = x[s : s + CHECKED], y[s : s + CHECKED]
            apart = left.turned[i] - right.turned[j]
            within = (apart * apart).reshape(len(i), blocks, -1).sum(2) <= budget + EXACT
            here = within[:, block] & ~within[:, :block].any(1)
            i, j = i[here], j[here]
            found = (left.unit[i] * right.unit[j]).sum(1) >= least
            yield i[found], j[found]


def joined(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels`` (each names the smallest place of its component) after linking places ``i`` and ``j``."""
    while True:
        a, b = labels[i], labels[j]
        differ = a != b
        if not differ.any():
            return labels
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        root = np.arange(len(labels))
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        labels = root[labels]


def _linked(batches: Iterator[pa.RecordBatch], blocks: int, kind: str, least: float) -> Iterator[pa.RecordBatch]:
    """``node``, ``links`` and ``label`` for every vector linked in a pair of chunks."""
    left = None
    for r in (r for b in batches for r in b.to_pylist()):
        chunk = Chunk(r, blocks, kind)
        if r["chunk"] == r["left"]:
            left = chunk
            if r["left"] != r["right"]:
                continue
        first = 0 if chunk is left else len(left.nodes)
        nodes, copies = (x if chunk is left else np.append(x, y) for x, y in ((left.nodes, chunk.nodes), (left.copies, chunk.copies)))
        links, labels = np.zeros(len(nodes)), np.arange(len(nodes))
        for i, j in linked(left, chunk, r["block"], blocks, least):
            j = j + first
            links += np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
            labels = joined(labels, i, j)
        has = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(nodes[has]), pa.array(links[has].astype(np.int64)), pa.array(nodes[labels[has]])], ["node", "links", "label"])
        rows.release_memory()


def near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", blocks: int = BLOCKS) -> DataFrame:
    """One row per row of ``vectors``: ``id``, ``n_links`` (other vectors with a cosine of ``least`` or more), ``component``.

    ``component`` is the smallest id that links lead to, the vector's own included. Vectors
    that are missing, empty or zero, or hold a missing or infinite number or NaN, link with
    nothing, nor do vectors of different length. Repeated rows count as vectors of their own;
    equal vectors are compared once. A missing id is the smallest. An empty table gives no rows.
    """
    rows.on_executors(vectors.sparkSession)
    single = isinstance(vectors.schema[vector_col].dataType, ArrayType) and isinstance(vectors.schema[vector_col].dataType.elementType, FloatType)
    kind, v = "<f4" if single else "<f8", F.col(vector_col).cast("array<float>" if single else "array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    given = vectors.select(F.coalesce(F.col(id_col).cast("long"), F.lit(rows.NO_ID)).alias("id"), F.when(sound, v).alias("v"))
    distinct = rows.stored(given.filter("v is not null").groupBy("v").agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
                           .select("*", F.monotonically_increasing_id().alias("node"), F.size("v").alias("dims")), "distinct-vectors")

    budget = (2 - 2 * least) / blocks
    order = ["dims", "block", "code", "node"]
    chunks = rows.stored(
        distinct.select("dims", "node", "copies", "v")
        .mapInArrow(partial(_coded, blocks=blocks, reach=float(np.sqrt(budget))), "dims int, block int, code long, node long, copies long, vector binary")
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(partial(_chunked, blocks=blocks, kind=kind), CHUNKS), "vector-chunks")
    pairs = _close(chunks.drop("payload"), budget)
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("chunk"))
    met = (sides.join(chunks.select("chunk", "dims", "block", "payload"), "chunk").repartition("left", "right")
           .sortWithinPartitions("left", "right", "chunk"))
    found = rows.stored(met.mapInArrow(partial(_linked, blocks=blocks, kind=kind, least=least), "node long, links long, label long"), "vector-links")

    labels = connected_components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "node", "left").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = known.groupBy("label").agg(F.min("smallest").alias("component"))
    # Sorting by a hash first, the join hardly ever compares two whole vectors.
    known = known.join(smallest, "label").select(F.xxhash64("v").alias("hash"), "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    return given.withColumn("hash", F.xxhash64("v")).join(known, ["hash", "v"], "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and the vector that stays for its group."""
    found = near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.select(rows.shown_id("vec_id"), "n_links", F.nullif("component", F.lit(rows.NO_ID)).alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
