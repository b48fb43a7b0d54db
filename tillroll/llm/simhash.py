"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A BK-tree keys the children of a node by their Hamming distance to it; a search
within a radius follows only edges whose distance is within the radius of the
query's own distance to the node. Fingerprints are spread over shards by bands of
their bits: two that differ in at most ``max_bits`` bits agree in one of
``max_bits + 1`` bands, so they meet in the tree of that band's value. A shard too
large for one tree is cut into blocks, and every block is searched in the tree of
every other, in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import rows
from tillroll.llm.components import connected_components

SEED = 42
TREE, QUERY = 1, 2


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the lower-cased word shingles of a text, as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())), np.uint64, len(starts))
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 15):
        votes += np.unpackbits(hashes[k : k + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for held in rows.batched(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in held], pa.int64()) for c in rows.KEY] + [pa.array([fingerprint(r["bytes"], shingle) for r in held], pa.int64())],
            [*rows.KEY, "print"])


class Forest:
    """One BK-tree for each distinct value of ``shard``, all built level by level together."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.shards, self.roots, which = np.unique(shard, return_index=True, return_inverse=True)
        waiting = np.setdiff1d(np.arange(len(prints)), self.roots)
        at = self.roots[which]  # the node each print has come to
        edges, nodes = [], []
        while len(waiting):
            # Edge of the tree: parent node and distance in one number. The first print on an edge becomes its node.
            edge = at[waiting] * 128 + np.bitwise_count(prints[waiting] ^ prints[at[waiting]])
            keys, first, inverse = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            nodes.append(waiting[first])
            at[waiting] = waiting[first][inverse]
            waiting = np.delete(waiting, first)
        edges = np.concatenate([np.zeros(0, np.int64), *edges])
        order = np.argsort(edges)
        self.edges, self.nodes = edges[order], np.concatenate([np.zeros(0, np.int64), *nodes])[order]

    def search(self, shard: np.ndarray, prints: np.ndarray, radius: int, block: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, node) pairs within ``radius``, in parts; all queries walk down together."""
        root = np.minimum(np.searchsorted(self.shards, shard), len(self.shards) - 1)
        known = np.flatnonzero(self.shards[root] == shard)
        parts = [(known[k : k + block], self.roots[root[known[k : k + block]]]) for k in range(0, len(known), block)]
        while parts:
            query, node = parts.pop()
            if len(query) > block:
                half = len(query) // 2
                parts += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 128 + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.edges, node * 128 + distance + radius, "right") - low
            if count.any():
                below = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                parts.append((np.repeat(query, count), self.nodes[below]))


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union of the sets of a[i] and b[i]; ``parent`` always points at the smallest member known."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link every print of a shard to one print of its component there: never more links than prints."""
    held, size = [], 0

    def solve(table: pa.Table) -> pa.RecordBatch:
        shard, role = table["shard"].to_numpy(), table["role"].to_numpy()
        prints, which = np.unique(table["print"].to_numpy(), return_inverse=True)
        tree, query = np.flatnonzero(role & TREE), np.flatnonzero(role & QUERY)
        parent = np.arange(len(prints))
        if len(tree) and len(query):
            forest = Forest(shard[tree], prints[which[tree]].view(np.uint64))
            for q, n in forest.search(shard[query], prints[which[query]].view(np.uint64), radius):
                _join(parent, which[query[q]], which[tree[n]])
        linked = np.flatnonzero(parent != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[parent[linked]])], ["a", "b"])

    # Whole shards, as many as make a good batch.
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= 1 << 18:
            table = pa.Table.from_batches(held)
            shard = table["shard"].to_numpy()
            cut = int(np.searchsorted(shard, shard[-1]))
            if cut:
                yield solve(table.slice(0, cut))
                held, size = table.slice(cut).to_batches(), len(table) - cut
    if size:
        yield solve(pa.Table.from_batches(held))


def near_links(prints: DataFrame, max_bits: int = 3, tree_size: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values within ``max_bits`` bits of each other, directly or in steps."""
    bands = max_bits + 1
    width = 64 // bands
    band = lambda k: F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("print", k * width).bitwiseAND((1 << width) - 1 if k < bands - 1 else (1 << (64 - k * width)) - 1).alias("value"))
    spread = prints.select("print", F.explode(F.array(*[band(k) for k in range(bands)])).alias("b")).select("print", "b.*")
    blocks = spread.groupBy("band", "value").agg(F.ceil(F.count(F.lit(1)) / tree_size).cast("int").alias("blocks")).filter("blocks > 1")
    # Block i's tree takes the queries of blocks i and above: a print goes to one task per other block.
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.least(own, j).alias("i"), F.greatest(own, j).alias("j"),
        F.when(own == j, TREE | QUERY).when(own < j, TREE).otherwise(QUERY).alias("role")))
    tasks = (spread.join(blocks, ["band", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .select("print", "band", "value", F.explode(meets).alias("m"))
             .select("print", F.xxhash64("band", "value", "m.i", "m.j").alias("shard"), F.col("m.role").alias("role")))
    return (tasks.repartition(rows.partitions(prints), "shard").sortWithinPartitions("shard")
            .mapInArrow(partial(_links, radius=max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fp``, ``print`` (signed fingerprint), ``component`` (its smallest id).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    a component holds all documents that links connect. Texts without words, missing
    ones among them, have fingerprint 0 and are linked like any other. A missing id
    is the smallest. Repeated rows share everything.
    """
    found = rows.stored(rows.texts(docs, id_col, text_col).mapInArrow(partial(_fingerprints, shingle=shingle), "id long, fp long, print long"), "fingerprints")
    # From here on one row per distinct fingerprint, however many copies there are.
    first = found.groupBy("print").agg(F.min("id").alias("first"))
    labels = connected_components(near_links(first.select("print"), max_bits))
    placed = (first.join(labels.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "first", F.coalesce("label", "print").alias("label")))
    smallest = placed.groupBy("label").agg(F.min("first").alias("component"))
    return found.join(placed.join(smallest, "label").select("print", "component"), "print").select("id", "fp", "print", "component")


def one_of_each(found: DataFrame) -> DataFrame:
    """The (``id``, ``fp``) that stays for each component: its smallest id, then fingerprint of the text."""
    return found.groupBy("component").agg(F.min(F.struct("id", "fp")).alias("k")).select("k.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(rows.shown_id("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.nullif("component", F.lit(rows.NO_ID)).alias("component_id"))
