"""Packing documents into fixed-length training sequences, shortest pack first.

Documents are tokenised and cut into pieces of at most one sequence. Only the
histogram of piece lengths is packed: lengths are placed longest first, each into
the emptiest packs that still have room, which yields packing patterns and how
often each is used. Pieces then take their places by their rank among the pieces of
their length.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import rows

SEQUENCE = 1024
END = 0

#: Words whose token ids a Python worker remembers; beyond this it starts afresh.
REMEMBERED = 400_000


#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


class WordTokens(dict):
    """Token ids (as little-endian 32-bit numbers) of texts, found word by word and remembered.

    ``folder`` holds one vocabulary as a tokenizer file (.json) and as ranks
    (.tiktoken); both give the same ids, the ranks several times as fast. No token
    spans a single blank's left edge, so a text cut there has the ids of its parts.
    Texts with two blanks in a row are not cut; those that spell out the special
    token go through the tokenizer file, which knows it.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = np.array(self.ranks.encode_ordinary(part), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        if SPECIAL in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        if "  " in text or "\0" in text:
            return np.array(self.ranks.encode_ordinary(text), "<u4")
        if len(self) > REMEMBERED:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0"))), "<u4")


@lru_cache(maxsize=2)
def _tokens(folder: str) -> WordTokens:
    return WordTokens(folder)


PIECES = "id long, fp long, start long, length int, ids_crc32 long, doc_tokens long, part int, nth long"


def _cut(batches: Iterator[pa.RecordBatch], folder: str, size: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    part, nth = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
    for held in rows.batched(batches):
        out = defaultdict(list)
        for r in held:
            ids = np.append(_tokens(folder).encode(r["bytes"].decode("utf-8", "replace")), np.uint32(END)).astype("<u4")
            for start in range(0, len(ids), size):
                piece = ids[start : start + size]
                values = (r["id"], r["fp"], start, len(piece), crc32(piece.tobytes()), len(ids), part, int(nth[len(piece)]))
                for name, v in zip(("id", "fp", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"), values):
                    out[name].append(v)
                if with_ids:
                    out["ids"].append(piece.astype(np.int32))
                nth[len(piece)] += 1
        types = {"length": pa.int32(), "part": pa.int32(), "ids": pa.list_(pa.int32())}
        yield pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in out.items()], list(out))


def cut_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                  size: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``size`` token ids: each document's ids and a closing 0, cut where a sequence is full.

    ``tokenizer`` is a folder with the vocabulary that every executor can open
    (default: the one that ``TOKENIZER_DIR`` names).
    ``nth`` numbers the pieces of one length within a task (``part``).
    """
    folder = tokenizer or os.environ["TOKENIZER_DIR"]
    schema = PIECES + (", ids array<int>" if with_ids else "")
    return rows.texts(docs, id_col, text_col).mapInArrow(partial(_cut, folder=folder, size=size, with_ids=with_ids), schema)


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in order of placement) and how many sequences follow each.

    Works on at most ``size`` counts, whatever the number of pieces.
    """
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # free tokens -> patterns
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        # Emptiest packs first. A pack that took a piece is at once among those with less room, and can take another.
        for free in range(max(room, default=0), length - 1, -1):
            while left and room[free]:
                pattern, count = room[free].pop()
                used = min(left, count)
                if used < count:
                    room[free].append((pattern, count - used))
                room[free - length].append((pattern + (length,), used))
                left -= used
            if not left:
                break
        if left:
            each = size // length
            if left >= each:
                room[size - each * length].append(((length,) * each, left // each))
            if left % each:
                room[size - left % each * length].append(((length,) * (left % each), 1))
    return [x for free in sorted(room) for x in room[free]]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, sequence of the first rank, offset) for every place of every pattern."""
    out, taken, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            out.append((length, taken[length], taken[length] + count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return out


def place_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences are numbered from 0, pieces in them leave no gap.

    ``pieces`` must be a stored table: its ``part`` and ``nth`` are the ranks.
    """
    spark = pieces.sparkSession
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = per_part.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    table = spark.createDataFrame(places(pack_histogram(histogram, size)), "length int, lo long, hi long, first long, offset long")
    ranked = pieces.join(base, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth"))
    # The places depend on the histogram alone: a few thousand rows at any input size.
    return (ranked.join(F.broadcast(table), "length").filter("rank >= lo and rank < hi")
            .withColumn("sequence_id", F.col("first") + F.col("rank") - F.col("lo")).drop("base", "rank", "lo", "hi", "first", "part", "nth"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """All documents as placed pieces: ``id``, ``fp``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset`` and digests.

    Every token id lies in exactly one piece. Missing and empty texts give one piece
    with the closing 0 alone; repeated rows are packed each; an empty table gives no
    pieces.
    """
    return place_pieces(rows.stored(cut_documents(docs, tokenizer, id_col, text_col, size, with_ids), "pieces"), size)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_ids=False)
    return packed.select(rows.shown_id("doc_id"), "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset")
