"""Aligning the tokens that two tokenizers make of the same text.

A text's tokens, as bytes, cover the same bytes under either tokenizer. Merging the
two lists of token ends from left to right visits every pair of tokens that overlap
(a link) and every place where both end (a cut). All documents of a batch are merged
in lockstep: one array holds a pointer pair for each of them and advances at once,
and those that have reached their end are dropped from it. Neither tokenizer joins
bytes across a single blank, so longer documents enter as several stretches.

How common a link is in the whole corpus is counted per pair of token ids. The
vocabularies bound that table, and it is handed to the tasks in slices of fixed size.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import rows
from tillroll.llm.packing import SPLIT

#: Words of a text between two places where a long document may be cut into stretches.
STRETCH = 128

#: Words whose tokens a Python worker remembers; beyond this it starts afresh. Longer words aren't remembered.
REMEMBERED = 300_000
LONGEST = 50

#: Links a task gathers before it counts them.
GATHER = 4_000_000

#: Pairs of token ids in one broadcast slice of the table of pairs (17 bytes each).
SLICE = 2_000_000

BLANK_PIECE = "▁"


class TokenPair(dict):
    """Ids of both tokenizers for the words of texts, found once per word and remembered.

    A word stands for a blank and the characters up to the next one. Its value is None
    where the tokens of either side don't spell the word's bytes.
    """

    def __init__(self, folder: str, first: str, second: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, f"{first}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding(first, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, f"{second}.model"))
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = [self._piece(k) for k in range(len(self.b))]
        if len(self.bytes_a) * len(self.bytes_b) > 1 << 32:
            raise ValueError("a pair of token ids must fit in 32 bits: the two vocabularies are too large")
        self.length_a = np.array([len(x) for x in self.bytes_a], np.int64)
        self.length_b = np.array([len(x) for x in self.bytes_b], np.int64)
        ids = max(len(self.bytes_a), len(self.bytes_b))
        #: Ids as text, followed by a comma, a bar or a semicolon.
        self.shown = [f"{k}{mark}".encode() for mark in ",|;" for k in range(ids)]
        self.ids = ids

    def _piece(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        if self.b.is_byte(k):
            return bytes([int(piece[3:-1], 16)])
        return b"" if self.b.is_control(k) or self.b.is_unknown(k) else piece.replace(BLANK_PIECE, " ").encode()

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        a, b = self.a.encode_ordinary(" " + word), self.b.encode(word)
        spelt = b" " + word.encode()
        fits = b"".join(map(self.bytes_a.__getitem__, a)) == spelt == b"".join(map(self.bytes_b.__getitem__, b))
        out = (np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes()) if fits else None
        if len(word) <= LONGEST:
            self[word] = out
        return out

    def stretches(self, text: str) -> list[tuple[bytes, bytes]]:
        """Ids of both sides for each stretch of the text; none if either side doesn't spell it."""
        if not text:
            return []
        if len(self) > REMEMBERED:
            self.clear()
        # Runs of blanks can be one token, so texts with such runs stay whole.
        words = [text] if "  " in text or text[0] == " " or text[-1] == " " else text.split(" ")
        found = [self[w] for w in words]
        if None in found:
            return []
        return [(b"".join([a for a, _ in found[k : k + STRETCH]]), b"".join([b for _, b in found[k : k + STRETCH]]))
                for k in range(0, len(found), STRETCH)]


@lru_cache(maxsize=2)
def _pair(folder: str, first: str, second: str) -> TokenPair:
    return TokenPair(folder, first, second)


def merge(end_a: np.ndarray, end_b: np.ndarray, start_a: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token places (of A, of B) of all links, in text order.

    ``end_a`` and ``end_b`` are the tokens' last bytes counted over the whole batch,
    ``start_a`` and ``start_b`` the first token of every stretch and, last, the number of
    tokens. Both sides of a stretch must cover the same bytes.
    """
    linked = np.full(len(end_a) + len(end_b), -1, np.int64)
    a, b, stop = start_a[:-1], start_b[:-1], start_a[1:]
    live = a < stop
    a, b, stop = a[live], b[live], stop[live]
    while len(a):
        # The sum of both pointers grows with every step, so it names a slot of its own.
        linked[a + b] = a
        ea, eb = end_a[a], end_b[b]
        a, b = a + (ea <= eb), b + (eb <= ea)
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    slot = np.flatnonzero(linked >= 0)
    return linked[slot], slot - linked[slot]


def _aligned(batches: Iterator[pa.RecordBatch], folder: str, first: str, second: str) -> Iterator[pa.RecordBatch]:
    for held in rows.batched(batches, 1 << 20):
        yield _align(held, _pair(folder, first, second))
        rows.release_memory()


def _align(held: list[dict], pair: TokenPair) -> pa.RecordBatch:
    stretches = [pair.stretches(r["bytes"].decode("utf-8", "replace")) for r in held]
    flat = [x for s in stretches for x in s]
    n = len(held)
    doc_of = np.repeat(np.arange(n), [len(s) for s in stretches])
    count_a, count_b = (np.array([len(x[k]) // 4 for x in flat], np.int64) for k in (0, 1))
    ids_a, ids_b = (np.frombuffer(b"".join([x[k] for x in flat]), "<u4").astype(np.int64) for k in (0, 1))
    start_a, start_b = (np.append(0, np.cumsum(c)) for c in (count_a, count_b))
    end_a, end_b = np.cumsum(pair.length_a[ids_a]), np.cumsum(pair.length_b[ids_b])
    a, b = merge(end_a, end_b, start_a, start_b)

    n_a, n_b = (np.bincount(doc_of, c, n).astype(np.int64) for c in (count_a, count_b))
    doc_of_a = np.repeat(np.arange(n), n_a)
    cut = end_a[a] == end_b[b]
    n_links, n_groups = np.bincount(doc_of_a[a], minlength=n), np.bincount(doc_of_a[a[cut]], minlength=n)

    # Tokens in the order in which groups show them: A's ids, a bar, B's ids, a semicolon.
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[a[cut]] = last_b[b[cut]] = 1
    done_b = np.append(0, b[cut] + 1)[np.cumsum(last_a) - last_a]
    upto_a = np.append(a[cut] + 1, 0)[np.cumsum(last_b) - last_b]
    shown = np.empty(len(ids_a) + len(ids_b), np.int64)
    shown[np.arange(len(ids_a)) + done_b] = ids_a + pair.ids * last_a
    shown[np.arange(len(ids_b)) + upto_a] = ids_b + 2 * pair.ids * last_b
    ends = np.append(0, np.cumsum(n_a + n_b)).tolist()
    shown = shown.tolist()
    digests = [hashlib.sha256(b"".join(map(pair.shown.__getitem__, shown[x:y]))[:-1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]

    # Distinct pairs of ids per document, and how often each is linked in it.
    keys, times = np.unique((doc_of_a[a] << 32) | (ids_a[a] * len(pair.length_b) + ids_b[b]), return_counts=True)
    cuts = np.searchsorted(keys, np.arange(n + 1) << 32).tolist()
    links, times = (keys & 0xFFFFFFFF).astype("<u4"), times.astype("<u4")
    small = [bool((times[x:y] < 256).all()) for x, y in zip(cuts, cuts[1:])]
    columns = {
        "id": [r["id"] for r in held], "fp": [r["fp"] for r in held], "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
        "groups_sha256": digests, "pairs": [links[x:y].tobytes() for x, y in zip(cuts, cuts[1:])],
        # One byte a count, or four where a pair is linked more than 255 times.
        "times": [times[x:y].astype("u1" if s else "<u4").tobytes() for s, x, y in zip(small, cuts, cuts[1:])],
    }
    types = {"groups_sha256": pa.string(), "pairs": pa.binary(), "times": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()], list(columns))


ALIGNED = "id long, fp long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each pair, in parts of bounded size."""
    held, size = [], 0

    def counts() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n_docs"])

    for batch in batches:
        for payload in batch.column(0):
            held.append(np.frombuffer(payload.as_buffer(), "<u4"))
            size += len(held[-1])
            if size >= GATHER:
                yield counts()
                held, size = [], 0
                rows.release_memory()
    if size:
        yield counts()
    rows.release_memory()


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair``, ``n_docs`` and ``best`` (no other pair with the same id of A is in more documents)."""
    counts = aligned.select("pairs").mapInArrow(_counted, "pair long, n_docs long").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    # A window holds the pairs of one id: as many as the other vocabulary has ids at most.
    same_a = Window.partitionBy(F.floor(F.col("pair") / size_b))
    return counts.select("pair", "n_docs", (F.col("n_docs") == F.max("n_docs").over(same_a)).alias("best"))


def _scored(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    """Add what the pairs in this slice of the table contribute to ``n_best`` and ``count_sum``."""
    pairs, n_docs, best = table.value
    for batch in batches:
        out = {name: batch.column(name) for name in batch.schema.names}
        n_best, count_sum = (out[name].to_pylist() for name in ("n_best", "count_sum"))
        for k, (x, y) in enumerate(zip(out["pairs"], out["times"])):
            keys, times = np.frombuffer(x.as_buffer(), "<u4"), y.as_buffer()
            at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
            each = np.frombuffer(times, "u1" if len(times) == len(keys) else "<u4") * (pairs[at] == keys).astype(np.int64)
            n_best[k] += int(each[best[at]].sum())
            count_sum[k] += int((each * n_docs[at]).sum())
        out |= {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(out.values()), list(out))


def _slice(table: DataFrame, k: int, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One slice of the table of pairs, in order of pairs; a row of zeros stands in for an empty one."""
    part = table.filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toArrow()
    pairs, n_docs, best = (part.column(name).to_numpy() for name in ("pair", "n_docs", "best"))
    if not len(pairs):
        return np.zeros(1, "<u4"), np.zeros(1, np.int64), np.zeros(1, bool)
    order = np.argsort(pairs)
    return pairs[order].astype("<u4"), n_docs[order].astype(np.int64), best[order].astype(bool)


def align_tokens(docs: DataFrame, tokenizers: str | None = None, first: str = "byte_bpe_50k", second: str = "piece_bpe_32k",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its tokens under both tokenizers, aligned by the bytes they cover.

    Columns: ``id``, ``fp``; ``n_a``, ``n_b`` tokens; ``n_groups`` (the smallest runs of tokens
    that cover the same bytes) and their digest ``groups_sha256``; ``n_links`` overlapping
    pairs of tokens; ``count_sum``, the documents in which each link's pair of ids is linked,
    summed over links; ``n_best``, the links whose pair is the commonest of its A id; and
    ``pairs`` with ``times``, the distinct linked id pairs (A id x size of B + B id, as 32-bit
    numbers) and how often each occurs.

    ``tokenizers`` is a folder that every executor can open (default: ``TOKENIZER_DIR``),
    with ranks ``first``.tiktoken and a model ``second``.model. Missing and empty texts, and
    texts that either tokenizer changes, have no tokens: all counts are 0 and the digest is
    empty. Repeated rows count as documents of their own. An empty table gives no rows.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    context = docs.sparkSession.sparkContext
    aligned = rows.stored(rows.texts(docs, id_col, text_col).mapInArrow(partial(_aligned, folder=folder, first=first, second=second), ALIGNED), "aligned")
    table = rows.stored(pair_counts(aligned, len(_pair(folder, first, second).length_b)), "token-pairs")
    slices = max(1, math.ceil(table.count() / SLICE))
    found = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(slices):
        # A further slice works on what the one before it has stored, so a task holds one slice at a time.
        found = (rows.stored(found, "scored") if k else found).mapInArrow(
            partial(_scored, table=context.broadcast(_slice(table, k, slices))), ALIGNED + ", n_best long, count_sum long")
    return found


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document."""
    found = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(rows.shown_id("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
