"""Searches for repeated passages against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tillroll.llm import anchors, substring_dedup, suffix_dedup
from tillroll.llm.run_index import RunIndex
from tillroll.llm.strings import mix

NO_ID = -(2**63)


def corpus(seed: int) -> list[tuple]:
    """Made-up documents that share passages, copies and overlapping repeats."""
    r = random.Random(seed)
    words = lambda n: [r.choice("ab cd efg hij é ß no yes longer".split()) + str(r.randint(0, 40)) for _ in range(n)]
    shared = [words(60) for _ in range(4)]
    rows = []
    for k in range(40):
        text = words(r.randint(0, 80))
        for p in r.sample(shared, r.randint(0, 3)):
            a = r.randint(0, 30)
            text += p[a : a + r.randint(5, 60)] + words(r.randint(0, 9))
        rows.append((k, r.choice([" ", "\n", " \t "]).join(text)))
    rows += [(50, rows[5][1]), (51, "x " * 300), (52, "aa" * 400), (53, ""), (54, None), (None, rows[6][1])]
    r.shuffle(rows)
    return rows


def brute(rows: list[tuple], width: int, units) -> dict:
    """Removed units per id; a missing id comes first."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda x: NO_ID if x[0] is None else x[0]):
        u = units((text or "").encode())
        gone = [False] * len(u)
        for k in range(len(u) - width + 1):
            window = tuple(u[k : k + width])
            if window in seen:
                gone[k : k + width] = [True] * width
            seen.add(window)
        out[doc] = (u, gone)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_words(spark, seed):
    rows = corpus(seed)
    found = {None if r.id == NO_ID else r.id: r for r in substring_dedup.without_passages(spark.createDataFrame(rows, "doc_id long, text string"), index_megabytes=1).collect()}
    for doc, (words, gone) in brute(rows, 20, bytes.split).items():
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].kept.encode()) == (len(words), sum(gone), kept)


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_bytes(spark, seed):
    rows = corpus(seed)
    found = {None if r.id == NO_ID else r.id: r for r in suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), index_megabytes=1).collect()}
    for doc, (data, gone) in brute(rows, 100, bytes).items():
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        r = found[doc]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_long_text_is_searched_in_sections(spark):
    """A repeat that crosses the border between two sections of one long text is found whole."""
    r = random.Random(5)
    passage = " ".join(str(r.random()) for _ in range(40))
    filler = " ".join(str(r.random()) for _ in range(120_000))[: (1 << 21) - 300]
    rows = [(1, passage), (2, f"{filler} {passage} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {x.id: x.n_removed for x in substring_dedup.without_passages(docs, with_text=False).collect()} == {1: 0, 2: 40}
    assert {x.id: x.n_removed >= len(passage) for x in suffix_dedup.without_repeats(docs, with_text=False).collect()} == {1: False, 2: True}


def test_block_index_lets_few_blocks_through_however_many_there_are(spark):
    """Sixteen million made-up blocks, of which every hundredth occurs twice, in an index of one megabyte at most."""
    size = 1 << 20

    def blocks(held):
        own = [mix(np.arange(size, dtype=np.uint64) + np.uint64(r["id"] * size)) for r in held]
        return np.concatenate(own + [h[::100] for h in own])

    texts = spark.range(16).selectExpr("id", "binary('') AS bytes")
    index = anchors.index_blocks(texts, blocks, 1)
    h = mix(np.arange(16 * size, dtype=np.uint64)).reshape(16, size)
    assert index.holds(h[:, ::100].ravel()).all()
    assert index.holds(h[:, 1::100].ravel()).mean() < 0.05


@pytest.mark.parametrize("width", [7, 10, 25])
def test_run_index_finds_every_repeat(width):
    r = np.random.default_rng(width)
    base = bytes(r.integers(97, 100, 80).tolist())
    parts = [base[a : a + width + int(r.integers(0, 20))] for a in r.integers(0, 35, 30)] + [bytes(r.integers(97, 99, width + 5).tolist()) for _ in range(20)]
    want, seen = set(), set()
    for i, p in enumerate(parts):
        for k in range(len(p) - width + 1):
            if p[k : k + width] in seen:
                want.add((i, k))
            seen.add(p[k : k + width])
    assert set(zip(*[x.tolist() for x in RunIndex(parts, width).repeated()])) == want
