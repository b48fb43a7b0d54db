"""The join of near vectors against a comparison of all pairs, on small made-up vectors."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tillroll.llm import vectors

NO_ID = -(2**63)


def all_pairs(rows: list[tuple], least: float) -> list[tuple]:
    """(id, links, smallest id of the component) for rows of (id, vector), by comparing every pair."""
    ids = [NO_ID if k is None else k for k, _ in rows]
    unit = [None if v is None or not v or None in v or not np.isfinite(v).all() or not np.any(v) else np.array(v, float) / np.linalg.norm(v) for _, v in rows]
    near = [[j for j, y in enumerate(unit) if i != j and x is not None and y is not None and len(x) == len(y) and x @ y >= least] for i, x in enumerate(unit)]
    label = list(ids)
    for _ in rows:
        label = [min([label[i], *[label[j] for j in near[i]]]) for i in range(len(rows))]
    return sorted((ids[i], len(near[i]), label[i]) for i in range(len(rows)))


def made_up(seed: int, size: int) -> list[tuple]:
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, size))
    out = [(k, (centres[r.integers(12)] + r.normal(size=size) * r.choice([0.05, 0.3, 0.6])).astype("f4").tolist()) for k in range(220)]
    return out + [(1000 + k, out[3][1]) for k in range(40)] + [(2000, (np.array(out[3][1]) * 4).tolist())]


@pytest.mark.parametrize("size, least", [(64, 0.9), (5, 0.97), (100, 0.8)])
def test_finds_every_link(spark, monkeypatch, size, least):
    monkeypatch.setattr(vectors, "CHECKED", 500)
    rows = made_up(size, size)
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3), least)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, least)


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [1.0, 0.0, 0.1]), (2, [2.0, 0.0, 0.2]), (2, [2.0, 0.0, 0.2]), (None, [1e-300, 0.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0, 0.0]), (6, [1.0, None, 0.0]),
            (7, [inf, 0.0, 0.0]), (8, [nan, 0.0, 0.0]), (9, [1.0, 0.0]), (10, [3.0]), (11, [-1.0, 0.0, 0.0])]
    # Columns with the names that the search uses itself.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, node int, v string")
    want = [(k, n, c) for k, n, c in all_pairs([r if r[0] is not None else (None, [1.0, 0.0, 0.0]) for r in rows], 0.9)]
    assert sorted(map(tuple, vectors.near_vectors(docs).collect())) == want
    assert vectors.near_vectors(docs.limit(0)).collect() == []


def test_rotation_keeps_distances():
    v = vectors.unit(np.random.default_rng(2).normal(size=(30, 37)))
    turned = vectors.rotated(v)
    assert np.allclose(turned @ turned.T, v @ v.T)
    assert np.array_equal(turned[4], vectors.rotated(v[4:5])[0])


def test_pairs_within_and_across_chunks_come_once(monkeypatch):
    """In strips smaller than a chunk, with repeated vectors, every linked pair is found by one block only."""
    monkeypatch.setattr(vectors, "STRIP", 7)
    v = np.array([x for _, x in made_up(3, 20)], "f4")[::5]

    def chunk(part: np.ndarray, block: int) -> vectors.Chunk:
        numbers = np.arange(len(part), dtype=np.int64).tobytes()
        return vectors.Chunk({"payload": numbers * 2 + part.tobytes(), "dims": part.shape[1], "block": block}, 4, "<f4")

    def pairs(left: np.ndarray, right: np.ndarray | None) -> list[tuple]:
        found = []
        for block in range(4):
            a = chunk(left, block)
            found += [p for i, j in vectors.linked(a, a if right is None else chunk(right, block), block, 4, 0.9) for p in zip(i.tolist(), j.tolist())]
        return sorted(found)

    near = np.argwhere(vectors.unit(v.astype(float)) @ vectors.unit(v.astype(float)).T >= 0.9).tolist()
    assert pairs(v, None) == [(i, j) for i, j in near if i < j]
    assert pairs(v[:20], v[20:]) == [(i, j - 20) for i, j in near if i < 20 <= j]


def test_vectors_are_sorted_by_a_hash_first(spark):
    """Equal vectors still meet when a zero has another sign in one of them."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = vectors.near_vectors(spark.createDataFrame([(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [1.0, 0.0]), (4, None)], "vec_id long, embedding array<float>"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = re.findall(r"(?:SortMergeJoin|ShuffledHashJoin) \[([^#]*)#\d+L?, [^\]]*\bv#", plan)
    assert keys == ["hash"]
