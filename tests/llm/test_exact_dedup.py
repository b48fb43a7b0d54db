"""Exact deduplication against brute force: ties, clashing digests, later calls and repeated calls. Texts are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, rows

DOCS = [(1, "alpha beta"), (2, "alpha  beta"), (3, "alpha\tbeta"), (4, "alphabeta"), (5, "gamma"), (6, None), (7, " \n"), (8, "gam ma"), (9, "gam ma"), (9, "gam ma"), (10, "\u00e9 1"), (11, "delta")]


def brute(docs: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for k, text in docs:
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\v\f\r"), []).append((-len(text or ""), k))
    keep = {k: (min(g)[1], len(g)) for g in groups.values() for _, k in g}
    return sorted((k, *keep[k], k == keep[k][0]) for k, _ in docs)


def found(spark, docs, **options) -> list[tuple]:
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    return sorted((r.id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_dedup(table, **options).collect())


# One digest for all texts makes every comparison rest on the bytes.
DIGESTS = {"sha256": exact_dedup.sha256, "all the same": lambda text: F.when(text.isNotNull(), "x")}


@pytest.mark.parametrize("digest", DIGESTS)
def test_copies_and_ties(spark, digest):
    assert found(spark, DOCS, digest=DIGESTS[digest]) == brute(DOCS)


@pytest.mark.parametrize("digest", DIGESTS)
def test_later_and_repeated_calls(spark, scratch, digest):
    options = {"digest": DIGESTS[digest], "state_dir": os.path.join(scratch, "exact", digest.replace(" ", "-"))}
    assert found(spark, DOCS[:5], **options) == brute(DOCS[:5])
    assert found(spark, DOCS[5:], **options) == brute(DOCS)
    assert found(spark, DOCS[5:], **options) == brute(DOCS)
    assert found(spark, DOCS[:2], **options) == brute(DOCS)


def test_texts_that_arrived_once_stay_in_their_tasks(spark):
    """A Bloom filter stands before the shuffle of the texts, and the session's own options come back."""
    judged = rows.stored(spark.range(100).selectExpr("id", "id AS fp", "1 + int(id = 7) AS group_size"), "judged")
    content = rows.stored(spark.range(100).selectExpr("id", "id AS fp", "string(id) AS norm"), "content")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with exact_dedup.options(spark, exact_dedup.FILTER_OPTIONS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        kept = exact_dedup.repeated_texts(judged, content)
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert [r.norm for r in kept.collect()] == ["7"]
    assert plan.count("might_contain") == 1
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold


def test_rows_that_come_many_times_stay_in_proportion(spark):
    docs = [(1, "alpha")] * 40 + [(None, None)] * 3 + [(2, "al pha")]
    low = [(-2**63 if k is None else k, text) for k, text in docs]
    assert found(spark, docs) == brute(low)
