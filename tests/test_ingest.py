"""Serving facts that follow growing folders: nothing is lost or added twice, whatever stops in between."""

from __future__ import annotations

import os

import pytest

from tables_by_hand import build
from tillroll.plans import star
from tillroll.sources import schema
from tillroll.sources.layout import layout_of
from tillroll.sources.tables import Tables
from tillroll.streaming import ingest


def drop(spark, root, name, rows):
    build(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{root}/{name}")


def lines(*numbers, day=2451000):
    return [{"ss_ticket_number": n, "ss_item_sk": n % 3, "ss_sold_date_sk": day + n if n % 5 else None} for n in numbers]


@pytest.fixture
def root(spark, scratch, request):
    folder = os.path.join(scratch, "arriving", request.node.name.translate({ord(c): "-" for c in "[]"}))
    for name in ingest.DATE_KEYS:
        drop(spark, folder, name, [])
    return folder


def held(spark, database):
    return sorted(r.ss_ticket_number for r in spark.table(f"{database}.store_sales").collect())


def test_new_files_are_added_once(spark, root):
    def run():
        return {r.table_name: tuple(r)[1:] for r in ingest.ingest_new_fact_files(spark, root, "live_once", f"{root}-work", 4).collect()}

    drop(spark, root, "store_sales", lines(1, 2, 2, 5))
    drop(spark, root, "inventory", [{"inv_item_sk": 1, "inv_date_sk": 2450900, "inv_warehouse_sk": 1}])
    first = run()
    assert first["store_sales"] == (4, 2451001, 2451002) and first["inventory"] == (1, 2450900, 2450900)
    assert first["web_returns"] == (0, None, None) and len(first) == 7
    assert run() == first
    # Earlier days that arrive later count too.
    drop(spark, root, "store_sales", lines(3, 4, day=2440000))
    assert run()["store_sales"] == (6, 2440003, 2451002)
    assert held(spark, "live_once") == [1, 2, 2, 3, 4, 5]
    assert layout_of(spark, "live_once.store_sales") == ("hash", "ss_item_sk", "ss_sold_date_sk")
    plan = spark.table("live_once.store_sales").groupBy("ss_item_sk").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan  # rows of an item lie in one bucket of every batch


@pytest.mark.parametrize("broken", ["write_bucketed", "publish"])
def test_a_stop_inside_a_batch(spark, root, monkeypatch, broken):
    """The first attempt ends after its rows are written, or after they are entered but not yet shown."""
    database = f"live_{broken}"
    run = lambda: ingest.ingest_new_fact_files(spark, root, database, f"{root}-work", 4).collect()
    run()
    drop(spark, root, "store_sales", lines(1, 2, 3))
    right = getattr(ingest, broken)

    def stop(*given):
        if broken == "write_bucketed":
            right(*given)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(ingest, broken, stop)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(ingest, broken, right)
    run()
    assert held(spark, database) == [1, 2, 3]
    run()
    assert held(spark, database) == [1, 2, 3]


def test_a_new_session_finds_what_was_added(spark, root):
    run = lambda: ingest.ingest_new_fact_files(spark, root, "live_again", f"{root}-work", 4).collect()
    drop(spark, root, "store_sales", lines(1, 2))
    first = run()
    for name in ingest.DATE_KEYS:
        spark.sql(f"DROP TABLE live_again.{name}")
    assert run() == first and held(spark, "live_again") == [1, 2]


def test_reports_read_the_followed_facts(spark, sf001, scratch):
    """Files that stand alone are followed as folders are, in several batches; dimensions come from the source."""
    ingest.ingest_new_fact_files(spark, sf001, "live_reports", os.path.join(scratch, "live-reports"), 4).collect()
    live = Tables(spark, database="live_reports")
    assert live["store_sales"].columns == schema.columns("store_sales")
    for report in (star.brand_sales_by_year, star.null_key_sales):
        assert report(spark, live).collect() == report(spark, sf001).collect()


def test_another_source_takes_the_database_over(spark, root):
    drop(spark, root, "store_sales", lines(1, 2))
    ingest.ingest_new_fact_files(spark, root, "live_shared", buckets=4).collect()
    for name in ingest.DATE_KEYS:
        drop(spark, f"{root}-other", name, lines(7) if name == "store_sales" else [])
    ingest.ingest_new_fact_files(spark, f"{root}-other", "live_shared").collect()
    assert held(spark, "live_shared") == [7]
    ingest.ingest_new_fact_files(spark, root, "live_shared").collect()
    assert held(spark, "live_shared") == [1, 2]
    spark.sql("CREATE TABLE IF NOT EXISTS live_shared.mine USING parquet AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="no load made"):
        ingest.open_serving_table(spark, "live_shared", "mine", f"{root}-work", 4, root)
