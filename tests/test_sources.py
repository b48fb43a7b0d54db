"""Views and external tables, the serving load, date partitioning, dataset growth
and the report suite: round trips and equal answers across layouts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tillroll.plans import channels, chains, star
from tillroll.plans.suite import REPORTS, run_suite
from tillroll.session import CO_PARTITIONED_JOINS
from tillroll.sources import schema as _schema
from tillroll.sources.layout import load_serving_warehouse, partition_store_sales_by_date, warm_replicated_dimensions
from tillroll.sources.tables import Tables
from tillroll.sources.views import register_table_views
from tillroll.sources.workspace import latest_output


def _bag(df):
    return sorted((tuple((v is not None, v) for v in r) for r in df.collect()))


def test_views_and_external_tables_hold_every_stored_row(spark, sf001, duck):
    out = {r.table_name: r for r in register_table_views(spark, sf001).collect()}
    assert set(out) == set(_schema.TABLES)
    for name in _schema.TABLES:
        stored = duck.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert out[name].row_count == stored
        assert out[name].column_count == len(_schema.columns(name))
    assert _bag(spark.table("store_returns")) == _bag(spark.table("retail_files.store_returns"))
    again = {r.table_name: r.row_count for r in register_table_views(spark, sf001).collect()}
    assert again == {k: v.row_count for k, v in out.items()}


def test_serving_load_keeps_rows_and_answers(spark, sf001):
    summary = {r.table_name: r for r in load_serving_warehouse(spark, sf001).collect()}
    files = Tables(spark, root=sf001)
    for name in _schema.TABLES:
        assert summary[name].row_count == files[name].count()
    assert summary["store_sales"].distribution == "hash" and summary["store_sales"].sort_key == "ss_sold_date_sk"
    assert summary["shopper"].distribution == "round_robin" and summary["store"].distribution == "replicate"
    loaded = Tables(spark, database="retail_serving")
    for report in (star.brand_sales_by_year, chains.rebuy_profit, channels.store_catalog_overlap):
        assert _bag(report(spark, loaded)) == _bag(report(spark, files))
    rerun = {r.table_name: r.row_count for r in load_serving_warehouse(spark, sf001).collect()}
    assert rerun == {k: v.row_count for k, v in summary.items()}
    warmed = {r.table_name: r.row_count for r in warm_replicated_dimensions(spark, sf001).collect()}
    assert warmed == {n: summary[n].row_count for n in ("item", "date_dim", "store")}


def test_bucketed_fact_join_needs_no_shuffle_of_either_side(spark, sf001):
    load_serving_warehouse(spark, sf001)
    ss, sr = spark.table("retail_serving.store_sales"), spark.table("retail_serving.store_returns")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for key, value in CO_PARTITIONED_JOINS.items():
        spark.conf.set(key, value)
    try:
        joined = ss.join(sr, (ss.ss_item_sk == sr.sr_item_sk) & (ss.ss_ticket_number == sr.sr_ticket_number))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        for key in CO_PARTITIONED_JOINS:
            spark.conf.unset(key)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_date_partitions_round_trip(spark, sf001, duck, scratch):
    out = os.path.join(scratch, "by_date")
    got = {r.ss_sold_date_sk: (r.row_count, r.net_paid) for r in partition_store_sales_by_date(spark, sf001, out).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck.execute(
        "SELECT ss_sold_date_sk, count(*), sum(ss_net_paid) FROM store_sales GROUP BY 1").fetchall()}
    assert got == want
    run_dir = [d for d in os.listdir(out) if d.startswith("run=")][0]
    parts = [d for d in os.listdir(os.path.join(out, run_dir)) if d.startswith("ss_sold_date_sk=")]
    assert len(parts) == len(want)
    for d in parts:
        files = [f for f in os.listdir(os.path.join(out, run_dir, d)) if f.endswith(".parquet")]
        assert len(files) == 1
    assert latest_output(spark, out).endswith(run_dir)
    dropped = partition_store_sales_by_date(spark, sf001, out, drop_null_keys=True)
    assert not latest_output(spark, out).endswith(run_dir)
    assert dropped.filter(F.col("ss_sold_date_sk").isNull()).count() == 0
    assert dropped.count() == len(want) - (1 if None in want else 0)


def test_suite_runs_every_report_and_logs_each_run(spark, sf001, scratch):
    picked = {k: REPORTS[k] for k in ("brand_sales_by_year", "store_catalog_overlap", "list_price_bands")}
    log_dir = os.path.join(scratch, "suite_log")
    res = run_suite(spark, sf001, "files", picked, log_dir).collect()
    assert [r.label for r in res] == sorted(picked) and all(r.success for r in res)
    log = spark.read.parquet(log_dir).collect()
    assert sorted(r.label for r in log) == sorted(picked) and {r.target for r in log} == {"files"}

    def broken(spark, source):
        raise RuntimeError("made-up failure for the test")

    res = run_suite(spark, sf001, "files", {**picked, "a_broken_report": broken}, log_dir).collect()
    assert [(r.label, r.success, r.row_count) for r in res][0] == ("a_broken_report", False, None)
    assert all(r.success for r in res[1:]) and isinstance(res[0].started_at, dt.datetime)
