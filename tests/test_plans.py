"""Physical-plan checks: no Python in the hot path, no unintended cartesian
product, calendar ranges and column pruning reach the fact scans, rank filters
cut rows before the window shuffle."""

from __future__ import annotations

import os
import re

import pytest

from tillroll.plans import chains, channels, hierarchy, peers, star
from tillroll.plans.suite import ALL_REPORTS as REPORTS
from tillroll.sources.layout import partition_store_sales_by_date, scan_partitioned
from tillroll.sources.tables import Tables

# Reports that compare groups with one scalar (a one-row aggregate) or pair two
# per-center aggregates; their nested-loop joins have a one-row or per-center side.
NESTED_LOOP_OK = {"best_customer_frequent_detail", "best_customer_frequent_sales", "best_worst_items",
                  "channel_pnl_summary", "cross_channel_item_rollup", "cross_channel_item_yoy",
                  "return_ratio_ranks", "returned_color_spend_a", "returned_color_spend_b"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = _plan(REPORTS[name](spark, sf001))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan
    if name not in NESTED_LOOP_OK:
        assert "BroadcastNestedLoopJoin" not in plan


def test_calendar_range_and_columns_reach_the_fact_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(star.brand_month_sales(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(ss_sold_date_sk,2451850)" in plan and "LessThanOrEqual(ss_sold_date_sk,2451879)" in plan
    schema = re.search(r"FileScan parquet \[[^\]]*\].*?ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<ss_sold_date_sk:bigint,ss_item_sk:bigint,ss_ext_sales_price:decimal(7,2)>"


def test_rank_filters_limit_rows_before_the_window_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(hierarchy.top_rollup_cells(spark, sf001))


@pytest.mark.parametrize("report", [chains.best_worst_items, chains.return_ratio_ranks])
def test_no_task_ranks_all_items(spark, sf001, report):
    """Every window is split by a range of values or a channel; a single task holds one-row totals and top rows only."""
    plan = _plan(report(spark, sf001))
    assert not re.search(r"Window(GroupLimit)? \[[^\]]*\], \[[^,\]]* (ASC|DESC)", plan)


@pytest.mark.parametrize("report, scans", [
    (channels.cross_channel_item_rollup, {"ss": 1, "cs": 1, "ws": 1}),
    (channels.cross_channel_item_yoy, {"ss": 1, "cs": 1, "ws": 1}),
    (chains.best_customer_frequent_sales, {"ss": 2, "cs": 1, "ws": 1}),  # frequent items; spend per customer
    (chains.best_customer_frequent_detail, {"ss": 2, "cs": 1, "ws": 1}),
    (chains.best_worst_items, {"ss": 1}),
    (peers.slow_items_by_store, {"ss": 1}),
    (peers.returned_color_spend_a, {"ss": 1, "sr": 1}),
    (peers.returned_color_spend_b, {"ss": 1, "sr": 1}),
    (peers.high_returners_by_store, {"sr": 1}),
    (peers.high_returners_catalog, {"cr": 1}),
    (peers.high_returners_web, {"wr": 1}),
])
def test_totals_used_twice_are_computed_once(spark, sf001, report, scans):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows before a run what is reused
    try:
        plan = _plan(report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    read = re.findall(r"FileScan parquet \[(ss|cs|ws|sr|cr|wr)_", plan)
    assert {p: read.count(p) for p in scans} == scans


def test_calendar_range_prunes_date_partitions(spark, sf001, scratch):
    out = os.path.join(scratch, "plan_by_date")
    partition_store_sales_by_date(spark, sf001, out).collect()
    run_dir = os.path.join(out, [d for d in os.listdir(out) if d.startswith("run=")][0])
    t = Tables(spark, root=sf001).put("store_sales", scan_partitioned(spark, run_dir, "store_sales"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(star.brand_month_sales(spark, t))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan" in line and "ss_sold_date_sk" in line][0]
    assert "PartitionFilters: [isnotnull(ss_sold_date_sk" in scan and "2451850" in scan
