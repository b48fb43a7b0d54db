"""The report suite: every report with its default parameters, run in name order
against views over files or against loaded serving tables, with a run-log row per
report.

Each report is a separate Spark job sequence; the driver only loops over report
names and records timings, no report data passes through it.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.runlog import RUN_LOG_DDL
from tillroll.plans import (baskets, chains, channels, demographics, hierarchy, ledgers, operations, orders, outliers,
                            peers, periods, scans, star)
from tillroll.sources.layout import serving_tables
from tillroll.sources.tables import Tables
from tillroll.sources.views import register_external, register_views
from tillroll.sources.workspace import work_path

Report = Callable[[SparkSession, "str | Tables"], DataFrame]

REPORTS: dict[str, Report] = {
    f.__name__: f for f in [
        star.brand_sales_by_year, star.category_month_sales, star.brand_month_sales, star.manager_brand_sales,
        star.out_of_zip_brand_sales, star.catalog_sales_by_zip, star.web_sales_by_zip_or_item,
        star.mealtime_brand_sales, star.null_key_sales,
        peers.high_returners_by_store, peers.premium_buyers_by_state, peers.high_returners_web,
        peers.high_returners_catalog, peers.excess_discount_catalog, peers.excess_discount_web,
        peers.slow_items_by_store, peers.returned_color_spend_a, peers.returned_color_spend_b,
        peers.class_revenue_share_web, peers.class_revenue_share_catalog, peers.class_revenue_share_store,
        hierarchy.gross_margin_hierarchy, hierarchy.profit_geo_hierarchy, hierarchy.web_paid_hierarchy,
        hierarchy.inventory_product_rollup, hierarchy.top_rollup_cells,
        outliers.monthly_outliers_store, outliers.monthly_outliers_call_center, outliers.quarterly_outliers_maker,
        outliers.monthly_outliers_manager, outliers.monthly_outliers_class,
        scans.quantity_band_switch, scans.list_price_bands, scans.store_weekday_sales, scans.half_hour_store_traffic,
        scans.web_am_pm_ratio, scans.return_lag_buckets, scans.ship_lag_buckets_web, scans.ship_lag_buckets_catalog,
        scans.inventory_before_after, scans.net_sales_before_after,
        orders.split_orders_kept_catalog, orders.split_orders_kept_web, orders.split_orders_returned_web,
        orders.sales_net_of_returns,
        channels.manufacturer_sales_all_channels, channels.color_sales_all_channels,
        channels.category_sales_all_channels, channels.all_channel_customer_days, channels.store_only_customer_days,
        channels.store_catalog_overlap, channels.cross_channel_item_rollup, channels.cross_channel_item_yoy,
        periods.weekday_sales_yoy, periods.store_weekday_yoy, periods.catalog_growth_leaders,
        periods.web_growth_leaders_list, periods.web_growth_leaders_paid, periods.county_quarter_growth,
        periods.declining_net_sales,
        chains.rebuy_quantity_stats, chains.rebuy_profit, chains.rebuy_quantities, chains.balanced_channel_items,
        chains.return_mix_by_channel, chains.store_loyalty_ratio, chains.best_customer_frequent_sales,
        chains.best_customer_frequent_detail, chains.revenue_segments, chains.best_worst_items,
        chains.return_ratio_ranks, chains.cumulative_web_over_store,
        ledgers.channel_pnl_ledger, ledgers.channel_pnl_summary, ledgers.stocked_items_catalog,
        ledgers.stocked_items_store, ledgers.volatile_inventory, ledgers.very_volatile_inventory,
        ledgers.products_of_matching_makers,
        baskets.large_basket_tickets, baskets.large_baskets, baskets.small_baskets,
        baskets.weekend_out_of_town_baskets, baskets.month_start_out_of_town_baskets, baskets.monday_baskets,
        baskets.half_hour_traffic, baskets.evening_traffic, baskets.am_pm_ratio, baskets.preferred_zip_store_profit,
        baskets.promotion_share,
        demographics.promo_item_averages_store, demographics.promo_item_averages_catalog,
        demographics.segment_sales_averages, demographics.segment_quantity, demographics.catalog_geo_rollup,
        demographics.item_state_rollup, demographics.multichannel_demographics_county,
        demographics.multichannel_demographics_state, demographics.store_only_demographics,
        demographics.income_band_returners, demographics.web_return_reasons, demographics.call_center_return_loss,
        operations.channel_pnl_promoted, operations.warehouse_monthly_matrix, operations.understocked_late_orders,
        operations.returned_item_resales_yoy,
        star.store_sales_key_profile,
    ]
}

# Further reports, outside the standard suite.
ADDED: dict[str, Report] = {f.__name__: f for f in [star.fact_key_profiles]}
ALL_REPORTS: dict[str, Report] = {**REPORTS, **ADDED}


def suite_source(spark: SparkSession, source: str, target: str) -> Tables:
    """Tables for a suite run: external tables over the files, or the serving tables."""
    if target == "files":
        register_views(spark, source)
        return register_external(spark, source)
    if target == "loaded":
        return serving_tables(spark, source)
    raise ValueError("target must be 'files' or 'loaded'")


def run_suite(spark: SparkSession, source: str, target: str = "files", reports: dict[str, Report] | None = None,
              log_dir: str | None = None) -> DataFrame:
    """Run each report once in name order; a failing report is recorded and the suite
    goes on. Appends one run-log row per report under ``log_dir`` (default: the
    session's shared work folder) and returns the per-report results."""
    reports = reports or REPORTS
    t = suite_source(spark, source, target)
    run = int(time.time())
    rows = []
    for label in sorted(reports):
        started = _dt.datetime.now(_dt.timezone.utc)
        t0 = time.perf_counter()
        try:
            # Writing to nowhere computes every value; a count alone would skip most of the report.
            seen = Observation()
            reports[label](spark, t).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
            count, ok = seen.get["n"], True
        except Exception:  # a failed report is logged as such and the suite continues
            count, ok = None, False
        rows.append((label, ok, count, started, (time.perf_counter() - t0) * 1000.0))
    results = spark.createDataFrame(rows, "label string, success boolean, row_count bigint, started_at timestamp, "
                                          "elapsed_ms double")
    log = results.select(F.lit(run).cast("bigint").alias("run"), F.lit(target).alias("target"),
                         F.lit(None).cast("bigint").alias("user"), "label", "started_at", "elapsed_ms", "success",
                         F.lit(None).cast("bigint").alias("bytes"))
    log.select(*[F.col(c.split()[0]) for c in RUN_LOG_DDL.split(", ")]).write.mode("append").parquet(
        log_dir or work_path(spark, "run_log"))
    return results


def run_report_suite(spark: SparkSession, source: str, target: str = "files") -> DataFrame:
    """Entry point: run every report with default parameters against views over the
    files (``target='files'``) or loaded serving tables (``'loaded'``)."""
    return run_suite(spark, source, target)
