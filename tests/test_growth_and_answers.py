"""Enlarged datasets join like their source, and the answer check notices any changed row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from data_files import data_dir
from tables_by_hand import made_tables
from tillroll.sources import growth
from tillroll.sources.layout import load_serving_warehouse, serving_tables, warm_replicated_dimensions
from tillroll.sources.tables import Tables


@pytest.fixture(scope="module")
def small(spark):
    return Tables(spark, root=data_dir("sf0.001"))


def test_grown_tables_hold_new_keys_and_join_as_before(spark, small, scratch):
    out = os.path.join(scratch, "grown_threefold")
    report = {r.table_name: r for r in growth.grow_retail_dataset(spark, small, 3, out).collect()}
    assert all(report[n].row_count == 3 * report[n].source_rows for n in growth.GROWN)
    assert report["date_dim"].row_count == report["date_dim"].source_rows
    assert report["item"].key_count == 3 * small["item"].select("i_item_sk").distinct().count()
    grown = Tables(spark, root=out)
    for ids, table in (("i_item_id", "item"), ("c_customer_id", "shopper"), ("ca_address_id", "customer_address")):
        assert grown[table].select(ids).distinct().count() == 3 * small[table].select(ids).distinct().count()

    def matched(t):
        sold, back = t["store_sales"], t["store_returns"]
        pairs = back.join(sold, (back.sr_ticket_number == sold.ss_ticket_number) & (back.sr_item_sk == sold.ss_item_sk))
        return (pairs.join(t["item"], F.col("ss_item_sk") == F.col("i_item_sk"))
                .join(t["shopper"], F.col("ss_customer_sk") == F.col("c_customer_sk"))
                .join(t["customer_address"], F.col("c_current_addr_sk") == F.col("ca_address_sk")).count())

    assert matched(grown) == 3 * matched(small) > 0


def test_marked_ids_never_meet_stored_ones(spark, small):
    # Made-up ids that look like marked copies of each other.
    ids = ["A", "A.1+", "A.1++", None]
    t = made_tables(spark, small["date_dim"], item=[{"i_item_sk": k, "i_item_id": x} for k, x in enumerate(ids)])
    grown = growth.grow_tables(t, 3)["item"].select("i_item_id").collect()
    found = [r.i_item_id for r in grown]
    assert found.count(None) == 3 and len(set(found) - {None}) == 9


def test_a_load_belongs_to_its_source(spark, small):
    load_serving_warehouse(spark, data_dir("sf0.01"), serving="tied_serving")
    warmed = {r.table_name: r.row_count for r in warm_replicated_dimensions(spark, small, "tied_serving").collect()}
    assert warmed["item"] == small["item"].count()
    again = serving_tables(spark, small, "tied_serving")
    assert again["store_sales"].count() == small["store_sales"].count()
    assert again.get("promotion") is not None  # not loaded, read from the files


def test_databases_with_other_tables_are_refused(spark, small):
    spark.sql("CREATE DATABASE IF NOT EXISTS somebodys")
    spark.range(3).write.mode("overwrite").saveAsTable("somebodys.notes")
    with pytest.raises(ValueError):
        load_serving_warehouse(spark, small, serving="somebodys")
    assert spark.table("somebodys.notes").count() == 3


def test_missing_tables_are_told(spark, small):
    with pytest.warns(UserWarning, match="reason"):
        assert small.get("reason") is None
    with pytest.raises(FileNotFoundError):
        Tables(spark, root=small.root, strict=True).get("reason")
