"""Tables made from nothing: keys that match, money that adds up, the same rows on every run, and reports that use all filters."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tillroll.plans.orphans import orphan_key_report
from tillroll.sources import schema, synthesis
from tillroll.sources.generate import generate_retail_dataset
from tillroll.sources.tables import Tables

SIZES = {"orders": {"store_sales": 4000, "catalog_sales": 2500, "web_sales": 2500}, "items": 300, "stores": 12, "customers": 2000, "addresses": 900}


@pytest.fixture(scope="module")
def made(spark):
    return Tables(spark, frames={name: table() for name, table in synthesis.make_tables(spark, **SIZES).items()}, strict=True)


def test_every_key_finds_its_row_and_every_return_its_sale(spark, made):
    found = orphan_key_report(spark, made).collect()
    assert len(found) > 40 and all(r.orphan_rows == 0 for r in found), [r for r in found if r.orphan_rows]
    gaps = [r.null_rows / r.row_count for r in found if r.null_rows]
    assert gaps and max(gaps) < 0.05


def test_lines_add_up(made):
    for name, (p, number, table, short) in synthesis.CHANNELS.items():
        lines = made[name]
        assert lines.columns == schema.columns(name)
        wrong = lines.filter(f"{p}_ext_sales_price <> {p}_quantity * {p}_sales_price or {p}_net_paid <> {p}_ext_sales_price - {p}_coupon_amt"
                             f" or {p}_net_profit <> {p}_net_paid - {p}_ext_wholesale_cost")
        assert wrong.count() == 0
        assert lines.groupBy(number, f"{p}_item_sk").count().filter("count > 1").count() == 0
        same = made[table].join(lines, [F.col(f"{short}_item_sk") == F.col(f"{p}_item_sk"), F.col(f"{short}_{number.split('_', 1)[1]}") == F.col(number)])
        assert same.filter(f"{short}_returned_date_sk <= {p}_sold_date_sk or {short}_return_quantity > {p}_quantity").count() == 0
        # Some items are far more common than others.
        most = lines.groupBy(f"{p}_item_sk").count().agg(F.max("count")).first()[0]
        assert most > 5 * lines.count() / SIZES["items"]


def test_the_calendar_is_the_known_one(spark, made, sf001):
    known = spark.read.parquet(f"{sf001}/date_dim.parquet")
    columns = ["d_date_sk", "d_date", "d_year", "d_moy", "d_dom", "d_qoy", "d_dow", "d_month_seq", "d_day_name", "d_quarter_name", "d_first_dom", "d_last_dom", "d_weekend"]
    assert made["date_dim"].select(*columns).exceptAll(known.select(*columns)).count() == 0
    assert made["date_dim"].count() == known.count()
    # Weeks begin on the same days, whatever number the first has.
    weeks = made["date_dim"].select("d_date_sk", F.col("d_week_seq").alias("w")).join(known.select("d_date_sk", "d_week_seq"), "d_date_sk")
    assert weeks.select(F.col("w") - F.col("d_week_seq")).distinct().count() == 1


def test_a_rerun_replaces_the_dataset(spark, scratch):
    small, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), os.path.join(scratch, "made")
    write = lambda **more: {r.table_name: r for r in generate_retail_dataset(spark, small, out=out, names=["item", "web_sales", "reason"], **more).collect()}
    first = write()
    bag = lambda: {name: Tables(spark, root=out)[name].groupBy().agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first() for name in first}
    once = bag()
    again = write(partitions=3)
    assert bag() == once and again["item"].path != first["item"].path
    assert write(scale=2)["item"].row_count == 2 * first["item"].row_count == Tables(spark, root=out)["item"].count()
    assert bag() != once
    texts = write(decimal_as_double=True, date_as_string=True)["item"].path
    assert {"double", "string"} == {t for c, t in spark.read.parquet(texts).dtypes if c in ("i_current_price", "i_rec_start_date")}
    with pytest.raises(ValueError, match="no such tables"):
        generate_retail_dataset(spark, small, out=out, names=["receipts"])
