"""Every report runs on regular and odd tables, and answers alike from files and from loaded tables."""

from __future__ import annotations

import os

import pytest

from compare import rows_match
from data_files import data_dir
from tillroll.plans.suite import ALL_REPORTS as REPORTS
from tillroll.sources import layout
from tillroll.sources.tables import Tables

ODD = data_dir("odd")


@pytest.fixture(scope="module")
def loaded(spark):
    """Odd tables (NULLs, repeated rows and keys) loaded in the serving layouts."""
    layout.load_serving_warehouse(spark, ODD).collect()
    return Tables(spark, database="retail_serving")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables")
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_files_and_loaded_tables_answer_alike(spark, loaded, name):
    files, tables = REPORTS[name](spark, ODD), REPORTS[name](spark, loaded)
    assert files.schema == tables.schema
    ok, message = rows_match([tuple(r) for r in files.collect()], [tuple(r) for r in tables.collect()])
    assert ok, message


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_runs(spark, sf001, name):
    REPORTS[name](spark, sf001).write.format("noop").mode("overwrite").save()
