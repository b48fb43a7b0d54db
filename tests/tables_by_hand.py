"""Small retail tables built row by row for edge-case tests; columns not given are NULL."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tillroll.functions.calendar import julian
from tillroll.sources import schema as _schema
from tillroll.sources.tables import Tables


def build(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    st = _schema.schema(table)
    data = []
    for r in rows:
        unknown = set(r) - set(st.fieldNames())
        assert not unknown, unknown
        values = []
        for f in st.fields:
            v = r.get(f.name)
            if v is not None and isinstance(f.dataType, DecimalType):
                v = Decimal(str(v))
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, st)


def made_tables(spark: SparkSession, calendar: DataFrame, **tables: list[dict]) -> Tables:
    """A ``Tables`` source of hand-made rows, with the real calendar and empty
    tables for every retail table not given."""
    frames = {name: build(spark, name, []) for name in _schema.TABLES}
    frames["date_dim"] = calendar
    for name, rows in tables.items():
        frames[name] = build(spark, name, rows)
    return Tables(spark, frames=frames)


def rows(prefix: str, columns: str, *values: tuple) -> list[dict]:
    """Rows of a table whose columns start with ``prefix``; text in a date key's place is a day."""
    names = [f"{prefix}_{c}" for c in columns.split()]
    return [{n: julian(v) if n.endswith("date_sk") and isinstance(v, str) else v for n, v in zip(names, r, strict=True)} for r in values]


def plain(value):
    """Numbers of any type as rounded floats, so that answers compare with numbers written by hand."""
    return round(float(value), 6) if isinstance(value, (Decimal, int, float)) and not isinstance(value, bool) else value
