"""Typed scans of the retail tables and the mapping the reports read from.

A report never opens files itself: it asks a ``Tables`` object for a table by
name. ``Tables`` reads Parquet in place (one file or folder per table under a
root) with the declared schema, or resolves names against catalog tables
(views, external tables or loaded serving tables), so the same report runs
unchanged against any of them.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import schema as _schema
from tillroll.sources.workspace import latest_output


def table_paths(root: str, name: str) -> list[str]:
    """Candidate locations of one table under ``root``: a Parquet file or folder."""
    base = root.rstrip("/")
    return [f"{base}/{name}.parquet", f"{base}/{name}"]


def locate(spark: SparkSession, root: str, name: str) -> tuple[str, DataFrame]:
    """Location and typed scan of one table's Snappy Parquet under ``root``.

    Uses the declared schema when the table is one of the retail tables, so no
    footer is read to infer types; other tables are read with their stored schema.
    Under the output folder of a job that writes datasets, its last finished run counts.
    """
    last: Exception | None = None
    for path in table_paths(root, name):
        reader = spark.read
        if name in _schema.DDL:
            reader = reader.schema(_schema.schema(name))
        try:
            return path, reader.parquet(path)
        except AnalysisException as exc:  # path does not exist; try the next form
            last = exc
    latest = latest_output(spark, root)
    if latest is not None:
        return locate(spark, latest, name)
    raise FileNotFoundError(f"table {name!r} not found under {root!r}") from last


def scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table under ``root`` (see ``locate``)."""
    return locate(spark, root, name)[1]


#: Table property in which a load records where its rows came from (see ``Tables.origin``).
SOURCE_PROPERTY = "tillroll.source"


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


class Tables:
    """Name → DataFrame mapping over Parquet files or catalog tables.

    ``Tables(spark, root)`` reads files under a root folder.
    ``Tables(spark, database=db)`` reads catalog tables ``db.name``.
    ``Tables(spark, frames={...})`` serves DataFrames already at hand.
    Each table is resolved once per object and reused by every report given it.

    ``beside`` is another source for tables that a database lacks, such as small
    dimensions that a load leaves in their files; by default the source that the
    load recorded. With ``strict`` a report that
    needs a table found nowhere fails; otherwise it warns and leaves out what it
    filters or labels by that table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None,
                 frames: dict[str, DataFrame] | None = None, beside: "Tables | None" = None, strict: bool = False):
        if sum(x is not None for x in (root, database, frames)) != 1:
            raise ValueError("give exactly one of root, database or frames")
        self.spark = spark
        self.root = root
        self.database = database
        self.beside = beside
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._fixed = frames is not None
        self._missing: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._fixed:
                raise FileNotFoundError(f"table {name!r} not given")
            if self.root is not None:
                self._frames[name] = scan(self.spark, self.root, name)
            elif self.spark.catalog.tableExists(f"{self.database}.{name}"):
                # Tables that grow carry columns of their own beside those declared.
                held = self.spark.table(f"{self.database}.{name}")
                self._frames[name] = held.select(_schema.columns(name)) if name in _schema.DDL else held
            else:
                self.beside = self.beside or self._recorded_source()
                if self.beside is None:
                    raise FileNotFoundError(f"table {name!r} not found in database {self.database!r}")
                self._frames[name] = self.beside[name]
        return self._frames[name]

    @property
    def origin(self) -> str:
        """What tells one source from another; empty for tables that exist only in this session."""
        return self.root.rstrip("/") if self.root is not None else f"database {self.database}" if self.database is not None else ""

    def _recorded_source(self) -> "Tables | None":
        """The source that the loaded tables of this database name, if it is one that can be read again."""
        for name in _schema.TABLES:
            if self.spark.catalog.tableExists(f"{self.database}.{name}"):
                origin = table_properties(self.spark, f"{self.database}.{name}").get(SOURCE_PROPERTY)
                if not origin or origin == self.origin:
                    return None
                database = origin.removeprefix("database ")
                return Tables(self.spark, database=database) if database != origin else Tables(self.spark, root=origin)
        return None

    def __contains__(self, name: str) -> bool:
        if name in self._missing:
            return False
        try:
            self[name]
        except (FileNotFoundError, AnalysisException):
            self._missing.add(name)
            return False
        return True

    def put(self, name: str, df: DataFrame) -> "Tables":
        """Serve ``df`` as table ``name`` from now on (for example a filtered or
        cached copy, or a dimension kept elsewhere)."""
        self._frames[name] = df
        self._missing.discard(name)
        return self

    def get(self, name: str) -> DataFrame | None:
        """The table, or None with a warning (an error if ``strict``) when this source does not hold it."""
        if name in self:
            return self[name]
        if self.strict:
            raise FileNotFoundError(f"table {name!r} not found")
        warnings.warn(f"no table {name!r}: what the report filters or labels by it is left out", stacklevel=2)
        return None

    def names(self, wanted: Iterable[str] = _schema.TABLES) -> list[str]:
        return [n for n in wanted if n in self]


def tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Accept a root folder or an existing ``Tables`` and return a ``Tables``."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, root=source)


def preview(spark: SparkSession, source: str | Tables, name: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a table, as a quick look after a load or generation."""
    return tables(spark, source)[name].limit(n)
