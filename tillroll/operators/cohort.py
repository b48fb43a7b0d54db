"""Entities selected by presence or absence of activity (cohort).

Each activity set is reduced to its distinct keys before the semi or anti join,
so a customer with many lines costs one row on the shuffled side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()


def cohort(entities: DataFrame, key: str, all_of: Sequence[tuple[DataFrame, str]] = (),
           any_of: Sequence[tuple[DataFrame, str]] = (), none_of: Sequence[tuple[DataFrame, str]] = ()) -> DataFrame:
    """Rows of ``entities`` whose ``key`` occurs in every ``all_of`` set, in at least
    one ``any_of`` set and in no ``none_of`` set. Each set is (frame, key column)."""
    out = entities
    for df, col in all_of:
        k = _keys(df, col)
        out = out.join(k, out[key] == k["_k"], "left_semi")
    if any_of:
        union = None
        for df, col in any_of:
            k = _keys(df, col)
            union = k if union is None else union.unionByName(k)
        union = union.distinct()
        out = out.join(union, out[key] == union["_k"], "left_semi")
    for df, col in none_of:
        k = _keys(df, col)
        out = out.join(k, out[key] == k["_k"], "left_anti")
    return out
