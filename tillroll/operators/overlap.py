"""Keys present in all, only the first, or each combination of several sets
(overlap).

Membership is computed with one aggregation over the tagged union of the sets:
each key gets one flag per set, so "in all", "only in the first" and the
pairwise counts need no full outer join and no repeated set operation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def membership(frames: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` with a 0/1 column ``in_<name>`` per input frame.

    Grouping treats NULL key values as equal, as set operations do."""
    tagged = None
    names = list(frames)
    for name, df in frames.items():
        flags = [F.lit(1 if n == name else 0).alias(f"in_{n}") for n in names]
        part = df.select(*keys, *flags)
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(*keys).agg(*[F.max(f"in_{n}").alias(f"in_{n}") for n in names])


def count_in_all(frames: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """One row: number of distinct keys present in every frame."""
    m = membership(frames, keys)
    cond = None
    for n in frames:
        c = F.col(f"in_{n}") == 1
        cond = c if cond is None else cond & c
    return m.agg(F.count(F.when(cond, 1)).alias("cnt"))


def count_only_first(frames: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """One row: number of distinct keys of the first frame absent from all others."""
    m = membership(frames, keys)
    names = list(frames)
    cond = F.col(f"in_{names[0]}") == 1
    for n in names[1:]:
        cond = cond & (F.col(f"in_{n}") == 0)
    return m.agg(F.count(F.when(cond, 1)).alias("cnt"))
