"""Channel totals side by side per key, with each channel's share (channel_mix).

The channels are stacked and aggregated once per key with one conditional sum
and one presence count per channel, instead of one aggregate per channel joined
on the key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def channel_mix(stacked: DataFrame, key: str | Column, value: str, channels: Mapping[str, str],
                channel_col: str = "channel") -> DataFrame:
    """Per ``key``: ``<prefix>`` total of ``value`` for each channel (``channels``
    maps channel -> output prefix), keeping keys present in every channel."""
    aggs = []
    for ch, prefix in channels.items():
        pick = F.col(channel_col) == ch
        aggs += [F.sum(F.when(pick, F.col(value))).alias(prefix), F.count(F.when(pick, 1)).alias(f"_n_{prefix}")]
    per = stacked.groupBy(key).agg(*aggs)
    for prefix in channels.values():
        per = per.filter(F.col(f"_n_{prefix}") > 0)
    return per.drop(*[f"_n_{p}" for p in channels.values()])
