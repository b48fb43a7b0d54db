"""Connected components of a graph given as links, by repeated re-hanging of links.

Alternates two steps until nothing changes: every node's larger neighbours are hung
on its smallest neighbour, then its smaller neighbours are. The links end as stars
around each component's smallest node. Each step is one aggregation and one join, so
a hub's links are combined before the shuffle and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import rows


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    hung = down.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.unionByName(smallest.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``label``) for every node of ``links`` but the smallest of each component, which is the label."""
    links = rows.stored(links.filter("a <> b").distinct(), "links")
    state = None
    while True:
        links = rows.stored(_small_star(_large_star(links)), "links")
        # Count and checksum tell whether the links still move.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        state = now
