"""Mixing sources to target weights by capped water-filling.

Each source asks for its weight's share of the whole; none may repeat its documents
more than ``max_epochs`` times. Sources that would are held at that limit and what
they leave is shared among the others by weight, until all are within their limit.
A source then gives whole repetitions of all its documents and a seeded sample for
the remaining fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import rows

#: Ranges of the sampling hash per source; a window never holds more than one range.
SLOTS = 1 << 12


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(rows.WORD)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for sources in code point order, the missing source last."""
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))  # one row per source
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to (``source``, ``source_size``, ``weight``).

    In order of limit per weight, sources fill up one after the other while the level
    rises; the level at which the rest fits is the one the repeated clamping and
    sharing-out ends at, so no iteration is needed.
    """
    everything = Window.partitionBy()
    rising = Window.orderBy(F.col("full_at"), F.col("source").isNull(), F.col("source"))
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    s = (sources.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
         .withColumn("full_at", F.col("limit") / F.col("weight")))
    s = (s.withColumn("held", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
         .withColumn("rest", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
         .withColumn("level", (F.sum("source_size").over(everything) - F.col("held")) / F.col("rest")))
    # Past the source at which the rest fits, what is left per weight only falls.
    s = s.withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    return s.select("source", "source_size", "weight", F.least(F.col("limit"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_epochs: float = 3, seed: int = 42, weigh=cyclic_weights) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fp``, ``size``, ``source``, ``source_size``, ``target``, ``taken`` (in words).

    ``taken`` is ``size`` for every whole repetition, plus ``size`` again where the
    document is in the sample for the fraction; the one document at which the sample
    reaches its target gives only the words still missing. The sample order is a
    hash of ``seed``, id and text, so reruns agree. Missing texts and empty texts
    have size 0 and take 0; a missing source is a source of its own; a missing id is
    an id like any other. ``weigh`` adds ``weight`` (above 0) to one row per source.
    """
    text = rows.text_of(text_col)
    sized = docs.select(*rows.key_of(id_col, text_col), F.col(source_col).cast("string").alias("source"), word_count(text).alias("size"))
    sized = rows.stored(sized.withColumn("draw", F.xxhash64(F.lit(seed), "id", "fp")).withColumn("slot", F.pmod("draw", F.lit(SLOTS))), "mix-sizes")

    # Words per hash range; from here on a source is a few sums, however many documents it has.
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    plan = (water_fill(weigh(sources), max_epochs)
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("missing", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    up_to = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (slots.withColumn("before", F.coalesce(F.sum("slot_size").over(up_to), F.lit(0))).alias("r")
              .join(plan.alias("p"), same("r", "p"))
              .select("r.source", "slot", "source_size", "target", "epochs", (F.col("missing") - F.col("before")).alias("room"), "slot_size"))
    placed = (sized.alias("d").join(ranges.alias("r"), same("d", "r") & (F.col("d.slot") == F.col("r.slot")))
              .select("id", "fp", "size", "d.source", "source_size", "target", "epochs", "room", "slot_size", "d.slot", "draw"))
    # Only the range in which the sample ends has to be put in order.
    ends_here = (F.col("room") > 0) & (F.col("room") < F.col("slot_size"))
    clear = placed.filter(~ends_here).withColumn("part", F.when(F.col("room") >= F.col("slot_size"), F.col("size")).otherwise(0))
    order = Window.partitionBy("source", "slot").orderBy("draw", "id", "fp").rowsBetween(Window.unboundedPreceding, -1)
    last = placed.filter(ends_here).withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("room") - F.coalesce(F.sum("size").over(order), F.lit(0)))))
    return clear.unionByName(last).select("id", "fp", "size", "source", "source_size", "target",
                                          (F.col("size") * F.col("epochs") + F.col("part")).cast("long").alias("taken"))


def repeat_rows(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixture itself: every document as often as it is taken, a part of one counted from its half on.

    Rows without words are in no mixture.
    """
    copies = (mixed.filter("size > 0").groupBy(*rows.KEY).agg(F.round(F.sum("taken") / F.first("size")).cast("int").alias("n"))
              .filter("n > 0"))
    whole = docs.select(*rows.key_of(id_col, text_col), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (whole.dropDuplicates(rows.KEY).join(copies, rows.KEY)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")).select("row.*"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words each document gives to the mixture: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select(rows.shown_id("doc_id"), "size", "source_size", "target", "taken", "source")
