"""Mixing the sources of a corpus to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: the source's target over its
size. Documents stand in a line, and the mix takes a document once for each whole number that
the running sum of expected copies, shifted by one random offset per source, passes at it. As
the line goes from short to long documents, a source's words come close to its target too."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import checkpoint_dir

#: Length classes for each doubling of the size, and parts that each class of a source is dealt into.
CLASSES, PARTS = 4, 256


def count_words(text: str | Column) -> Column:
    """The number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds a target to each of ``sources`` (name, source_size; an empty name stands for null).

    By code point, null last, the sources weigh ``weights`` in turn and share ``share`` times all
    sizes. No target goes above ``most`` times its source's size; what that leaves is shared again
    by weight among the others. So sources are filled in order of size over weight, up to the first
    that can hold its part of the rest."""
    turn = F.row_number().over(Window.orderBy(F.col("name") == "", "name")) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    line = Window.orderBy(F.col("source_size") / F.col("weight"), "name")
    full = F.coalesce(F.sum(F.col("source_size") * most).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(line.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = weighed.withColumn("level", (F.sum("source_size").over(every) * share - full) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("source_size") * most, F.col("level"))
    filled = level.withColumn("fill", F.max(fits).over(every))
    whole = F.col("source_size") * F.lit(float(most))
    return filled.select("name", "source_size", F.coalesce(F.least(whole, F.col("fill") * F.col("weight")), whole).alias("target"))


def plan_copies(docs: DataFrame, size: Column, weights: Sequence[float] = (1.0,), share: float = 1.0, most: float = 2.0, seed: int = 7) -> DataFrame:
    """(row, size, source_size, target, copies) for each of ``docs``, all of whose columns ``row`` holds.

    ``docs`` needs a column source; ``size`` is what the targets count. ``copies`` says how often the
    mix takes the document, at most ``most`` rounded up. Rows without a source form one source.
    Empty documents are taken like others and add nothing; repeated rows each count. The same
    documents give the same mix, however they are partitioned.

    Places in the line come from counts of (source, length class, part), at most some ten thousand
    a source, and the row number within each; so no source or length is sorted in one task."""
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"), size.alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), F.xxhash64(*docs.columns).alias("order"),
    ).withColumn("class", F.floor(F.log2(F.col("size") + 1) * CLASSES)).withColumn("part", F.pmod("order", F.lit(PARTS)))
    cell = ["name", "class", "part"]
    cells = keyed.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("words")).checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    classes = cells.groupBy("name", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    targets = share_out(classes.groupBy("name").agg(F.sum("words").alias("source_size")), weights, share, most)
    begins = classes.select("name", "class", F.coalesce(F.sum("n").over(Window.partitionBy("name").orderBy("class").rowsBetween(*earlier)), F.lit(0)).alias("begin"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("name", "class").orderBy("part").rowsBetween(*earlier)), F.lit(0))
    places = cells.select(*cell, within.alias("within")).join(begins, ["name", "class"]).join(targets, "name").select(
        *cell, (F.col("begin") + F.col("within")).alias("begin"), "source_size", "target")
    place = F.col("begin") + F.row_number().over(Window.partitionBy(*cell).orderBy("size", "order"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    return keyed.join(places, cell).withColumn("place", place).select(
        "row", "size", "source_size", "target",
        (F.floor(rate * F.col("place") + offset) - F.floor(rate * (F.col("place") - 1) + offset)).alias("copies"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (1.0,), share: float = 1.0, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``plan_copies`` says."""
    plan = plan_copies(docs, size, weights, share, most, seed)
    return plan.where("copies > 0").select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")
