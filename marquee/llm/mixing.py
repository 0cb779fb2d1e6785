"""Mix sources to target weights.

Each document gets a hash-random key, so the order of keys within a source is
a fixed shuffle of it.  The keys of each source are cut into ranges; word
counts are summed per range and the sums are added up from the lowest range
on.  A source's budget then falls into one range, and only that range is put
in order to find the key at which the budget is met.  What a source gives is
all documents up to that key, after as many whole passes over the source as
its budget holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import spread_key
from marquee.sources.storage import new_path, publish

KEY_BITS = 62
ROWS_PER_RANGE = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, weigh ``weights``, repeating.
    They share ``share`` times the sum of all sizes by weight.  No target
    exceeds ``max_epochs`` times the source's size; what that leaves over is
    shared among the others by weight.  This is one level L with target
    ``min(cap, L * weight)``: with sources sorted by cap / weight, L is the
    level at the first source that it does not fill.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", "place")
    everything = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = sizes.withColumn("place", F.row_number().over(by_name) - 1)
    weighed = (
        ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    levels = weighed.withColumn(
        "level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    )
    level = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "place", "level"))).over(everything)["level"]
    return levels.withColumn("all_level", level).select(
        "source", "source_size",
        F.coalesce(F.least("cap", F.col("all_level") * F.col("weight")), F.col("cap")).alias("target"),
    )


def source_cuts(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_epochs: int = 2) -> DataFrame:
    """``(source, source_size, target, epochs, cut)``: documents of the source
    are taken ``epochs`` times, those with a key up to ``cut`` once more.

    ``sized`` has ``source``, ``size`` and ``key``; it is read several times.
    """
    rows = sized.count()
    bits = min(30, max(0, (max(rows, 1) // ROWS_PER_RANGE).bit_length()))
    ranged = sized.withColumn("range", F.shiftright("key", KEY_BITS - bits))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    below = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("below", F.coalesce(F.sum("range_size").over(below), F.lit(0)))
    sums = publish(sums, new_path(sized.sparkSession, "mix-ranges"))

    totals = sums.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("int")).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    targets = publish(targets, new_path(sized.sparkSession, "mix-targets"))

    same = F.col("t.source").eqNullSafe(F.col("s.source"))
    reached = (
        targets.alias("t").join(sums.alias("s"), same)
        .where((F.col("rest") > 0) & (F.col("below") < F.col("rest")))
        .groupBy("t.source").agg(F.max(F.struct("range", "below", "rest")).alias("at"))
        .select("source", "at.*")
    )
    keys = (
        ranged.alias("r").join(reached.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))
                               & (F.col("r.range") == F.col("s.range")))
        .groupBy("r.source", "r.range", "s.below", "s.rest", "r.key").agg(F.sum("size").alias("size"))
    )
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    cuts = (
        keys.withColumn("middle", F.col("below") + up_to - F.col("size") / 2)
        .groupBy("source").agg(
            F.coalesce(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))),
                       F.shiftleft(F.min("range"), KEY_BITS - bits) - 1).alias("cut"))
    )
    cuts = (
        targets.alias("t").join(cuts.alias("s"), same, "left")
        .select("t.source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1)).alias("cut"))
    )
    # Written, its size is known, and Spark can broadcast it rather than gather a large source's rows in one task.
    return publish(cuts, new_path(sized.sparkSession, "mix-cuts"))


def with_copies(keyed: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add the source's cut and ``copies``, the times that the mix takes the
    row, to rows with ``source`` and ``key``."""
    joined = keyed.alias("k").join(cuts.alias("c"), F.col("k.source").eqNullSafe(F.col("c.source")))
    return joined.select("k.*", "source_size", "target",
                         (F.col("epochs") + (F.col("key") <= F.col("cut")).cast("int")).alias("copies"))


def mix_sizes(docs: DataFrame, size: Column, source: str = "source", keys: tuple[str, ...] = ("doc_id", "text"),
              carry: tuple[str, ...] = ("doc_id",), **rules) -> DataFrame:
    """What the mix takes of each document: ``carry``, ``size``,
    ``source_size``, ``target`` and ``copies``.

    Sources are compared as they are; null is a source of its own.  A source
    without words has target 0.  Rows that agree in ``keys`` share one key and
    are taken together.  Whole documents are taken, so a source's sum differs
    from its target by half of a document at most.
    """
    sized = docs.select(F.struct(*carry).alias("carried"), F.col(source).alias("source"), size.alias("size"),
                        spread_key(*keys, bits=KEY_BITS).alias("key"))
    sized = publish(sized, new_path(docs.sparkSession, "mix-sizes"))
    out = with_copies(sized, source_cuts(sized, **rules))
    return out.select("carried.*", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, size: Column, source: str = "source", keys: tuple[str, ...] = ("doc_id", "text"),
                  **rules) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes
    it.  Texts are not moved: each row is compared with its source's cut."""
    key = spread_key(*keys, bits=KEY_BITS).alias("key")
    sized = docs.select(F.col(source).alias("source"), size.alias("size"), key)
    cuts = source_cuts(publish(sized, new_path(docs.sparkSession, "mix-sizes")), **rules)
    taken = with_copies(docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), key), cuts)
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
