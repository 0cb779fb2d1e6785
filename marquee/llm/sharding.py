"""Cut a corpus into shards of near equal bytes.

Every document has a place on a line of keys: 40 bits from its text, so that
copies are neighbours, then 22 bits from its id.  The keys between shards are
found by counting: the exact bytes below evenly spaced candidate keys are
summed over all partitions, and for each boundary the gap that holds it is
probed again, until a candidate is near enough.  Then each document knows its
shard, and the documents are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import spread_key
from marquee.sources.storage import new_path, publish

KEY_BITS, TEXT_BITS, PROBE_BITS = 62, 40, 12
ROWS_PER_RUN = 50_000


def place_key(text: Column, *row: Column | str) -> Column:
    """Place on the line; copies of a text are neighbours."""
    low = KEY_BITS - TEXT_BITS
    return F.shiftleft(spread_key(F.coalesce(text, F.lit("")), bits=TEXT_BITS), low).bitwiseOR(
        spread_key(*row, bits=low))


def find_splitters(sized: DataFrame, shards: int, tolerance: float = 0.001, copies_tolerance: float = 0.01) -> list[int]:
    """The lowest key of each shard but the first, for rows with ``key`` and
    ``size``.

    A boundary is settled when the bytes below it are within ``tolerance`` of
    a shard's fair part.  One that would separate copies of a text is used
    only if none between texts is within ``copies_tolerance``.  With all keys
    tried, the nearest is taken.  The driver gets one sum for each probe:
    4,096 at first, then as many for each open boundary.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    fair = total / shards
    done: dict[int, int] = {}
    gaps = {j: (0, 0) for j in range(1, shards)}  # boundary -> (gap's number at this depth, bytes below the gap)
    depth = 0
    while gaps:
        step = min(PROBE_BITS, (TEXT_BITS if depth < TEXT_BITS else KEY_BITS) - depth)
        inside = F.shiftright("key", KEY_BITS - depth).isin(sorted({gap for gap, _ in gaps.values()}))
        depth += step
        rows = (sized.where(inside).groupBy(F.shiftright("key", KEY_BITS - depth).alias("gap"))
                .agg(F.sum("size").alias("size")).collect())
        sums = sorted((r["gap"], r["size"]) for r in rows)
        limit = fair * (copies_tolerance if depth == TEXT_BITS else tolerance)
        for j, (gap, below) in list(gaps.items()):
            aim, at = fair * j, below
            held = [(g, s) for g, s in sums if g >> step == gap] or [(gap << step, 0)]
            for g, s in held:
                if at + s >= aim or g == held[-1][0]:
                    break
                at += s
            error, edge = min((abs(at - aim), g), (abs(at + s - aim), g + 1))
            if error <= limit or depth == KEY_BITS:
                done[j] = edge << (KEY_BITS - depth)
                del gaps[j]
            else:
                gaps[j] = (g, at)
    return [done[j] for j in sorted(done)]


def shard_documents(docs: DataFrame, shards: int, size: Column, key: Column, **tolerances: float) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps within the
    shard) to the rows; columns of those names are replaced.

    ``size`` must be at least 1.  Slots are numbered in runs of rows picked by
    hash, so that no task holds a whole shard.  An empty table stays empty.
    """
    spark = docs.sparkSession
    sized = publish(docs.select(size.alias("size"), key.alias("key")), new_path(spark, "shard-keys"))
    splitters = find_splitters(sized, shards, **tolerances)
    runs = sized.count() // (shards * ROWS_PER_RUN) + 1

    def placed(rows: DataFrame, at: Column) -> list[Column]:
        above = F.filter(F.array(*[F.lit(s).cast("long") for s in splitters]), lambda s: s <= at)
        return [(F.size(above) if splitters else F.lit(0)).alias("shard"),
                F.pmod(F.xxhash64(at), F.lit(runs)).alias("run")]

    counts = sized.select(*placed(sized, F.col("key"))).groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    starts = publish(starts, new_path(spark, "shard-starts"))

    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), key.alias("key"))
    rows = rows.select("row", "key", *placed(rows, F.col("key")))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key")) - 1
    return (
        rows.withColumn("number", number).join(starts, ["shard", "run"])
        .select("row.*", "shard", (F.col("start") + F.col("number")).alias("slot"))
    )
