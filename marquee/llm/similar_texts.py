"""Join documents whose sets of word n-grams are nearly equal.

The overlaps of all pairs are the product of the document by n-gram incidence
matrix with its transpose.  It is sparse, and it is computed in blocks that
are known to hold every pair that can reach the threshold:

1. Documents with equal sets are one row of the matrix.
2. Two sets that are similar enough share many of their first n-grams in hash
   order.  So each row gives that part of its n-grams, and keeps those that
   another row gives too.  Of these it leaves out the most frequent, as many
   as still leave every similar pair one n-gram in common.  Rows that share
   one are candidates; rows joined by candidates, directly or not, form a
   block.  A passage that many documents quote joins none of them, unless it
   is about half of their text.
3. Within each block the overlap counts are added up n-gram by n-gram, pairs
   below the bound that their sizes set are discarded, and of the rest only
   links that join something new leave the task.

No pair of rows leaves a task before it is verified, and no link is missed.
Sets and n-grams are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import text_of
from marquee.operators.components import components
from marquee.llm.tokens import mix, window_hashes, word_hashes
from marquee.sources.storage import new_path, publish

BLOCK_SHINGLES = 2_000_000
BROADCAST_ROWS = 1_000_000
HELD_GRAMS = 500_000
EXTRA_PERCENT = 30


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-grams of each text; of a shorter text, all its words
    as one; none without words."""
    hashes, bounds = word_hashes(texts)
    grams = window_hashes(hashes, n)
    for a, b in zip(bounds, bounds[1:]):
        if 0 < b - a < n:
            yield window_hashes(hashes[a:b], int(b - a)) + np.uint64(b - a)
        else:
            yield np.unique(grams[a:max(a, b - n + 1)])


def set_key(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0])


def least_overlap(size: int, percent: int) -> int:
    """N-grams that a set shares with any similar one, at least."""
    return -(-size * percent // 100)


def sampled(size: int, percent: int) -> tuple[int, int]:
    """How many of its first n-grams a set gives, and how many of the shared
    ones it can spare: two similar sets have more than that in common."""
    def extra(n: int) -> int:
        return max(1, min(least_overlap(n, percent), n * EXTRA_PERCENT // 100))

    least = least_overlap(size, percent)
    return size - least + extra(size), extra(least) - 1


def _described(n: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(grams), set_key(grams)) for grams in shingle_sets(batch["text"], n)]
            sizes, keys = np.array(sets, np.uint64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["doc_id"], pa.array(sizes.astype(np.int64)), pa.array(keys.copy().view(np.int64))],
                ["row_key", "doc_id", "n_shingles", "set_key"])
    return run


def dealt_grams(grams: np.ndarray, sets: np.ndarray, spare: np.ndarray) -> pa.RecordBatch:
    """Rows that meet at ``deal`` with those of other batches.

    An n-gram of one set is dealt by itself.  One that several sets of the
    batch have is known to be shared: its rows are dealt apart from those of
    other batches, so that a frequent n-gram spreads, and one more row without
    a set tells the other batches.
    """
    names, at, counts = np.unique(grams, return_inverse=True, return_counts=True)
    several = counts[at] > 1
    apart = mix(np.unique(sets)).sum(dtype=np.uint64)
    told = names[counts > 1]
    none = np.zeros(len(told), np.uint64)
    deal = np.concatenate([np.where(several, mix(grams + apart), grams), told])
    without = np.arange(len(deal)) >= len(grams)
    columns = [pa.array(deal.view(np.int64)),
               pa.array(np.concatenate([sets, none]).view(np.int64), mask=without),
               pa.array(np.concatenate([grams, none]).view(np.int64), mask=np.concatenate([~several, none == 0])),
               pa.array(np.concatenate([spare, none.astype(np.int32)]))]
    return pa.RecordBatch.from_arrays(columns, ["deal", "set_key", "gram", "spare"])


def _dealt_sets(n: int, percent: int) -> Callable:
    def rows(held: dict[int, tuple[np.ndarray, int]]) -> pa.RecordBatch:
        grams = [g for g, _ in held.values()]
        lens = [len(g) for g in grams]
        return dealt_grams(np.concatenate([np.zeros(0, np.uint64), *grams]), np.repeat(np.array(list(held), np.uint64), lens),
                           np.repeat(np.array([s for _, s in held.values()], np.int32), lens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = {}, 0
        for batch in batches:
            for grams in shingle_sets(batch["text"], n):
                key = set_key(grams)
                if len(grams) and key not in held:
                    first, spare = sampled(len(grams), percent)
                    held[key] = grams[:first].copy(), spare
                    count += first
                if count > HELD_GRAMS:
                    yield rows(held)
                    held, count = {}, 0
        yield rows(held)
    return run


def links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that join all that are linked, directly or not.

    Each set is compared with those that nothing has reached yet.  The columns
    of the matrix are made anew whenever half of their sets have been reached,
    so a large group of copies costs little more than reading it.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, grams, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[grams] > 1
    rows, grams = rows[shared], grams[shared]
    places = np.searchsorted(rows, np.arange(len(sets) + 1))
    unreached, left, listed = np.ones(len(sets), bool), len(sets), 2 * len(sets) + 1
    for start in range(len(sets)):
        if not unreached[start]:
            continue
        unreached[start] = False
        left -= 1
        reached = [start]
        while reached and left:
            i = reached.pop()
            if 2 * left < listed:
                listed = left
                some = unreached[rows]
                members = rows[some][np.argsort(grams[some], kind="stable")]
                ends = np.cumsum(np.bincount(grams[some], minlength=len(counts)))
            own = grams[places[i]:places[i + 1]]
            begins = np.where(own > 0, ends[own - 1], 0)
            lens = ends[own] - begins
            near = members[np.repeat(begins - (np.cumsum(lens) - lens), lens) + np.arange(lens.sum())]
            near, overlap = np.unique(near[unreached[near]], return_counts=True)
            near = near[100 * overlap >= percent * (sizes[i] + sizes[near] - overlap)]
            unreached[near] = False
            left -= len(near)
            reached.extend(near.tolist())
            yield from ((i, other) for other in near.tolist())


def _linked(n: int, percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        keys = table["set_key"].to_numpy()
        first = np.unique(keys, return_index=True)[1]
        sets = list(shingle_sets(table["text"].combine_chunks().take(pa.array(first)), n))
        pairs = np.array(list(links(sets, percent)), np.int64).reshape(-1, 2)
        keys = keys[first]
        return pa.table({"a": pa.array(keys[pairs[:, 0]], pa.int64()), "b": pa.array(keys[pairs[:, 1]], pa.int64())})
    return run


def _candidates(dealt: DataFrame) -> DataFrame:
    """``(a, b)``: sets that share one of their rarer sampled n-grams, each
    with the least such set."""
    spark = dealt.sparkSession
    here, own = Window.partitionBy("deal"), Window.partitionBy("set_key")
    several = (F.min("set_key").over(here) != F.max("set_key").over(here)) | F.max(F.col("set_key").isNull()).over(here)
    shared = dealt.withColumn("several", several | F.col("gram").isNotNull()).where("several and set_key is not null")
    shared = shared.select("set_key", F.coalesce("gram", "deal").alias("gram"), "spare").distinct()
    shared = shared.withColumn("n", F.count("*").over(own)).where("n > spare").drop("n")
    shared = publish(shared, new_path(spark, "similar-shared"))
    uses = shared.groupBy("gram").agg(F.count("*").alias("uses")).where("uses > 1")
    rank = F.row_number().over(own.orderBy(F.desc("uses"), "gram"))
    rare = shared.join(uses, "gram").withColumn("rank", rank).where("rank > spare").select("set_key", "gram")
    rare = publish(rare, new_path(spark, "similar-rare"))
    least = rare.groupBy("gram").agg(F.min("set_key").alias("a"))
    return rare.join(least, "gram").select("a", F.col("set_key").alias("b")).where("a <> b").distinct()


def _blocks(described: DataFrame, dealt: DataFrame) -> DataFrame:
    """``(row_key, set_key, job)``: one row of each set that has candidates,
    for each task that compares it."""
    spark = described.sparkSession
    block = components(_candidates(dealt))
    block = block.unionAll(block.select(F.col("root").alias("node"), "root").distinct())
    sets = described.groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("size"))
    members = publish(sets.join(block.withColumnRenamed("node", "set_key"), "set_key"), new_path(spark, "similar-members"))
    weights = members.groupBy("root").agg(F.sum("size").alias("weight"))
    packs = (members.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES * 2 + 8
    slices = F.floor(F.col("weight") * 2 / BLOCK_SHINGLES) + 1  # two slices meet in a task
    weights = publish(weights.withColumn("slices", F.when(F.col("weight") > BLOCK_SHINGLES, slices).otherwise(1)),
                      new_path(spark, "similar-blocks"))
    own = F.pmod(F.xxhash64("set_key"), "slices")
    meets = F.transform(F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: s != own),
                        lambda s: F.xxhash64("root", F.least(own, s), F.greatest(own, s)))
    jobs = F.when(F.col("slices") > 1, meets).otherwise(F.array(F.pmod(F.xxhash64("root"), F.lit(packs))))
    return members.join(weights, "root").select("row_key", "set_key", F.explode(jobs).alias("job"))


def similar_groups(docs: DataFrame, n: int, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row_key, doc_id, n_shingles, group_key)`` of every row: rows with
    the same group key are linked, directly or through others.

    Two rows are linked if their sets of ``n``-grams share ``percent`` of
    their union at least.  Rows without words have group key null and are
    linked with nothing.  ``row_key`` is a hash of id and text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.xxhash64(F.col(doc_id), text_of(text)).alias("row_key"), F.col(doc_id).alias("doc_id"),
                       text_of(text).alias("text"))
    kind = f"row_key long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key long"
    described = publish(rows.mapInArrow(_described(n), kind), new_path(spark, "similar-sets"))
    dealt = rows.select("text").mapInArrow(_dealt_sets(n, percent), "deal long, set_key long, gram long, spare int")
    jobs = publish(_blocks(described.where("n_shingles > 0"), dealt), new_path(spark, "similar-jobs"))
    few = jobs.count() <= BROADCAST_ROWS
    texts = rows.select("row_key", "text").join(F.broadcast(jobs) if few else jobs, "row_key")
    found = components(texts.groupBy("job").applyInArrow(_linked(n, percent), "a long, b long"))
    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_key")).alias("group_key")
    return described.join(found.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "row_key", "doc_id", "n_shingles", group)


def similar_documents(docs: DataFrame, n: int, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest id that links
    lead to, the row's own included."""
    spark = docs.sparkSession
    rows = publish(similar_groups(docs, n, percent, doc_id, text), new_path(spark, "similar-rows"))
    groups = rows.where("group_key is not null").groupBy("group_key").agg(F.count("*").alias("n"),
                                                                         F.min("doc_id").alias("least"))
    groups = publish(groups.where("n > 1").drop("n"), new_path(spark, "similar-groups"))
    return rows.join(groups, "group_key", "left").select("doc_id", "n_shingles",
                                                         F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The rows of ``docs``, but of linked rows only the one with the smallest
    id (null last).  Of rows that agree in id and text, one stays.  Rows
    without words all stay."""
    spark = docs.sparkSession
    rows = publish(similar_groups(docs, n, percent, doc_id, text), new_path(spark, "similar-rows"))
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")
    groups = rows.where("group_key is not null").groupBy("group_key").agg(F.count("*").alias("n"), F.min(rank).alias("first"))
    groups = publish(groups.where("n > 1").select("group_key", F.col("first.row_key").alias("first")),
                     new_path(spark, "similar-groups"))
    marked = rows.join(groups, "group_key").groupBy("row_key").agg(
        F.first(F.col("row_key") == F.col("first")).alias("first"), F.count("*").alias("n"))
    marked = publish(marked.where("not first or n > 1"), new_path(spark, "similar-marked"))
    few = marked.count() <= BROADCAST_ROWS
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(doc_id), text_of(text)).alias("row_key"))
    single = keyed.join(F.broadcast(marked) if few else marked, "row_key", "left_anti").select("row")
    again = marked.where("first").select("row_key")
    repeated = keyed.join(F.broadcast(again) if few else again, "row_key").dropDuplicates(["row_key"]).select("row")
    return single.unionAll(repeated).select("row.*")
