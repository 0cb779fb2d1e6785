"""Remove passages that repeat within or across documents.

A word goes if a window of ``n`` consecutive words that covers it starts
anywhere else too.  Most windows don't repeat, and finding that out must be
cheap, so repeats are grown by doubling: a window can only repeat if the
shorter windows in it do.  Windows of a short length are counted first; those
that repeat are candidates, and only around them windows of twice the length
are counted, up to ``n`` words or until no candidate is left.

At each length, a window of ``n`` words is represented by the one of its
shorter windows that has the smallest hash.  Equal windows choose the same
one, and neighbours mostly share theirs, so few hashes are sent.

Work is done per distinct text: texts and windows are told apart by 64-bit
hash.  Documents with the same text have the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_of, word_count
from marquee.llm.tokens import windows, word_hashes
from marquee.sources.storage import new_path, publish

WINDOW = 35
SHORTEST = 16
BROADCAST_TEXTS = 2_000_000


def text_key(text: str) -> Column:
    return F.xxhash64(text_of(text))


def lengths(n: int) -> list[int]:
    """Window lengths up to ``n``, each at most twice the one before."""
    out = [n]
    while out[0] > SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def representatives(hashes: np.ndarray, bounds: np.ndarray, length: int, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hashes of its windows of ``length`` words and, for
    each of its windows of ``n`` words, the smallest of those within.  The
    lowest bit is dropped."""
    short, places = windows(hashes, bounds, length)
    short = short.view(np.int64) >> 1
    least, width = short, 1
    while width < n - length + 1:
        step = min(width, n - length + 1 - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    for a, b in zip(places, places[1:]):
        yield short[a:b], least[a:max(a, b - (n - length))]


def _counted(length: int, before: int | None, n: int) -> Callable:
    """Codes to count for each text: a representative's hash, shifted, with
    the lowest bit set if the text holds it twice.  With ``before``, only
    around windows found repeated at that length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            first = np.sort(np.unique(keys, return_index=True)[1])  # copies in a batch say nothing new
            batch = batch.take(pa.array(first))
            words = word_hashes(batch["text"], fold=False)
            found = [least for _, least in representatives(*words, before, n)] if before else None
            codes = []
            for i, (short, least) in enumerate(representatives(*words, length, n)):
                if before:
                    least = least[np.isin(found[i], batch["found"][i].values.to_numpy())]
                least = np.unique(least)
                names, counts = np.unique(short, return_counts=True) if len(least) else (least, least)
                codes.append(least << 1 | np.isin(least, names[counts > 1]))
            ends = np.cumsum([0, *map(len, codes)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(np.concatenate([np.zeros(0, np.int64), *codes]), pa.int64()))
            full = pa.array(np.diff(ends) > 0)
            yield pa.RecordBatch.from_arrays([batch["text_key"], lists], ["text_key", "codes"]).filter(full)
    return run


def _cleaned(n: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            words = word_hashes(batch["text"], fold=False)
            for i, (starts, _) in enumerate(representatives(*words, n, n)):
                own = batch["text"][i].as_py().encode().split()
                at = np.flatnonzero(np.isin(starts, batch["found"][i].values.to_numpy()))
                edges = np.zeros(len(own) + 1, np.int64)
                edges[at] += 1
                edges[at + n] -= 1
                covered = np.cumsum(edges)[:-1] > 0
                removed.append(int(covered.sum()))
                kept.append(b" ".join([w for w, c in zip(own, covered.tolist()) if not c]).decode())
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["text_key", "n_removed", "kept_text"])
    return run


def _repeated(counted: DataFrame) -> DataFrame:
    """``(text_key, found)``: the hashes of each text that are found at a
    second place."""
    spark = counted.sparkSession
    counted = publish(counted, new_path(spark, "repeat-codes"))
    code = F.col("code")
    rows = counted.select("text_key", F.explode("codes").alias("code")).select(
        "text_key", F.shiftright(code, 1).alias("hash"), code.bitwiseAND(F.lit(1)).alias("twice"))
    places = rows.groupBy("hash").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"),
                                      F.max("twice").alias("twice"))
    places = publish(places.where("a <> b or twice = 1").select("hash"), new_path(spark, "repeat-hashes"))
    found = rows.join(places, "hash").groupBy("text_key").agg(F.collect_set("hash").alias("found"))
    return publish(found, new_path(spark, "repeat-found"))


def cleaned_texts(docs: DataFrame, text: str = "text", n: int = WINDOW) -> DataFrame:
    """``(text_key, n_removed, kept_text)`` of each text that repeats itself
    or other texts; what is kept is joined by single spaces.  That a text
    belongs to several documents is not looked at here, and its row may come
    more than once then."""
    spark = docs.sparkSession
    texts = docs.select(text_key(text).alias("text_key"), text_of(text).alias("text"))
    sizes = lengths(n)
    found = _repeated(texts.mapInArrow(_counted(sizes[0], None, n), "text_key long, codes array<long>"))
    keys = found.select("text_key")
    few = keys.count() <= BROADCAST_TEXTS
    texts = publish(texts.join(F.broadcast(keys) if few else keys, "text_key", "left_semi"),
                    new_path(spark, "repeat-texts"))
    for before, length in zip(sizes, sizes[1:]):
        near = texts.join(found, "text_key")
        found = _repeated(near.mapInArrow(_counted(length, before, n), "text_key long, codes array<long>"))
        if found.isEmpty():
            break
    return texts.join(found, "text_key").mapInArrow(_cleaned(n), "text_key long, n_removed long, kept_text string")


def repeat_digest(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` of every row.

    A text that several rows share is a repeat from end to end if it has a
    window at all.  Texts of fewer than ``n`` words, empty and null ones lose
    nothing.
    """
    spark = docs.sparkSession
    joined = F.trim(F.regexp_replace(text_of(text), r"[\x20\x09-\x0D]+", " "))
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), word_count(text).alias("n_words"),
                       F.sha2(joined.cast("binary"), 256).alias("sha256"))
    rows = publish(rows, new_path(spark, "repeat-documents"))
    cleaned = cleaned_texts(docs, text, n).select("text_key", "n_removed",
                                                  F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
    copied = rows.where(F.col("n_words") >= n).groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1")
    results = (
        cleaned.withColumn("copied", F.lit(False)).unionByName(copied.select(
            "text_key", F.lit(None).cast("long").alias("n_removed"), F.sha2(F.lit(b""), 256).alias("kept_sha256"),
            F.lit(True).alias("copied")))
        .groupBy("text_key").agg(F.max(F.struct("copied", "n_removed", "kept_sha256")).alias("r"))
    )
    results = publish(results.select("text_key", "r.*"), new_path(spark, "repeat-results"))
    return rows.join(results, "text_key", "left").select(
        "doc_id", "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
