"""Quality rules with verdicts by host.

Documents are measured and held against rules.  Failures are summed by host
and each host's failure rate is shrunk towards that of all hosts with a beta
prior fitted to the hosts' rates, so that a host with few documents isn't
judged by them alone.  The verdict on the host then goes back to its
documents: on a host where most documents fail, the limits are halved.  A
clean document stays wherever it comes from.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import WHITE, text_of, words
from marquee.sources.storage import new_path, publish

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUP_LINE_SHARE = 0.3
MEAN_WORD_CHARS = (3.0, 10.0)
BAD_HOST_RATE = 0.5
BROADCAST_ROWS = 1_000_000


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def measured(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``row`` (the whole input row), ``host`` and the measures of its text.

    ``n_repeat_words`` counts words that lie in a three-word window found
    twice or more in the text.  Windows are compared by 64-bit hash: their
    hashes are sorted with their positions, those with an equal neighbour are
    repeats, and each covers the words up to the next repeat, three at most.
    A null text has no words, lines or symbols.
    """
    t = text_of(text)
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select(
        F.struct("*").alias("row"), F.col(host).alias("host"), words(text).alias("w"), lines.alias("lines"),
        F.length(_without(t, WHITE)).cast("long").alias("word_chars"),
        (F.length(t) - F.length(_without(t, SYMBOLS))).cast("long").alias("n_symbols"),
    )
    windows = F.when(F.size("w") > 2, F.transform(
        F.sequence(F.lit(0), F.size("w") - 3),
        lambda i: F.struct(F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("i"))))
    same = ["row", "host", "word_chars", "n_symbols"]
    counts = ["n_words", "n_lines", "n_dup_lines"]
    hashed = base.select(
        *same, F.size("w").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("s"))
    repeated = F.filter("s", lambda x, j: (x["h"] == F.get("s", j - 1)["h"]) | (x["h"] == F.get("s", j + 1)["h"]))
    found = hashed.select(*same, *counts, F.sort_array(F.transform(repeated, lambda x: x["i"])).alias("p"))
    covered = F.aggregate(F.transform("p", lambda x, j: F.least(F.lit(3), F.coalesce(F.get("p", j + 1) - x, F.lit(3)))),
                          F.lit(0), lambda a, b: a + b)
    return found.select(*same, *counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rules_failed(strictness: Column) -> Column:
    """Whether a measured text breaks a limit; the limits on symbols and
    repeated lines are divided by ``strictness``."""
    mean = F.col("word_chars") / F.nullif("n_words", F.lit(0))
    return (
        (F.col("n_symbols") * strictness > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") * strictness > MAX_DUP_LINE_SHARE * F.col("n_lines"))
        | F.coalesce(~mean.between(*MEAN_WORD_CHARS), F.lit(True))
    )


def host_verdicts(docs: DataFrame) -> DataFrame:
    """``(host, host_rate, host_failed)`` from measured documents.

    The beta prior has the mean failure rate of all documents, and the
    strength that explains how far the hosts' rates lie apart beyond chance.
    A null host is a host of its own.
    """
    failed = (base_failed() | rules_failed(F.lit(1))).cast("long")
    hosts = docs.groupBy("host").agg(F.count("*").alias("n"), F.sum(failed).alias("failed"))
    rate = F.col("failed") / F.col("n")
    s = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                  F.sum(F.col("n") * rate * rate).alias("squares")).first()
    n = s["n"] or 1
    mean = (s["failed"] or 0) / n
    chance = mean * (1 - mean)
    between = (s["squares"] or 0) / n - mean * mean - chance * s["hosts"] / n
    strength = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    shrunk = (F.col("failed") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    return hosts.select("host", shrunk.alias("host_rate"), (shrunk > BAD_HOST_RATE).alias("host_failed"))


def judged(docs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Measured documents with ``base_failed``, their host's verdict and
    ``kept``."""
    strictness = F.when(F.col("host_failed"), 2).otherwise(1)
    return (
        docs.alias("d").join(hosts.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")), "left")
        .select("d.*", "host_rate", "host_failed", base_failed().alias("base_failed"),
                (~base_failed() & ~rules_failed(strictness)).alias("kept"))
    )


def clean_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns.

    The verdict depends on host and text alone, so only the measures and a
    hash of the two are written, and rows are dropped by that hash.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.col(host), text_of(text))
    rows = measured(docs.select(F.col(host).alias("host"), F.col(text).alias("text"), key.alias("key")), "text", "host")
    rows = publish(rows.withColumn("row", F.struct("row.key")), new_path(spark, "quality-rows"))
    bad = judged(rows, publish(host_verdicts(rows), new_path(spark, "quality-hosts"))).where("not kept")
    bad = publish(bad.select("row.key").distinct(), new_path(spark, "quality-rejected"))
    few = bad.count() <= BROADCAST_ROWS
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return keyed.join(F.broadcast(bad) if few else bad, "key", "left_anti").select("row.*")
