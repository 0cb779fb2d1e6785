"""Score texts with a language model trained on the corpus.

The model is a probabilistic suffix tree over words.  A state is the end of
what was read so far, up to a given number of words and not beyond the text's
start.  A
longer state is kept only where the next word is distributed differently
enough from what its own ending predicts, and its distribution is smoothed
with that of its longest kept ending.  A single word's count is smoothed with
the chance of its spelling, which a new word gets alone; so every text has a
probability.  Spellings come from a tree of the same kind over bytes.

States and the symbols listed in them are rows of Spark tables, of any number.
A sequence's logarithm is a sum over its runs of symbols: each run adds what it
gains as a listed symbol after its context, and what is left to shorter
contexts where it is a context itself.  The most frequent runs are looked up
in a table of bounded size that all tasks hold, the others where they meet the
model's rows in buckets of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from marquee.llm.columns import text_of
from marquee.llm.tokens import STEP, folded_words, join_hashes, mix, placed_words, text_bytes, word_hashes
from marquee.sources.storage import new_path, publish, temporary_tables

#: Longest contexts unless others are asked for, in words and in bytes of a word.
WORDS_BACK = 2
BYTES_BACK = 7
FOLDS = 10
#: Fewest occurrences of a context that is tested for divergence.
MIN_COUNT = 8
MIN_GAIN = 10.0
SHARED_WORDS = 400_000
FLUSH = 500_000
#: Runs that a task holds before it adds up equal ones.
RUNS = 2_000_000
PART = 1000
#: Buckets that the runs of one context go to.
SPREAD = 16
#: Documents are scored in so many portions, as looking up their rare runs takes
#: more disk than the texts have.
PORTIONS = 5
#: Bits for each key of a filter, and the logarithm of the most bits it has.
BITS_PER_KEY = 16
SIEVE_BITS = 30
END = b""


def held_out(doc_id: str) -> Column:
    """Every tenth document by checksum of its id; null ids are held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def _counted(buckets: int) -> Callable:
    """Training counts of words, 0 for those of held-out texts alone.  The
    end of a text counts as the empty word."""
    def flushed(held: list) -> pa.RecordBatch:
        keys, n, words = zip(*held)
        keys, words = np.concatenate(keys), pa.concat_arrays(words)
        first, n = _combined(keys, np.concatenate(n))
        return _dealt(0, mix(keys[first]) % np.uint64(buckets), {"key": keys[first], "n": n, "word": words.take(pa.array(first))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for start in range(0, batch.num_rows, PART):
                part = batch.slice(start, PART)
                trains = ~part["held_out"].to_numpy(zero_copy_only=False)
                data, bounds = text_bytes(part["text"])
                keys, places = placed_words(data, bounds)
                first, n = _combined(keys, np.repeat(trains, np.diff(np.searchsorted(places, bounds))).astype(np.int64))
                order = np.argsort(first)  # words are read in the texts' order
                first, n = first[order], n[order]
                held.append((keys[first], n, folded_words(data, bounds, places[first])))
                held.append((np.zeros(1, np.uint64), np.array([trains.sum()]), pa.array([END], pa.binary())))
            if sum(len(x[0]) for x in held) > FLUSH:
                yield flushed(held)
                held = []
        if held:
            yield flushed(held)
    return run


def _words(rows: pa.Table) -> pa.Table:
    """The different words of a bucket with the sums of their counts."""
    keys, n = _lists(rows, "key", "n")
    first, n = _combined(keys.view(np.uint64), n)
    return pa.table({"row": keys[first], "n": n, "text": rows["word"].combine_chunks().flatten().take(pa.array(first))})


def word_line(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts as numbers, 0 after each text, and places in the text."""
    return _line(*word_hashes(texts), 0)


def byte_line(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, a space after each word, and places in the word."""
    data, bounds = text_bytes(words.cast(pa.string()))
    return _line(data.astype(np.uint64), bounds, 32)


def _line(symbols: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds) + 1
    return (np.insert(symbols, bounds[1:], np.uint64(end)),
            np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))


def longer(context: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """Keys of runs from those without their last and without their first symbol."""
    return join_hashes(context + np.uint64(1), ending)  # two zeros have another key than one


def runs(line: np.ndarray, at: np.ndarray, back: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of 1 to ``back`` symbols: places that have one, the key of
    the context, and that of the run without its first symbol.  The end of a
    sequence stands before its start too."""
    keys = line
    for k in range(back):
        context = np.concatenate([line[-1:], keys[:-1]])
        where = np.flatnonzero(at >= k)
        yield where, context[where], keys[where]
        keys = longer(context, keys)


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _array(x: np.ndarray) -> pa.Array:
    return _long(x) if x.dtype == np.uint64 else pa.array(x)


def _in_sieve(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(64 * len(sieve) - 1)
    return sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def _sieve(table: DataFrame) -> np.ndarray:
    """Bits that are set for every key in the table's lists, and for few others.
    Their number follows the table's size up to a bound.  They only save work."""
    n_bits = 1 << min(max(20, (BITS_PER_KEY * (table.agg(F.sum(F.size("key"))).first()[0] or 0)).bit_length()), SIEVE_BITS)
    stretch = max(n_bits >> 10, 1 << 16)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _gathered(batches):
            slots = _lists(keys, "key")[0] & (n_bits - 1)
            yield _dealt(0, slots // stretch, {"slot": (slots % stretch).astype(np.int32)})

    def filled(rows: pa.Table) -> pa.Table:
        bits = np.zeros(stretch, bool)
        bits[_lists(rows, "slot")[0]] = True
        return pa.table({"at": rows["bucket"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    found = table.select("key").mapInArrow(dealt, "bucket int, level int, slot array<int>")
    out = np.zeros(n_bits >> 6, np.uint64)
    rows = found.groupBy("bucket").applyInArrow(filled, "at int, bits binary").toArrow()
    for at, bits in zip(rows["at"].to_pylist(), rows["bits"]):
        out[at * stretch >> 6:(at + 1) * stretch >> 6] = np.frombuffer(bits.as_buffer(), np.uint64)
    return out


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in larger tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) > FLUSH:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _combined(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of the different keys, in order, and the sums of their counts."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return order[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def _dealt(level: int, bucket: np.ndarray, columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """A row for each bucket, with the bucket's part of every column."""
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    sizes = np.bincount(bucket.astype(np.int64))
    some = np.flatnonzero(sizes)
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes[some])]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), pa.array(np.full(len(some), level, np.int32)),
         *(pa.ListArray.from_arrays(ends, x.take(pa.array(order)) if isinstance(x, pa.Array) else _array(x[order]))
           for x in columns.values())], ["bucket", "level", *columns])


def _lists(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].combine_chunks().flatten().to_numpy() for name in names]


def _buckets(texts: DataFrame) -> int:
    """Enough to deal what a part of the input yields to several groups."""
    return min(8 * texts.rdd.getNumPartitions() + 16, 1 << 16)


def _run_counts(line_of: Callable, levels: range, sieve, buckets: int) -> Callable:
    """Counts of runs, by the number of symbols in their context.  Runs of a
    context stand together, but those of a frequent one go to several buckets."""
    def flushed(held: list) -> Iterator[pa.RecordBatch]:
        found = {k: [x[1:] for x in held if x[0] == k] for k in levels}
        held.clear()
        for k in levels:
            if not sum(len(x[0]) for x in found[k]):
                continue
            context, ending, n = (np.concatenate(x) for x in zip(*found.pop(k)))
            first, n = _combined(longer(context, ending), n)
            context, ending = context[first], ending[first]
            bucket = (mix(context) + mix(ending) % np.uint64(SPREAD)) % np.uint64(buckets)
            yield _dealt(k, bucket, {"context": context, "ending": ending, "n": n})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, PART):
                part = batch.slice(start, PART)
                line, at = line_of(part["text"])
                n = part["n"].to_numpy()[np.cumsum(at == 0) - 1]
                for k, (where, context, ending) in enumerate(runs(line, at, levels[-1]), 1):
                    if k in levels:
                        if sieve:
                            found = _in_sieve(sieve.value, context)
                            where, context, ending = where[found], context[found], ending[found]
                        held.append((k, context, ending, n[where]))
                        size += len(where)
                if size > RUNS:
                    yield from flushed(held)
                    size = 0
        yield from flushed(held)
    return run


def _repeated(rows: pa.Table) -> pa.Table:
    """Runs of a bucket that occur more than once."""
    parts = []
    for k in rows["level"].unique().to_pylist():
        context, ending, n = _lists(rows.filter(pc.equal(rows["level"], k)), "context", "ending", "n")
        keys = longer(context.view(np.uint64), ending.view(np.uint64))
        first, n = _combined(keys, n)
        first, n = first[n > 1], n[n > 1]
        parts.append(pa.table({"level": pa.array(np.full(len(n), k, np.int32)), "context": context[first], "ending": ending[first],
                               "n": n, "key": _long(keys[first])}))
    return pa.concat_tables(parts)


def count_runs(texts: DataFrame, line_of: Callable, levels: range, sieve=None) -> DataFrame:
    """Runs that ``(text, n)`` has more than once."""
    found = texts.mapInArrow(_run_counts(line_of, levels, sieve, _buckets(texts)),
                             "bucket int, level int, context array<long>, ending array<long>, n array<long>")
    found = found.groupBy("bucket").applyInArrow(_repeated, "level int, context long, ending long, n long, key long")
    return publish(found, new_path(texts.sparkSession, "model-runs"))


def grow(found: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Test the contexts of ``found`` for divergence from what ``shorter``,
    ``(key, n, log_p)`` of all runs with one symbol less, predicts.  Returns
    the same of ``found``, and ``(key, uses, value)`` of the kept states.

    Runs that occur once are not listed: each is one occurrence and one kind."""
    states = found.groupBy("context").agg(F.sum("n").alias("listed"), F.count("*").alias("kinds"))
    states = states.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("total")), "context").where(F.col("total") >= MIN_COUNT)
    space = 2 * F.col("total") - F.col("listed") + F.col("kinds")
    states = states.select("context", "total", "listed", space.alias("space"), F.log((space - F.col("listed")) / space).alias("left_over"))
    before, after = F.col("before"), F.log((F.col("n") + (F.col("space") - F.col("listed")) * F.exp("before")) / F.col("space"))
    tested = found.join(shorter.select(F.col("key").alias("ending"), F.col("log_p").alias("before")), "ending")
    tested = tested.join(states, "context", "left").withColumn("after", after).drop("level", "ending", "space")
    tested = publish(tested, new_path(found.sparkSession, "model-tested"))
    gain = F.sum(F.col("n") * (F.col("after") - before)) + F.max((F.col("total") - F.col("listed")) * F.col("left_over"))
    kept = tested.where("total is not null").groupBy("context").agg(
        gain.alias("gain"), F.max("left_over").alias("kept"), F.max("total").alias("uses")).where(F.col("gain") >= MIN_GAIN)
    kept = publish(kept, new_path(found.sparkSession, "model-states"))
    out = tested.join(kept.select("context", "kept"), "context", "left")
    listed = out.where("kept is not null").select("key", F.col("n").alias("uses"), (F.col("after") - F.col("kept") - before).alias("value"))
    return (out.select("key", "n", F.when(F.col("kept").isNull(), before).otherwise(F.col("after")).alias("log_p")),
            listed.unionAll(kept.select(F.col("context").alias("key"), "uses", F.col("kept").alias("value"))))


def _merged(parts: list[DataFrame], path: str) -> DataFrame:
    every = reduce(DataFrame.unionByName, [p if "n" in p.columns else p.withColumn("n", F.lit(None).cast("long")) for p in parts])
    return publish(every.groupBy("key").agg(F.max("uses").alias("uses"), F.max("n").alias("n"), F.sum("value").alias("value")), path)


def _byte_windows(line: np.ndarray, at: np.ndarray, back: int) -> np.ndarray:
    """Each byte with up to ``back`` bytes before it as one number: the nearest
    stands highest, the byte itself lowest.  Nothing follows a word's start."""
    out = line.copy()
    for j in range(1, back + 1):
        out |= np.where(at >= j - 1, np.roll(line, j), np.uint64(0)) << np.uint64(64 - 8 * j)
    return out


def _byte_keys(symbols: np.ndarray, k: int) -> np.ndarray:
    """Keys of runs of ``k`` bytes that stand in numbers, the first one lowest."""
    keys = [symbols >> np.uint64(8 * i) & np.uint64(255) for i in range(k)]
    while len(keys) > 1:
        keys = [longer(a, b) for a, b in zip(keys, keys[1:])]
    return keys[0]


def _grow_bytes(windows: np.ndarray, n: np.ndarray, k: int, shorter: tuple) -> tuple[tuple, pa.Table]:
    """As :func:`grow`, for contexts of ``k`` bytes whose windows are all here."""
    context_of = windows >> np.uint64(64 - 8 * k)
    first, n = _combined(context_of << np.uint64(8) | windows & np.uint64(255), n)
    context, symbol = context_of[first], windows[first] & np.uint64(255)
    start = np.flatnonzero(np.diff(context, prepend=~context[:1]))
    own = np.repeat(np.arange(len(start)), np.diff(start, append=len(context)))
    more = n > 1
    total, listed, kinds = (np.bincount(own, x, len(start)) for x in (n, n * more, more))
    space = 2 * total - listed + kinds
    context, symbol, n, own = context[more], symbol[more], n[more], own[more]
    before = shorter[1][np.searchsorted(shorter[0], context >> np.uint64(8) << np.uint64(8) | symbol)]
    after = np.log((n + (space - listed)[own] * np.exp(before)) / space[own])
    left_over = np.log((space - listed) / space, where=kinds > 0, out=np.zeros(len(start)))
    gain = np.bincount(own, n * (after - before), len(start)) + (total - listed) * left_over
    kept = (kinds > 0) & (total >= MIN_COUNT) & (gain >= MIN_GAIN)
    states, runs_ = np.flatnonzero(kept), kept[own]
    contexts = np.zeros(len(start), np.uint64)
    contexts[own] = context
    keys = np.concatenate([_byte_keys(context[runs_] | symbol[runs_] << np.uint64(8 * k), k + 1),
                           _byte_keys(contexts[states], k)])
    values = pa.table({"key": _long(keys), "uses": pa.array(np.concatenate([n[runs_], total[states]]).astype(np.int64)),
                       "value": np.concatenate([(after - left_over[own] - before)[runs_], left_over[states]])})
    return (context << np.uint64(8) | symbol, np.where(runs_, after, before)), values


def train_spelling(words: DataFrame, bytes_back: int = BYTES_BACK) -> DataFrame:
    """Values of runs of bytes, fitted to ``(word, n)``.

    A context's endings are the contexts that start it when read backwards.  So
    words are cut into windows, and those with the same last two bytes of context
    are tested together, from the shortest contexts to the longest."""
    spark = words.sparkSession
    words = words.where("n > 0").select(F.col("word").alias("text"), "n")

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << 16)
        for b in batches:
            line, at = byte_line(b["text"])
            pairs = np.roll(line, 1) << np.uint64(8) | line
            sums += np.bincount(pairs.astype(np.int64), b["n"].to_numpy()[np.cumsum(at == 0) - 1], len(sums))
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some].astype(np.int64))], ["pair", "n"])

    pairs = words.mapInArrow(pairs_of, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair, n = pairs["pair"].to_numpy().astype(np.uint64), pairs["n"].to_numpy()
    counts = np.bincount((pair & np.uint64(255)).astype(np.int64), n, 256)
    single = np.log((counts + 0.5) / (counts.sum() + 128))
    parts = [spark.createDataFrame(pa.table({"key": np.arange(256), "uses": counts.astype(np.int64), "value": single}))]
    if bytes_back > 7:  # more than a number holds
        found = count_runs(words, byte_line, range(1, bytes_back + 1))
        shorter = parts[0].select("key", F.col("uses").alias("n"), F.col("value").alias("log_p"))
        for k in range(1, bytes_back + 1):
            shorter, part = grow(found.where(F.col("level") == k), shorter)
            parts.append(part)
        return _merged(parts, new_path(spark, "model-values"))
    if bytes_back and len(pair):
        windows = pair >> np.uint64(8) << np.uint64(56) | pair & np.uint64(255)
        one, values = _grow_bytes(windows, n, 1, (np.arange(256, dtype=np.uint64), single))
        parts.append(spark.createDataFrame(values))
    if bytes_back > 1 and len(pair):
        buckets = _buckets(words)

        def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                line, at = byte_line(b["text"])
                windows, n = _byte_windows(line, at, bytes_back), b["n"].to_numpy()[np.cumsum(at == 0) - 1]
                first, n = _combined(windows, n)
                yield _dealt(0, mix(windows[first] >> np.uint64(48)) % np.uint64(buckets), {"windows": windows[first], "n": n})

        def grown(rows: pa.Table) -> pa.Table:
            windows, n = _lists(rows, "windows", "n")
            first, n = _combined(windows.view(np.uint64), n)
            windows, shorter, out = windows.view(np.uint64)[first], one, []
            for k in range(2, bytes_back + 1):
                inside = windows >> np.uint64(64 - 8 * (k - 1)) & np.uint64(255) != 32
                windows, n = windows[inside], n[inside]
                shorter, values = _grow_bytes(windows, n, k, shorter)
                out.append(values)
            return pa.concat_tables(out)

        found = words.mapInArrow(windows_of, "bucket int, level int, windows array<long>, n array<long>")
        parts.append(found.groupBy("bucket").applyInArrow(grown, "key long, uses long, value double"))
    return _merged(parts, new_path(spark, "model-values"))


def smoothed(counts: np.ndarray, spelled: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """Decimal logarithm of each word's probability from its count and that
    of its spelling.  New words have as much weight as there are known ones."""
    with np.errstate(divide="ignore"):
        seen = np.log(np.asarray(counts, float))
    return (np.logaddexp(seen, np.log(max(distinct, 1)) + np.log(10) * spelled) - np.log(tokens + max(distinct, 1))) / np.log(10)


def _packed(parts: list[DataFrame], path: str, buckets: int) -> DataFrame:
    """Values of all keys in one row for each bucket of keys.  A key's values are
    added up; it has a count if it is a word."""
    every = reduce(DataFrame.unionByName, [p if "n" in p.columns else p.withColumn("n", F.lit(None).cast("long")) for p in parts])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _gathered(batches):
            keys = t["key"].to_numpy()
            yield _dealt(buckets, mix(keys.view(np.uint64)) % np.uint64(buckets), {
                "key": keys, "uses": t["uses"].to_numpy(), "n": t["n"].fill_null(-1).to_numpy(), "value": t["value"].to_numpy()})

    def merged(rows: pa.Table) -> pa.Table:
        keys, uses, n, values = _lists(rows, "key", "uses", "n", "value")
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        columns = {"key": keys[order[first]], "uses": np.maximum.reduceat(uses[order], first),
                   "n": np.maximum.reduceat(n[order], first), "value": np.add.reduceat(values[order], first)}
        return pa.Table.from_batches([_dealt(buckets, np.full(len(first), rows["bucket"][0].as_py()), columns)])

    kind = "bucket int, level int, key array<long>, uses array<long>, n array<long>, value array<double>"
    out = every.select("key", "uses", "n", "value").mapInArrow(dealt, kind).groupBy("bucket").applyInArrow(merged, kind)
    return publish(out.withColumnRenamed("level", "buckets"), path)


def _frequent(table: DataFrame) -> tuple[np.ndarray, ...]:
    """The most frequent keys, ``SHARED_WORDS`` at most, as :func:`_ordered` has them."""
    def steps(uses: np.ndarray) -> np.ndarray:
        return np.floor(np.log2(uses + 1) * 8).astype(np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.bincount(steps(b["uses"].flatten().to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["step", "n"])

    sizes = table.select("uses").mapInArrow(counted, "step long, n long").groupBy("step").agg(F.sum("n")).collect()
    least, held = 1 << 60, 0
    for step, count in sorted(sizes, reverse=True):
        held += count
        if held > SHARED_WORDS:
            break
        least = step

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            some = pa.array(steps(b["uses"].flatten().to_numpy()) >= least)
            yield pa.RecordBatch.from_arrays([b[name].flatten().filter(some) for name in ("key", "value", "n")], ["key", "value", "n"])

    rows = table.select("key", "uses", "value", "n").mapInArrow(chosen, "key long, value double, n long").toArrow()
    return _ordered(*(rows[name].to_numpy() for name in ("key", "value", "n")))


def _ordered(keys: np.ndarray, values: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scrambled keys in order, where those with the same first bits start, values,
    and counts.  :func:`_places` finds keys in the first two."""
    names = keys.view(np.uint64) * STEP
    order = np.argsort(names)
    names, bits = names[order], max(len(names).bit_length() + 1, 8)
    starts = np.searchsorted(names, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)
    return np.append(names, ~np.uint64(0)), starts, np.append(values[order], 0.0), np.append(n[order], -1)


def _places(names: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are among the names, and the places of those."""
    keys = keys * STEP
    at = starts[keys >> np.uint64(65 - len(starts).bit_length())]
    late = np.flatnonzero(names[at] < keys)
    while len(late):
        at[late] += 1
        late = late[names[at[late]] < keys[late]]
    there = names[at] == keys
    return there, at[there]


def _base(n: np.ndarray, n_all: float) -> np.ndarray:
    return np.where(n < 0, 0.0, np.log10((np.maximum(n, 0) + 0.1) / n_all))


def _summed(shared, sieve, line_of: Callable, back: int, n_all: float) -> Callable:
    """Sums over the runs of each item that all tasks know, and the other runs'
    keys, those of single symbols first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, starts, values, counts = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, PART):
                part = batch.slice(start, PART)
                line, at = line_of(part["text"])
                item = np.cumsum(at == 0) - 1
                known, base, value, rest = np.zeros(part.num_rows), np.zeros(part.num_rows), np.zeros(part.num_rows), []
                for where, keys in [(None, line), *((w, longer(c, e)) for w, c, e in runs(line, at, back))]:
                    own = item if where is None else item[where]
                    there, place = _places(names, starts, keys)
                    mine = own[there]
                    value += np.bincount(mine, values[place], part.num_rows)
                    if where is None:
                        n = counts[place]
                        known += np.bincount(mine, n > 0, part.num_rows)
                        base += np.bincount(mine, _base(n, n_all), part.num_rows)
                    own, keys = own[~there], keys[~there]
                    there = _in_sieve(sieve.value, keys)
                    rest.append((own[there], keys[there]))
                own, keys = (np.concatenate(x) for x in zip(*rest))
                ends = np.cumsum([0, *np.bincount(own, minlength=part.num_rows)])
                yield pa.RecordBatch.from_arrays(
                    [*(c for c, name in zip(part.columns, part.schema.names) if name != "text"),
                     pa.array(np.bincount(item, minlength=part.num_rows)), *(pa.array(x) for x in (known, base, value)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _long(keys[np.argsort(own, kind="stable")]))],
                    [*(name for name in part.schema.names if name != "text"), "size", "known", "base", "value", "rest"])
    return run


@contextmanager
def lookups(table: DataFrame) -> Iterator[tuple]:
    """What all tasks hold of a table of values: its most frequent rows and a filter."""
    context = table.sparkSession.sparkContext
    held = context.broadcast(_frequent(table)), context.broadcast(_sieve(table))
    yield held
    for x in held:
        x.destroy()


def _looked_up(sums: DataFrame, table: DataFrame, n_all: float) -> DataFrame:
    """``(row, more_known, more_base, more_value)``: sums over the keys that the
    rows list in ``rest``.  Keys meet the table's in buckets, and what is found
    there meets in buckets of rows."""
    buckets = (table.select("buckets").first() or [1])[0]

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = b["rest"].flatten().to_numpy()
            if len(keys):
                rows = np.repeat(b["row"].to_numpy(), b["rest"].value_lengths().to_numpy())
                yield _dealt(0, mix(keys.view(np.uint64)) % np.uint64(buckets), {"row": rows, "key": keys})

    def met(asked: pa.Table, named: pa.Table) -> pa.Table:
        rows, keys = _lists(asked, "row", "key")
        names, starts, values, n = _ordered(*_lists(named, "key", "value", "n"))
        there, place = _places(names, starts, keys.view(np.uint64))
        rows, own = np.unique(rows[there], return_inverse=True)
        n = n[place]
        out = {"row": rows} | {name: np.bincount(own, x, len(rows)).astype(float) for name, x in
                               (("known", n > 0), ("base", _base(n, n_all)), ("value", values[place]))}
        return pa.Table.from_batches([_dealt(0, mix(rows.view(np.uint64)) % np.uint64(buckets), out)])

    def added(rows: pa.Table) -> pa.Table:
        row, *parts = _lists(rows, "row", "known", "base", "value")
        names, own = np.unique(row, return_inverse=True)
        return pa.table({"row": names} | {name: np.bincount(own, x, len(names)).astype(float) for name, x in zip(("more_known", "more_base", "more_value"), parts)})

    wanted = sums.select("row", "rest").mapInArrow(asked, "bucket int, level int, row array<long>, key array<long>")
    found = wanted.groupBy("bucket").cogroup(table.select("bucket", "key", "value", "n").groupBy("bucket")).applyInArrow(
        met, "bucket int, level int, row array<long>, known array<double>, base array<double>, value array<double>")
    return found.groupBy("bucket").applyInArrow(added, "row long, more_known double, more_base double, more_value double")


def _sum_values(items: DataFrame, table: DataFrame, held: tuple, line_of: Callable, back: int, n_all: float) -> DataFrame:
    kind = items.drop("text").schema
    for name, type_ in (("size", "long"), ("known", "double"), ("base", "double"), ("value", "double"), ("rest", ArrayType(LongType()))):
        kind = kind.add(name, type_)
    sums = publish(items.mapInArrow(_summed(*held, line_of, back, n_all), kind), new_path(items.sparkSession, "model-sums"))
    out = sums.drop("rest").join(_looked_up(sums.where(F.size("rest") > 0), table, n_all), "row", "left")
    for name in ("known", "base", "value"):
        out = out.withColumn(name, F.col(name) + F.coalesce(f"more_{name}", F.lit(0.0))).drop(f"more_{name}")
    return out


def sum_values(items: DataFrame, table: DataFrame, line_of: Callable, back: int, n_all: float = 1.0) -> DataFrame:
    """``items`` with ``text`` replaced by its number of symbols and the sums
    over its runs.  ``row`` identifies an item."""
    table = _packed([table], new_path(table.sparkSession, "model-lookups"), _buckets(table))
    with lookups(table) as held:
        return _sum_values(items, table, held, line_of, back, n_all)


def _train(rows: DataFrame, path: str, words_back: int, bytes_back: int) -> tuple[int, int]:
    """Write the values of all runs of words, fitted to the rows that are not held
    out, to ``path``.  Returns the numbers of tokens and of different ones."""
    spark = rows.sparkSession
    scores = new_path(spark, "model-scores")
    with temporary_tables(spark):
        words = rows.select("held_out", "text").mapInArrow(
            _counted(_buckets(rows)), "bucket int, level int, key array<long>, n array<long>, word array<binary>")
        words = publish(words.groupBy("bucket").applyInArrow(_words, "row long, n long, text binary"), new_path(spark, "model-words"))
        tokens, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first())

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                log_p = smoothed(b["n"].to_numpy(), b["value"].to_numpy() / np.log(10), tokens, distinct) * np.log(10)
                yield pa.RecordBatch.from_arrays([b["row"], b["n"], pa.array(log_p)], ["key", "n", "log_p"])

        spelled = sum_values(words, train_spelling(words.withColumnRenamed("text", "word"), bytes_back), byte_line, bytes_back)
        shorter = publish(spelled.select("row", "n", "value").mapInArrow(scored, "key long, n long, log_p double"), scores)
    parts = [shorter.select("key", F.col("n").alias("uses"), "n", F.col("log_p").alias("value"))]
    training = rows.where(~F.col("held_out")).select("text", F.lit(1).cast("long").alias("n"))
    for k in range(1, words_back + 1):
        sieve = spark.sparkContext.broadcast(_sieve(shorter.where(F.col("n") >= MIN_COUNT).select(F.array("key").alias("key"))))
        found = count_runs(training, word_line, range(k, k + 1), sieve)
        sieve.destroy()
        shorter, part = grow(found, shorter)
        parts.append(part)
    _packed(parts, path, _buckets(rows))
    return tokens, distinct


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_back: int = WORDS_BACK,
                    bytes_back: int = BYTES_BACK) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)`` of every row.

    Tokens are the words, with A-Z as a-z, and one end.  Nine tenths of the
    documents train; ``base_score`` is that of single tokens by their smoothed
    training counts, ``score`` the model's; both are decimal logarithms.  A
    null text is empty and has the end alone; repeated rows are scored each.

    Contexts of up to ``words_back`` words, and of up to ``bytes_back`` bytes
    inside a word, are tested for divergence.  Longer ones cost one more pass over
    the texts each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       held_out(doc_id).alias("held_out"), text_of(text).alias("text"))
    paths = [new_path(spark, "scored-texts") for _ in range(PORTIONS)]
    with temporary_tables(spark):
        path = new_path(spark, "model-values")
        with temporary_tables(spark):
            tokens, distinct = _train(rows, path, words_back, bytes_back)
        table = spark.read.parquet(path)
        with lookups(table) as held:
            for i, scored in enumerate(paths):
                with temporary_tables(spark):
                    portion = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(PORTIONS)) == i)
                    out = _sum_values(portion, table, held, word_line, words_back, tokens + 0.1 * (distinct + 1))
                    publish(out.select(
                        "doc_id", "held_out", F.col("size").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
                        F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
                        (F.col("value") / F.lit(float(np.log(10)))).alias("score")), scored)
    return spark.read.parquet(*paths)
