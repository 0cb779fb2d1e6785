import math
import random
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import language_model
from marquee.llm.language_model import (
    BYTES_BACK,
    byte_line,
    count_runs,
    grow,
    longer,
    runs,
    score_documents,
    sum_values,
    train_spelling,
    word_line,
)
from marquee.sources.storage import shared_dir
from tests.llm.rows import corpus, odd_texts, words_of


def composed(rng, n):
    """Made-up words of two to six syllables; most are seen once only."""
    parts = ["ka", "lo", "mi", "ru", "té", "vo", "sha"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(2, 6))).capitalize() for _ in range(n))


def held(i):
    return zlib.crc32(str(i).encode()) % 10 == 0


@pytest.mark.parametrize("shared", [400_000, 20, 0])
def test_base_scores_match_a_plain_count_and_the_model_is_near_the_truth(spark, monkeypatch, shared):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    rng = random.Random(15)
    texts = odd_texts() + [composed(rng, rng.randint(1, 80)) for _ in range(400)]
    tokens = [["".join(c.lower() if c.isascii() else c for c in w) for w in words_of(t)] + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if not held(i) for w in t)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in score_documents(corpus(spark, texts, extra=True).repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(tokens):
        r = rows[i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held(i), len(t), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in t)
        assert r["base_score"] == pytest.approx(base, abs=1e-6)
    # The made-up words have 2 to 6 of 7 syllables each, so the true chance of a held-out text is known.
    out = [i for i in range(len(odd_texts()), len(texts)) if held(i)]
    syllables = [sum(len(w) - w.count("sh") for w in tokens[i][:-1]) // 2 for i in out]
    truth = sum((len(tokens[i]) - 1) * math.log10(1 / 5) - n * math.log10(7) for i, n in zip(out, syllables))
    assert truth * 1.1 < sum(rows[i]["score"] for i in out) < truth * 0.95


def test_next_bytes_sum_to_one(spark):
    rng = random.Random(16)
    counts = Counter(composed(rng, 3000).lower().encode().split())
    words = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "text binary, n long")
    shorter = spark.createDataFrame([(i, sum(w.count(i) * n for w, n in counts.items()) if i != 32 else sum(counts.values()),
                                      -math.log(256)) for i in range(256)], "key long, n long, log_p double")
    found, levels = count_runs(words, byte_line, range(1, 4)), []
    for k in (1, 2, 3):
        shorter, values = grow(found.where(f"level = {k}"), shorter)
        levels.append(({r["key"]: r["log_p"] for r in shorter.collect()}, {r["key"]: r["value"] for r in values.collect()}))
    assert sum(len(v) for _, v in levels) > 20
    for start in (b"kalo", b"new", b"k", b""):
        chances = np.full(256, 0.0)
        for byte in range(256):
            line = np.array([*start, byte], np.uint64)
            line = np.append(line, np.uint64(32))  # the end stands before the start too
            left = 0.0
            steps = [(int(c[-2:][0].view(np.int64)), int(longer(c, e)[-2:][0].view(np.int64)))
                     for w, c, e in runs(line, np.arange(len(line)), 3) if len(w) > 1]
            for (log_p, values), (context, key) in reversed(list(zip(levels, steps))):
                if key in log_p:
                    chances[byte] = math.exp(left + log_p[key])
                    break
                left += values.get(context, 0.0)
            else:
                chances[byte] = math.exp(left) / 256
        assert chances.sum() == pytest.approx(1)


def test_spelling_from_windows_is_that_of_tested_contexts(spark):
    """Contexts tested one length after the other have the same values."""
    rng = random.Random(20)
    counts = Counter(composed(rng, 4000).lower().encode().split())
    words = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n long")
    total = sum(len(w) * n + n for w, n in counts.items())
    single = [(i, sum(w.count(i) * n for w, n in counts.items()) if i != 32 else sum(counts.values())) for i in range(256)]
    shorter = spark.createDataFrame([(i, n, math.log((n + 0.5) / (total + 128))) for i, n in single], "key long, n long, log_p double")
    expected = Counter({r["key"]: r["log_p"] for r in shorter.collect()})
    found = count_runs(words.withColumnRenamed("word", "text"), byte_line, range(1, 5))
    for k in range(1, 5):
        shorter, values = grow(found.where(f"level = {k}"), shorter)
        for r in values.collect():
            expected[r["key"]] += r["value"]
    values = {r["key"]: r["value"] for r in train_spelling(words, 4).collect()}
    assert len(values) > 400 and values == pytest.approx(dict(expected), abs=1e-9)


def test_only_the_scores_stay_on_disk(spark):
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    rows = score_documents(corpus(spark, odd_texts()), bytes_back=2)
    left = {p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before}
    assert left == {"scored-texts"} and rows.count() == len(odd_texts())


def test_contexts_count_the_same_in_a_large_corpus(spark):
    def spelled(more):
        words = spark.createDataFrame([(bytearray(b"zqxj"), 400), (bytearray(b"ae"), more)], "word binary, n long")
        items = spark.createDataFrame([(1, bytearray(b"zqxj"))], "row long, text binary")
        return sum_values(items, train_spelling(words), byte_line, BYTES_BACK).first()["value"]

    # Only the first byte gets less likely.
    assert spelled(10**9) - spelled(10**3) == pytest.approx(math.log(1400 / 10**9), abs=0.1)


def test_order_of_words_matters(spark):
    rng = random.Random(17)
    pairs = [("red", "apple"), ("green", "pear"), ("blue", "plum"), ("old", "fig")]
    texts = [" ".join(w for p in rng.choices(pairs, k=30) for w in p) for _ in range(60)]
    texts += ["red apple green pear blue plum", "red pear green plum blue apple"]
    rows = {r["doc_id"]: r for r in score_documents(corpus(spark, texts)).collect()}
    assert rows[60]["base_score"] == pytest.approx(rows[61]["base_score"])
    assert rows[60]["score"] > rows[61]["score"] + 3


def test_longer_contexts_can_be_asked_for(spark):
    """What follows "x y" depends on the word before them."""
    rng = random.Random(18)
    texts = [" ".join(w for _ in range(20) for w in rng.choice(["red x y apple", "old x y fig", "tall x y tree"]).split()) for _ in range(60)]
    texts += ["red x y apple old x y fig", "red x y fig old x y apple"]
    docs = corpus(spark, texts)
    gap = {}
    for back in (1, 3):
        rows = {r["doc_id"]: r["score"] for r in score_documents(docs, words_back=back, bytes_back=2).collect()}
        gap[back] = rows[60] - rows[61]
    assert abs(gap[1]) < 0.5 and gap[3] > 2


def test_very_long_and_repeated_texts(spark):
    rng = random.Random(19)
    long = composed(rng, 40_000)
    docs = corpus(spark, ["a few words", long, None]).union(corpus(spark, ["a few words"]))
    rows = score_documents(docs, bytes_back=2).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in rows) == [(0, 4), (0, 4), (1, 40_001), (2, 1)]
    assert len({r["score"] for r in rows if r["doc_id"] == 0}) == 1


def test_counting_runs_takes_little_memory():
    """Equal runs are added up before a task holds many."""
    rng = np.random.default_rng(21)

    def batches():
        for _ in range(10):  # 5 million made-up words
            texts = [" ".join(map(str, x)) for x in rng.integers(0, 10**6, (500, 1000))]
            yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(np.ones(len(texts), np.int64))], ["text", "n"])

    tracemalloc.start()
    n = sum(b["n"].flatten().to_numpy().sum() for b in language_model._run_counts(word_line, range(1, 2), None, 8)(batches()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 10 * 500 * 1001 and peak < 300e6


def test_no_documents(spark):
    assert score_documents(corpus(spark, ["x"]).where("false")).count() == 0
