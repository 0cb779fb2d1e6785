import random

from marquee.llm import decontamination
from tests.llm.rows import corpus, odd_texts, prose, words_of


def shingles(text, n):
    w = ["".join(c.lower() if c.isascii() else c for c in x) for x in words_of(text)]
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}


def brute_force(texts, items):
    sizes = [min(5, len(words_of(t))) for t in items]
    sets = [(i, n, shingles(t, n)) for i, (t, n) in enumerate(zip(items, sizes)) if n]
    found = set()
    for d, t in enumerate(texts):
        own = {n: shingles(t, n) for n in range(1, 6)}
        found |= {(d, i) for i, n, s in sets if len(s & own[n]) >= 0.8 * len(s)}
    return found


def case():
    rng = random.Random(8)
    items = [prose(rng, rng.randint(5, 60)) for _ in range(40)] + odd_texts() + ["a b c d e"]
    items += [items[3]]
    texts = odd_texts() + ["A  b\nc D e"]
    for _ in range(120):
        w = rng.choice(items[:40]).split()
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            w[rng.randrange(len(w))] = "changed"
        texts.append(prose(rng, rng.choice([0, 30, 4000])) + " " + " ".join(w).upper() + "\n" + prose(rng, 50))
    return texts, items


def test_pairs_equal_brute_force_in_one_or_many_blocks(spark, monkeypatch):
    texts, items = case()
    docs = corpus(spark, texts, extra=True)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = brute_force(texts, items)
    assert len(want) > 60
    for size in (decontamination.BLOCK_BYTES, 2000):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        rows = decontamination.contained_items(docs, bench).collect()
        assert {(r["doc_id"], r["item_id"]) for r in rows} == want and len(rows) == len(want)
        kept = decontamination.without_items(docs, bench)
        assert kept.columns == docs.columns
        assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_empty_tables(spark):
    docs = corpus(spark, odd_texts())
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contained_items(docs, none).count() == 0
    assert decontamination.without_items(docs, none).count() == len(odd_texts())
    bench = spark.createDataFrame([(None, None), (1, "a b c a b c")], "item_id long, text string")
    assert decontamination.contained_items(docs.where("false"), bench).count() == 0
    assert [r["item_id"] for r in decontamination.contained_items(docs, bench).collect()] == [1]
