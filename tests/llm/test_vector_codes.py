import math
import random

import numpy as np

from marquee.llm.vector_codes import distinct_parts, encode, learn_codebooks, nearest_entries

KIND = "vec_id long, embedding array<float>, label int"


def plain(rows, n_parts, n_entries, rounds, scale=1024):
    """Codes, errors and codebooks by loops over whole numbers."""
    good = sorted((i, v) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(scale * float(np.float32(x))) for x in v] for _, v in good]
    w = len(whole[0]) // n_parts
    books = [[v[p * w:(p + 1) * w] for v in whole[:n_entries]] for p in range(n_parts)]

    def assign(v, p):
        part = v[p * w:(p + 1) * w]
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        found = [[assign(v, p)[1] for v in whole] for p in range(n_parts)]
        for p in range(n_parts):
            for k in range(len(books[p])):
                own = [v[p * w:(p + 1) * w] for v, f in zip(whole, found[p]) if f == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    out = {i: [assign(v, p) for p in range(n_parts)] for (i, _), v in zip(good, whole)}
    return books, {i: ([k for _, k in a], sum(d for d, _ in a)) for i, a in out.items()}


def test_codes_equal_those_of_plain_loops(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.3, 0.0, 0.01, rng.gauss(0, 0.2)]) for _ in range(8)], i % 3) for i in range(300)]
    rows += [(1000 + i, [0.1] * 8, None) for i in range(150)]
    rows += [(2000, None, 1), (2001, [None] * 8, 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] + [0.0] * 7, 1)]
    df = spark.createDataFrame(rows, KIND).repartition(5)
    books = learn_codebooks(df, 2, 16, 3)
    entries, codes = plain(rows, 2, 16, 3)
    assert books.entries.astype(int).tolist() == entries
    assert {r["vec_id"]: (r["codes"], r["code_error"]) for r in encode(df, books).collect()} == codes


def test_walk_of_the_trie_finds_the_nearest_entry():
    rng = np.random.default_rng(2)
    parts, place = distinct_parts(rng.integers(-2, 3, (3000, 5)).astype(float))
    entries = rng.integers(-3, 4, (40, 5)).astype(float)
    every = ((parts[:, None] - entries) ** 2).sum(2)
    best, error = nearest_entries(parts, entries)
    assert (best == every.argmin(1)).all() and (error == every.min(1)).all()
    assert len(place) == 3000 and len(parts) == len({tuple(p) for p in parts})


def test_odd_tables(spark):
    empty = spark.createDataFrame([], KIND)
    assert encode(empty, learn_codebooks(empty)).count() == 0
    rows = [(1, [0.5, 0.25, 1.0], 1), (1, [0.5, 0.25, 1.0], 1), (2, [], 1), (None, [9e9, -9e9], None)]
    df = spark.createDataFrame(rows, KIND).selectExpr("*", "'mine' as row", "'mine' as codes", "vec_id as part")
    out = encode(df, learn_codebooks(df, 2, 4, 2))
    assert out.columns == ["vec_id", "label", "row", "part", "codes", "code_error"]
    assert sorted(r["code_error"] for r in out.collect()) == [0, 0, 0, 0]
