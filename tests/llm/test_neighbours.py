import math

import numpy as np
import pytest

from marquee.llm.neighbours import Forest, nearest_neighbours

KIND = "vec_id long, embedding array<float>, label int"


def exact(rows, asked, k):
    """The k nearest of each query, by comparing all pairs."""
    good = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows
            if v and None not in v and np.isfinite(v).all() and any(v)]
    ids = np.array([i for i, _ in good])
    m = np.array([v for _, v in good])
    norm = np.sqrt((m**2).sum(1))
    out = {}
    for q in asked:
        at = np.flatnonzero(ids == q)
        if len(at):
            score = (m * m[at[0]]).sum(1) / norm / norm[at[0]]
            score[ids == q] = -9
            order = np.lexsort([ids, -score])[:min(k, len(ids) - 1)]
            out[q] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def answers(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("kind", ["clusters", "no structure", "near copies"])
def test_finds_most_of_the_true_neighbours(spark, kind):
    rng = np.random.default_rng(3)
    m = rng.normal(size=(4000, 24))
    if kind == "clusters":
        m = rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] + 0.3 * m
    if kind == "near copies":
        m[:2000] = m[0] + 0.001 * m[:2000]
    rows = [(i, v, 0) for i, v in enumerate(m.tolist())]
    df = spark.createDataFrame(rows, KIND).repartition(6)
    got = answers(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 5, leaf_rows=64))
    want = exact(rows, range(0, 4000, 20), 5)
    assert set(got) == set(want) and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)
    scores = {q: dict(v) for q, v in want.items()}
    assert all(math.isclose(s, scores[q][i], abs_tol=1e-12) for q in got for i, s in got[q] if i in scores[q])


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0, 0.5], None) for i in range(40)] + [(100 + i, [float(i), 1.0, 0.0], 1) for i in range(5)]
    rows += [(200, None, 1), (201, [0.0] * 3, 1), (202, [None, 1.0, 1.0], 1), (203, [float("nan"), 1.0, 1.0], 1),
             (204, [float("inf"), 1.0, 1.0], 1), (205, [3e38, 3e38, 3e38], 1), (206, [1e-38, 1e-38, 1e-38], 1)]
    df = spark.createDataFrame(rows, KIND).selectExpr("*", "'mine' as id", "'mine' as leaf", "'mine' as score")
    got = answers(nearest_neighbours(df, df, 5, leaf_rows=8, recall=1.0))
    assert got == {q: [(i, pytest.approx(s, abs=1e-12)) for i, s in v] for q, v in exact(rows, [r[0] for r in rows], 5).items()}
    assert [i for i, _ in got[3]] == [0, 1, 2, 4, 5]


def test_empty_and_tiny_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 1.0], 1)], KIND)
    assert nearest_neighbours(df.where("false"), df.where("false")).count() == 0
    assert nearest_neighbours(df, df.where("false")).count() == 0
    assert answers(nearest_neighbours(df, df)) == {1: [(2, pytest.approx(0.5**0.5))], 2: [(1, pytest.approx(0.5**0.5))]}
    twice = df.union(df)
    assert {k: len(v) for k, v in answers(nearest_neighbours(twice, twice)).items()} == {1: 1, 2: 1}


def test_search_visits_every_leaf_once_and_its_own_first():
    forest = Forest(6, 5, 3)
    places = forest.project(np.random.default_rng(1).normal(size=(900, 6)))
    forest.fit(places)
    query = forest.project(np.full((1, 6), 0.3))
    order = list(forest.visits(query[0]))
    assert sorted(order) == list(range(3 * 32)) and set(order[:3]) == set(forest.leaves(query)[0].tolist())
    assert np.bincount(forest.leaves(places)[:, 0]).max() <= 30
