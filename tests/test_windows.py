import random

import pytest

from marquee.operators.windows import rank_in_group


@pytest.mark.parametrize("method", ["rank", "dense_rank"])
def test_ranks_by_counts_equal_sorted_ranks(spark, method):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(40)]), i) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, v int, id long").repartition(7)
    got = {r["id"]: r["place"] for r in rank_in_group(df, ["g"], "v", "place", method, large=True).collect()}
    assert len(got) == 900
    for g, v, i in rows:
        better = [x for h, x, _ in rows if h == g and x is not None and (v is None or x > v)]
        assert got[i] == 1 + (len(better) if method == "rank" else len(set(better)))
    plain = {r["id"]: r["place"] for r in rank_in_group(df, ["g"], "v", "place", method).collect()}
    assert plain == got
