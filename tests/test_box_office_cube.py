import re
from itertools import product

from marquee.plans.markets import cube_rows
from marquee.sources.warehouse import Warehouse
from tests.builders import money, ts, write_warehouse

FACTS = [(1, 20200102, 5), (1, 20210102, 5), (1, 20210102, 6), (2, 20200102, 6), (2, 20200103, 7), (3, 20210102, 7), (3, 20210102, 7)]
KINDS = [(1, "Play", "PG"), (1, "Opera", "PG"), (2, "Play", None), (3, "opera ", "R")]
REGIONS = {5: "North", 6: "north"}


def built(spark):
    return write_warehouse(spark, {
        "dim_movie": [(k, f"M{k}", 90, "en", rating, None, kind, None, 2019, None, None) for k, kind, rating in KINDS],
        "fact_movie_performance": [(*f, money(2), 3, ts("2021-02-01")) for f in FACTS],
        "dim_market": [(k, f"C{k}") for k in (5, 6, 7)],
        "dim_market_profile": [(k, name, 1000) for k, name in REGIONS.items()]})


def test_every_subtotal_counts_a_movie_and_a_market_once(spark):
    """Also a movie that two rows describe differently."""
    rows = [((day // 10000, REGIONS.get(market, "Unknown").title(), kind.strip().title(), rating or "UNRATED"), movie, market)
            for movie, day, market in FACTS for key, kind, rating in KINDS if key == movie]
    expected = {}
    for kept in product((True, False), repeat=4):
        for mix, movie, market in rows:
            key = tuple(x if k else None for x, k in zip(mix, kept))
            expected.setdefault(key, []).append((movie, market))
    found = cube_rows(Warehouse(spark, built(spark))).collect()
    assert len(found) == len(expected)
    for r in found:
        own = expected[r["year"], r["region"], r["content_type"], r["rating"]]
        assert (r["revenue"], r["tickets"]) == (money(2) * len(own), 3 * len(own))
        assert (r["movies"], r["markets"]) == (len({m for m, _ in own}), len({m for _, m in own}))


def test_rows_of_single_movies_are_not_multiplied(spark):
    plan = cube_rows(Warehouse(spark, built(spark)))._jdf.queryExecution().optimizedPlan().toString()
    expanded = re.findall(r"Expand .*", plan)
    assert expanded and not any("movie_key" in x for x in expanded)
