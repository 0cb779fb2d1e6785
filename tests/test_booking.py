import random

from marquee.plans.booking import market_booking_recommendations
from tests.builders import money, ts, write_warehouse


def movie(key):
    return (key, f"Film {key}", 90, "en", "PG", None, "Drama", None, 2019, None, None)


def fact(key, market, tickets, day=20200102):
    return (key, day, market, money(1), tickets, ts("2020-01-03"))


def played(facts, movies, markets):
    return {(f[0], f[2]) for f in facts if f[0] in movies and f[2] in markets and f[1] > 0}


def test_only_movies_that_played_elsewhere_are_recommended(spark):
    rng = random.Random(4)
    movies, markets = range(1, 60), range(101, 113)
    facts = [fact(m, k, rng.choice([None, -2, 0, 5, 90])) for m in movies for k in markets if rng.random() < 0.4]
    facts += facts[:30] + [fact(999, 101, 10**6), fact(1, 0, 10**6), fact(2, 101, 10**6, -1), fact(59, 104, 3)]
    root = write_warehouse(spark, {"dim_movie": [movie(m) for m in range(1, 70)], "fact_movie_performance": facts,
                                   "dim_market": [(k, "M") for k in range(101, 115)]})
    rows = market_booking_recommendations(spark, root).collect()
    pairs = played(facts, set(range(1, 70)), set(range(101, 115)))
    anywhere = {m for m, _ in pairs}
    for market in range(101, 115):
        own = sorted((r["rank"], r["movie_key"], r["score"]) for r in rows if r["market_key"] == market)
        free = {m for m in anywhere if (m, market) not in pairs} if market in {k for _, k in pairs} else set()
        assert [r for r, _, _ in own] == list(range(1, min(10, len(free)) + 1))
        assert {m for _, m, _ in own} <= free and len({m for _, m, _ in own}) == len(own)
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))


def test_markets_get_what_sells_in_markets_like_them(spark):
    """Odd markets buy odd movies and even markets even ones."""
    rng = random.Random(5)
    facts = [fact(m, k, 50 + rng.randint(0, 9)) for m in range(1, 201) for k in range(101, 121)
             if m % 2 == k % 2 and rng.random() < 0.7]
    facts += [fact(m, k, 1) for m in range(1, 201) for k in range(101, 121) if m % 2 != k % 2 and rng.random() < 0.05]
    root = write_warehouse(spark, {"dim_movie": [movie(m) for m in range(1, 201)], "fact_movie_performance": facts,
                                   "dim_market": [(k, "M") for k in range(101, 121)]})
    df = market_booking_recommendations(spark, root)
    report = df.schema["score"].metadata
    assert report["held_out_hit_share"] > 1.5 * report["most_sold_hit_share"]
    rows = df.collect()
    assert len(rows) == 200 and sum(r["movie_key"] % 2 == r["market_key"] % 2 for r in rows) >= 190


def test_as_good_as_the_most_sold_movies(spark, sf001):
    report = market_booking_recommendations(spark, sf001).schema["score"].metadata
    assert report["held_out_hit_share"] >= 0.9 * report["most_sold_hit_share"] > 0


def test_empty_facts(spark):
    assert market_booking_recommendations(spark, write_warehouse(spark, {})).count() == 0
