from marquee.plans.box_office import approx_distinct_movies_by_market_year, approx_ticket_price_quantiles, market_share_shift
from tests.builders import money, ts, write_warehouse
from tests.compare import duckdb_rows

JOINED = """from fact_movie_performance f join dim_market k on f.market_key = k.market_key
            join dim_time t on f.time_key = t.time_key"""


def test_distinct_movies_are_estimated_within_a_twentieth(spark, sf001):
    sql = f"select f.market_key, t.year, count(distinct f.movie_key), count(*) {JOINED} join dim_movie using (movie_key) group by all"
    want = {(m, y): (movies, rows) for m, y, movies, rows in duckdb_rows(sf001, sql)[1]}
    got = {(r["market_key"], r["year"]): r for r in approx_distinct_movies_by_market_year(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (movies, rows) in want.items():
        assert got[key]["rows"] == rows and abs(got[key]["distinct_movies_est"] - movies) <= 0.05 * movies


def test_price_quantiles_have_nearly_the_asked_rank(spark, sf001):
    sql = f"""select f.market_key, t.year, list_sort(list(f.box_office_rev::double / f.tickets_sold)) {JOINED}
              where f.box_office_rev is not null and f.tickets_sold > 0 group by all"""
    want = {(m, y): prices for m, y, prices in duckdb_rows(sf001, sql)[1]}
    got = {(r["market_key"], r["year"]): r for r in approx_ticket_price_quantiles(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, prices in want.items():
        n = len(prices)
        assert got[key]["n"] == n
        for name, share in (("p50", 0.5), ("p90", 0.9)):
            below = sum(p < got[key][name] - 1e-9 for p in prices)
            up_to = sum(p <= got[key][name] + 1e-9 for p in prices)
            assert below - 0.01 * n - 1 <= share * n <= up_to + 0.01 * n + 1


def test_share_shift_of_very_large_markets(spark):
    facts = [(1, y * 10000 + 101, m, money(x), 1, ts("2022-01-01"))
             for y, m, x in ((2020, 1, 3 * 10**15), (2020, 2, 10**15), (2021, 1, 10**15), (2021, 2, 10**15)) for _ in range(60)]
    root = write_warehouse(spark, {"dim_market": [(1, "A"), (2, "B")], "fact_movie_performance": facts})
    got = {(r["market_name"], r["year"]): r["share_change_pts"] for r in market_share_shift(spark, root).collect()}
    assert got == {("A", 2020): None, ("B", 2020): None, ("A", 2021): -25.0, ("B", 2021): 25.0}
