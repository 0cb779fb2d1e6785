"""Streaming jobs equal the batch totals, across restarts and batch sizes."""

import datetime as dt
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.sources.warehouse import SCHEMAS, table_path
from marquee.streaming.jobs import stream_fact_quarantine, stream_market_year_totals, stream_top_movies_by_market_year
from marquee.streaming.merge import market_year_summary_upsert
from tests.builders import write_warehouse


def _facts(n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = dt.date(2016, 1, 1) + dt.timedelta(days=rng.randint(0, 900))
        late = rng.random() < 0.1
        loaded = dt.datetime.combine(day, dt.time(3)) + dt.timedelta(days=rng.randint(200, 400) if late else 1)
        rev = None if rng.random() < 0.05 else Decimal(rng.randint(-500, 90000)) / 100
        rows.append((rng.choice([1, 2, 3, 99]), day.year * 10000 + day.month * 100 + day.day,
                     rng.choice([101, 102, 0]), rev, rng.choice([None, 3, 7, 12]), loaded))
    rows.sort(key=lambda r: r[-1])
    return rows


DIMS = {
    "dim_market": [(101, "North"), (102, "North")],
    "dim_movie": [(k, f"M{k}", 90, "English", "PG", None, "Feature", None, 2016, None, None) for k in (1, 2, 3)],
}


def _root(spark, facts):
    return write_warehouse(spark, {**DIMS, "fact_movie_performance": facts})


def _batch_totals(spark, root):
    f = spark.read.parquet(table_path(root, "fact_movie_performance"))
    m = spark.read.parquet(table_path(root, "dim_market"))
    t = spark.read.parquet(table_path(root, "dim_time"))
    j = f.join(m, "market_key").join(t.select("time_key", "year"), "time_key")
    return sorted(tuple(r) for r in j.groupBy("market_name", "year").agg(
        F.sum("box_office_rev").cast("decimal(38,2)"), F.sum("tickets_sold"), F.count(F.lit(1))).collect())


def test_stream_totals_equal_batch_and_survive_restart(spark):
    facts = _facts()
    root = _root(spark, facts)
    out = tempfile.mkdtemp(prefix="marquee-stream-") + "/totals"
    first = sorted(tuple(r) for r in stream_market_year_totals(spark, root, out=out).collect())
    assert first == _batch_totals(spark, root)
    # A second start finds everything processed: same totals, nothing counted twice.
    again = sorted(tuple(r) for r in stream_market_year_totals(spark, root, out=out).collect())
    assert again == first


def test_stream_over_many_files_in_several_batches(spark):
    facts = _facts(seed=9)
    root = _root(spark, facts)
    # The same rows stored as a folder of five files in arrival order.
    multi = write_warehouse(spark, DIMS)
    path = table_path(multi, "fact_movie_performance")
    size = len(facts) // 5 + 1
    for i in range(5):
        spark.createDataFrame(facts[i * size:(i + 1) * size], SCHEMAS["fact_movie_performance"]).coalesce(1) \
            .write.mode("append").parquet(path)
    out = tempfile.mkdtemp(prefix="marquee-stream-") + "/totals"
    got = sorted(tuple(r) for r in stream_market_year_totals(spark, multi, out=out, max_files_per_trigger=1).collect())
    assert got == _batch_totals(spark, root)


def test_leaderboard_and_quarantine(spark):
    facts = _facts(seed=11)
    root = _root(spark, facts)
    board = stream_top_movies_by_market_year(spark, root).collect()
    assert all(r["revenue"] > 0 and 1 <= r["revenue_rank"] <= 5 for r in board)
    status = {r["status"]: r["rows"] for r in stream_fact_quarantine(spark, root).collect()}
    assert sum(status.values()) == len(facts)
    assert status["orphan_movie"] == sum(1 for r in facts if r[0] == 99)


def test_leaderboard_over_several_batches_and_a_restart(spark):
    """Some revenues are negative, so leaders fall back and others follow."""
    facts = _facts(seed=12)
    multi = write_warehouse(spark, DIMS)
    path, size = table_path(multi, "fact_movie_performance"), len(facts) // 3 + 1
    out = tempfile.mkdtemp(prefix="marquee-stream-") + "/board"

    def arrive(i):
        rows = facts[i * size:(i + 1) * size]
        spark.createDataFrame(rows, SCHEMAS["fact_movie_performance"]).coalesce(1).write.mode("append").parquet(path)

    def board(**where):
        rows = stream_top_movies_by_market_year(spark, multi, n=2, max_files_per_trigger=1, **where).collect()
        return sorted((r["year"], r["market_key"], r["revenue_rank"], r["movie_key"], r["revenue"]) for r in rows)

    arrive(0)
    arrive(1)
    board(out=out)
    arrive(2)
    sums = defaultdict(Decimal)
    for movie, day, market, revenue, _, _ in facts:
        if movie != 99 and market:
            sums[day // 10000, market, movie] += revenue or 0
    expected = []
    for (year, market, movie), revenue in sums.items():
        above = {v for (y, k, _), v in sums.items() if (y, k) == (year, market) and v > revenue}
        if revenue > 0 and len(above) < 2:
            expected.append((year, market, len(above) + 1, movie, revenue))
    assert board(out=out) == sorted(expected)
    assert board(out=out) == sorted(expected)


def test_upsert_same_for_any_batch_size_and_resumes(spark):
    facts = _facts(seed=13)
    root = _root(spark, facts)
    runs = []
    for days in (7, 60, 5000):
        runs.append(sorted(tuple(r) for r in market_year_summary_upsert(spark, root, batch_days=days).collect()))
    assert runs[0] == runs[1] == runs[2]
    out = tempfile.mkdtemp(prefix="marquee-upsert-") + "/summary"
    market_year_summary_upsert(spark, root, batch_days=30, out=out)
    resumed = sorted(tuple(r) for r in market_year_summary_upsert(spark, root, batch_days=30, out=out).collect())
    assert resumed == runs[0]
    assert sum(r[4] for r in resumed) == sum(1 for r in facts if r[2] in (101, 102))


def test_upsert_merges_rows_that_arrive_between_runs(spark):
    facts = _facts(seed=21)
    newest = facts[-1][-1]
    same_time = [(1, 20160105, 101, Decimal("10.00"), 4, newest)] * 2
    later = [(2, 20170303, 102, Decimal("7.50"), None, newest + dt.timedelta(days=10))]
    out = tempfile.mkdtemp(prefix="marquee-upsert-") + "/summary"
    steps = [(facts[:2], 5), (facts[:150], 30), (facts, 5000), (facts + same_time, 90), (facts + same_time + later, 7)]
    for rows, days in steps:
        root = _root(spark, rows)
        merged = market_year_summary_upsert(spark, root, batch_days=days, out=out)
        assert sorted(map(tuple, merged.collect())) == sorted(
            map(tuple, market_year_summary_upsert(spark, root, batch_days=5000).collect()))
        assert sum(r["fact_rows"] for r in merged.collect()) == sum(1 for r in rows if r[2] in (101, 102))
