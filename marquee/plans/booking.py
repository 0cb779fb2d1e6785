"""Which movies a market should book next, learned from what sold elsewhere.

Tickets sold form a matrix of movies and markets.  Its strongest patterns
(singular vectors over the markets) say which markets buy alike; a movie's
sales where it has played then predict its sales where it hasn't.  Markets are
few, so the patterns come from one small matrix of market pairs, summed over all
movies in one pass.  Movies are never compared with each other.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.storage import materialize
from marquee.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PATTERNS = (1, 2, 4, 8, 16)
MOST_SOLD = 0


def movie_sales(wh: Warehouse, hidden_share: float, seed: int) -> DataFrame:
    """``(movie_key, markets, tickets, hidden)``: the markets that each movie
    has played in, tickets sold there, and whether the pair is in the random
    share kept back from training."""
    f = wh.movie_facts("tickets_sold", movie=(), market=(), day=("year",), presum=True)
    pairs = f.groupBy("movie_key", "market_key").agg(F.sum("tickets_sold").alias("tickets"))
    hidden = F.pmod(F.xxhash64("movie_key", "market_key", F.lit(seed)), F.lit(1000)) < int(1000 * hidden_share)
    sale = F.struct("market_key", F.greatest(F.coalesce("tickets", F.lit(0)), F.lit(0)).cast("double").alias("tickets"),
                    hidden.alias("hidden"))
    # One entry for each market at most.
    rows = pairs.groupBy("movie_key").agg(F.array_sort(F.collect_list(sale)).alias("sales"))
    return rows.select("movie_key", *(F.col(f"sales.{c}").alias(n) for c, n in
                                      (("market_key", "markets"), ("tickets", "tickets"), ("hidden", "hidden"))))


def _matrices(batch: pa.RecordBatch, markets: np.ndarray):
    """Log tickets of each movie (row) and market, which pairs have played and
    which of them are hidden."""
    sizes = np.diff(batch["markets"].offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.searchsorted(markets, batch["markets"].flatten().to_numpy())
    sold, played, hidden = np.zeros((len(sizes), len(markets))), *np.zeros((2, len(sizes), len(markets)), bool)
    sold[row, column] = np.log1p(batch["tickets"].flatten().to_numpy())
    played[row, column] = True
    hidden[row, column] = batch["hidden"].flatten().to_numpy(zero_copy_only=False)
    return sold, played, hidden


def market_patterns(sales: DataFrame, markets: np.ndarray, training: bool) -> tuple[np.ndarray, np.ndarray]:
    """Patterns over the markets, the strongest first, and each market's scale."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(markets), len(markets)))
        for batch in batches:
            sold, _, hidden = _matrices(batch, markets)
            sold[hidden & training] = 0
            total += sold.T @ sold
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], ["a", "b", "x"])

    cells = sales.mapInArrow(run, "a long, b long, x double").groupBy("a", "b").agg(F.sum("x").alias("x")).toArrow()
    alike = np.zeros((len(markets), len(markets)))
    alike[cells["a"].to_numpy(), cells["b"].to_numpy()] = cells["x"].to_numpy()
    scale = np.sqrt(np.where(np.diag(alike) > 0, np.diag(alike), 1))
    return np.linalg.eigh(alike / scale / scale[:, None])[1][:, ::-1], scale


def best_unplayed(sales: DataFrame, markets: np.ndarray, patterns: np.ndarray, scale: np.ndarray, methods: tuple[int, ...],
                  n: int, training: bool) -> DataFrame:
    """``(method, market_key, rank, movie_key, score, hit)``: the ``n`` movies of
    highest score that haven't played in a market.

    A method is the number of patterns that predict, or ``MOST_SOLD`` for the
    movies with most tickets.  In training, hidden pairs count as not played,
    and ``hit`` says that the pair is one of them.  Each batch of movies sends on
    at most ``n`` for each market.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sold, played, hidden = _matrices(batch, markets)
            if training:
                played &= ~hidden
                sold[hidden] = 0
            movies = batch["movie_key"].to_numpy()
            somewhere = played.any(1)[:, None]
            for method in methods:
                own = patterns[:, :method]
                score = sold / scale @ own @ own.T * scale if method else np.repeat(np.expm1(sold).sum(1)[:, None], len(markets), 1)
                score = np.where(somewhere & ~played, score, -np.inf)
                top = np.lexsort([np.broadcast_to(movies[:, None], score.shape), -score], axis=0)[:n]
                at = np.broadcast_to(np.arange(len(markets)), top.shape)
                top, at = top.ravel(), at.ravel()
                good = np.isfinite(score[top, at])
                top, at = top[good], at[good]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(top), method, np.int32)), pa.array(markets[at]), pa.array(movies[top]),
                     pa.array(score[top, at]), pa.array(hidden[top, at])], ["method", "market_key", "movie_key", "score", "hit"])

    found = sales.mapInArrow(run, "method int, market_key long, movie_key long, score double, hit boolean")
    order = Window.partitionBy("method", "market_key").orderBy(F.desc("score"), "movie_key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def market_booking_recommendations(spark: SparkSession, root: str, n: int = 10, hidden_share: float = 0.2,
                                   seed: int = 7) -> DataFrame:
    """The ``n`` movies that should sell best in each market among those that
    have played elsewhere but not there, with the predicted log of tickets.

    First, patterns are learned without a random share of the played pairs, and
    the number of patterns is chosen whose recommendations hit most of them.
    The share of recommendations that are hidden pairs is logged and attached to
    ``score`` as metadata, beside that of the movies with most tickets overall.
    """
    sales = materialize(movie_sales(Warehouse(spark, root), hidden_share, seed))
    keys = sales.select(F.explode("markets").alias("market")).distinct().toArrow()["market"].to_numpy()
    markets = np.sort(keys)
    patterns, scale = market_patterns(sales, markets, training=True)
    methods = (MOST_SOLD, *(k for k in PATTERNS if k == 1 or k < len(markets)))
    tried = best_unplayed(sales, markets, patterns, scale, methods, n, training=True)
    shares = {r["method"]: r["share"] for r in tried.groupBy("method").agg(F.avg(F.col("hit").cast("int")).alias("share")).collect()}
    best = max(methods[1:], key=lambda k: (shares.get(k, 0.0), -k))
    report = {"patterns": best, "held_out_hit_share": shares.get(best, 0.0), "most_sold_hit_share": shares.get(MOST_SOLD, 0.0)}
    log.info("booking recommendations: %s", report)
    patterns, scale = market_patterns(sales, markets, training=False)
    found = best_unplayed(sales, markets, patterns, scale, (best,), n, training=False)
    return found.select("market_key", "rank", "movie_key", F.col("score").alias("score", metadata=report))
