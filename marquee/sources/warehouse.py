"""The movie and theater star schema: declared types, a checked loader, and
the fact-to-dimension joins every report starts from.

Tables live under one root folder as ``<root>/<table>.parquet`` (a file or a
folder of part files).  Every read uses the declared schema below, so the
Parquet scan prunes columns and takes pushed-down filters; a column that is
missing or of an incompatible type fails the load instead of being silently
turned into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.joins import broadcast_if_small

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared warehouse schema: keys long, money decimal(18,2), capacity
# decimal(5,2), counts long, dates date, arrival time timestamp without zone.
SCHEMAS: dict[str, T.StructType] = {
    "dim_time": _schema(
        ("time_key", L), ("full_date", D), ("day", I), ("month", I), ("month_name", S),
        ("quarter", I), ("year", I), ("decade", I),
    ),
    "dim_market": _schema(("market_key", L), ("market_name", S)),
    "dim_movie": _schema(
        ("movie_key", L), ("movie_title", S), ("runtime_minutes", I), ("language", S),
        ("content_rating", S), ("synopsis_text", S), ("content_type", S), ("source_award", S),
        ("year", I), ("primary_creator", S), ("theater_name", S),
    ),
    "dim_theater": _schema(
        ("theater_key", L), ("theater_source_id", S), ("theater_name", S), ("address", S),
        ("current_location_name", S), ("location_city", S),
    ),
    "dim_company": _schema(("company_key", L), ("company_name", S), ("sector", S)),
    "fact_movie_performance": _schema(
        ("movie_key", L), ("time_key", L), ("market_key", L), ("box_office_rev", MONEY),
        ("tickets_sold", L), ("loaded_at", TS),
    ),
    "fact_theater_operations": _schema(
        ("theater_key", L), ("time_key", L), ("revenue_est", MONEY), ("attendance", L),
        ("capacity_pct", T.DecimalType(5, 2)), ("loaded_at", TS),
    ),
    "fact_industry_metrics": _schema(
        ("company_key", L), ("time_key", L), ("annual_revenue", MONEY), ("annual_profit", MONEY),
        ("loaded_at", TS),
    ),
    "dim_market_profile": _schema(("market_key", L), ("region_name", S), ("population", L)),
    "dim_theater_seating": _schema(("theater_key", L), ("daily_seats", L), ("screens", I)),
    "fact_screenings": _schema(
        ("screening_key", L), ("theater_key", L), ("movie_key", L), ("time_key", L), ("screen_no", I),
        ("admissions", L), ("loaded_at", TS),
    ),
}

# Tables that only some reports read; a warehouse may lack them.
OPTIONAL_TABLES = ["dim_market_profile", "dim_theater_seating", "fact_screenings"]
TABLES = [t for t in SCHEMAS if t not in OPTIONAL_TABLES]
DIMENSIONS = [t for t in TABLES if t.startswith("dim_")]
FACTS = [t for t in TABLES if t.startswith("fact_")]

# Dimensions whose size is fixed by design (one row per calendar day of
# 2015-2026; a closed list of markets): always safe to broadcast.
FIXED_SIZE = {"dim_time", "dim_market", "dim_market_profile"}

# Grain (identifying keys) of each fact table.
FACT_GRAIN = {
    "fact_movie_performance": ["movie_key", "time_key", "market_key"],
    "fact_theater_operations": ["theater_key", "time_key"],
    "fact_industry_metrics": ["company_key", "time_key"],
}

# Foreign keys: fact -> [(key column, dimension)].
FACT_REFERENCES = {
    "fact_movie_performance": [("movie_key", "dim_movie"), ("market_key", "dim_market"), ("time_key", "dim_time")],
    "fact_theater_operations": [("theater_key", "dim_theater"), ("time_key", "dim_time")],
    "fact_industry_metrics": [("company_key", "dim_company"), ("time_key", "dim_time")],
}

# Dimension columns to bring into a join: names or expressions on the dimension.
Cols = tuple["str | Column", ...]

# Session setting: most rows a growing dimension may have to be broadcast.
BROADCAST_ROWS_CONF = "marquee.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it in an incompatible type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(found, _INTEGRAL)
    if isinstance(declared, T.IntegerType):
        return isinstance(found, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.DecimalType) and isinstance(found, T.DecimalType):
        # Same scale and no more integer digits than declared: lossless.
        return found.scale == declared.scale and found.precision <= declared.precision
    return False


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared types.

    The stored schema (one Parquet footer) is checked first; identical types
    are read straight with the declared schema, lossless widenings are cast.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(f"{field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    if all(found[f.name] == f.dataType for f in declared.fields):
        return spark.read.schema(declared).parquet(path)
    raw = spark.read.parquet(path)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


class Warehouse:
    """Typed access to the star schema under one root folder.

    Tables are read lazily and once per instance.  ``dim()`` returns a
    dimension ready for a join: fixed-size dimensions are broadcast, growing
    ones only after their row count is checked (see ``broadcast_if_small``).
    """

    def __init__(self, spark: SparkSession, root: str, broadcast_max_rows: int | None = None):
        self.spark = spark
        self.root = root
        if broadcast_max_rows is None:
            broadcast_max_rows = int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
        self.broadcast_max_rows = broadcast_max_rows
        self._tables: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def with_tables(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """The same warehouse with other rows for some of its tables."""
        other = Warehouse(self.spark, self.root, self.broadcast_max_rows)
        other._tables, other._small = {**self._tables, **tables}, dict(self._small)
        return other

    def dim(self, name: str, *columns: "str | Column") -> DataFrame:
        """Projected dimension, marked for broadcast when its size allows."""
        df = self.table(name)
        if columns:
            df = df.select(*columns)
        return self.sized(name, df)

    def sized(self, name: str, df: DataFrame) -> DataFrame:
        """Mark ``df`` (derived from dimension ``name``, never larger than
        it) for broadcast when the dimension is fixed-size or checked small."""
        return F.broadcast(df) if self.is_small(name) else df

    def is_small(self, name: str) -> bool:
        """Whether dimension ``name`` is fixed-size or checked small enough
        to broadcast (counted once per instance)."""
        if name in FIXED_SIZE:
            return True
        if name not in self._small:
            _, self._small[name] = broadcast_if_small(self.table(name), self.broadcast_max_rows)
        return self._small[name]

    # -- star joins ---------------------------------------------------------

    def days(self, *columns: "str | Column") -> DataFrame:
        cols = columns or ("full_date", "year")
        return self.dim("dim_time", "time_key", *cols)

    def movie_facts(self, *fact_cols: str, movie: Cols | None = (), market: Cols | None = (),
                    day: Cols = ("full_date", "year"), presum: bool = False) -> DataFrame:
        """``fact_movie_performance`` inner-joined to its dimensions.

        ``movie`` / ``market``: dimension columns to bring; ``None`` skips the
        join (orphan keys then stay in).  Every fact row counts, repeats
        included; rows with a key missing from a joined dimension drop out.

        ``presum``: for callers that only sum ``fact_cols`` (or take min, max
        or distinct counts of the keys and day and market columns).  The
        result then has no ``time_key``, and when ``dim_movie`` is too large
        to broadcast the facts are first summed per movie key, market and day
        columns (combined map-side), so the shuffle join to the movies moves
        one row per group instead of every fact row, and a hit movie's rows
        collapse before they reach a join partition.
        """
        f = self.table("fact_movie_performance").select("movie_key", "time_key", "market_key", *fact_cols)
        f = f.join(self.days(*day), "time_key")
        if market is not None:
            f = f.join(self.dim("dim_market", "market_key", *market), "market_key")
        if movie is None:
            return f.drop("time_key") if presum else f
        movies = self.dim("dim_movie", "movie_key", *movie)
        if presum:
            f = self.presummed(f, "dim_movie", fact_cols)
        return f.join(movies, "movie_key")

    def presummed(self, f: DataFrame, dim: str, sums: tuple[str, ...], counted: tuple[str, ...] = ()) -> DataFrame:
        """Facts ready for a sum-only report joining ``dim`` next.

        ``time_key`` is dropped and each ``counted`` column gets a non-null
        count ``<col>_n``, so callers sum ``sums`` and counts alike.  When
        ``dim`` is too large to broadcast, rows are first summed per distinct
        value of the remaining columns (combined map-side): the shuffle join
        then moves one row per group, and a hot key collapses before it
        reaches a join partition.
        """
        f = f.drop("time_key")
        f = f.select("*", *[F.col(c).isNotNull().cast("long").alias(f"{c}_n") for c in counted])
        if self.is_small(dim):
            return f
        return _summed(f, tuple(sums) + tuple(f"{c}_n" for c in counted))

    def theater_facts(self, *fact_cols: str, theater: Cols = (),
                      day: Cols = ("full_date", "year"), presum: bool = False,
                      counted: tuple[str, ...] = ()) -> DataFrame:
        """``fact_theater_operations`` inner-joined to theater and day
        (``presum``, ``counted``: see :meth:`presummed`)."""
        f = self.table("fact_theater_operations").select("theater_key", "time_key", *fact_cols)
        f = f.join(self.days(*day), "time_key")
        if presum:
            f = self.presummed(f, "dim_theater", fact_cols, counted)
        return f.join(self.dim("dim_theater", "theater_key", *theater), "theater_key")

    def industry_facts(self, *fact_cols: str, company: Cols = (),
                       day: Cols = ("full_date", "year")) -> DataFrame:
        """``fact_industry_metrics`` inner-joined to company and day."""
        f = self.table("fact_industry_metrics").select("company_key", "time_key", *fact_cols)
        f = f.join(self.days(*day), "time_key")
        return f.join(self.dim("dim_company", "company_key", *company), "company_key")


def _summed(df: DataFrame, sums: tuple[str, ...]) -> DataFrame:
    """``df`` summed over ``sums`` per distinct value of all other columns."""
    keys = [c for c in df.columns if c not in sums]
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
