"""Loading and auditing the warehouse: typed load with checks, orphan keys,
repeated rows, restatements, late arrivals, and cleaned dimension
attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import blank_to, clean_name
from marquee.operators.components import connected_components
from marquee.sources.storage import new_path, publish
from marquee.sources.warehouse import (
    FACT_GRAIN,
    FACT_REFERENCES,
    FACTS,
    TABLES,
    SchemaMismatch,
    Warehouse,
    read_table,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_summary(df: DataFrame, name: str) -> DataFrame:
    """One row: row count, distinct rows (nulls equal), rows with a null key.

    A single pass: rows are grouped on every column (the distinct rows, with
    their copy counts and combined map-side), then the groups are summed."""
    keys = [c for c in df.columns if c.endswith("_key")]
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]) if keys else F.lit(False)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_row_count"),
        F.coalesce(F.sum(F.when(null_key, F.col("copies"))), F.lit(0)).cast("long").alias("key_null_rows"),
    ).select(F.lit(name).alias("table_name"), "row_count", "distinct_row_count", "key_null_rows")


def star_schema_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the eight tables with their declared schema, publish each typed
    table under ``out`` (a new folder by default) and return the load
    summary, also published.  A table with a missing or mistyped column is
    not published; the load then fails naming it, after the others."""
    out = out or new_path(spark, "star-load")
    summaries, failed = [], []
    for name in TABLES:
        try:
            typed = read_table(spark, root, name)
        except SchemaMismatch as e:
            failed.append(str(e))
            continue
        written = publish(typed, f"{out}/{name}")
        summaries.append(load_summary(written, name))
    summary = publish(_union(summaries).coalesce(1), f"{out}/_load_summary") if summaries else None
    if failed:
        raise SchemaMismatch("; ".join(failed))
    return summary


def fact_key_integrity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orphan rows and keys per fact-to-dimension reference.

    Each fact is scanned once: it is left-joined to the key sets of its
    dimensions (broadcast when checked small) and every row with at least one
    missing key is written once to the quarantine table with the fact's name
    and its failing key columns.  Orphan counts are then taken from the
    quarantine; fact row counts from the Parquet metadata.
    """
    wh = Warehouse(spark, root)
    out = out or new_path(spark, "key-integrity")
    quarantined = []
    for fact, refs in FACT_REFERENCES.items():
        f = wh.table(fact)
        for key, dim in refs:
            f = f.join(wh.dim(dim, F.col(key).alias(key)).select(key, F.lit(True).alias(f"_has_{key}")), key, "left")
        failing = F.filter(F.array(*[F.when(F.col(f"_has_{k}").isNull(), F.lit(k)) for k, _ in refs]),
                           lambda x: x.isNotNull())
        row = F.to_json(F.struct(*[F.col(c) for c in wh.table(fact).columns]))
        keys = F.create_map(*[x for k, _ in refs for x in (F.lit(k), F.col(k))])
        q = f.select(F.lit(fact).alias("fact_table"), failing.alias("failing_keys"), keys.alias("keys"),
                     row.alias("record")).filter(F.size("failing_keys") > 0)
        quarantined.append(q)
    quarantine = publish(_union(quarantined), f"{out}/quarantine")
    counts = []
    for fact, refs in FACT_REFERENCES.items():
        total = wh.table(fact).count()
        for key, _ in refs:
            q = quarantine.filter((F.col("fact_table") == fact) & F.array_contains("failing_keys", key))
            counts.append(q.agg(
                F.lit(fact).alias("fact_table"), F.lit(key).alias("key_column"),
                F.lit(total).cast("long").alias("fact_rows"),
                F.count(F.lit(1)).alias("orphan_rows"),
                F.countDistinct(F.col("keys")[key]).alias("orphan_keys"),
            ))
    return publish(_union(counts).coalesce(1), f"{out}/counts")


def fact_repeat_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows and grain-key collisions in each fact table."""
    wh = Warehouse(spark, root)
    rows = []
    for fact in FACTS:
        f = wh.table(fact)
        # Distinct rows with their copy counts, then grain keys with their row
        # and distinct-row counts: every distinct row lies within one grain key.
        copies = f.groupBy(*f.columns).agg(F.count(F.lit(1)).alias("copies"))
        grain = copies.groupBy(*FACT_GRAIN[fact]).agg(
            F.sum("copies").alias("n"), F.count(F.lit(1)).alias("d"))
        rows.append(grain.agg(
            F.sum("n").alias("row_count"),
            F.sum("d").alias("distinct_rows"),
            F.count(F.lit(1)).alias("grain_keys"),
            F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("shared_grain_rows"),
        ).select(
            F.lit(fact).alias("table_name"),
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
            (F.coalesce("row_count", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long")
            .alias("extra_copies"),
            "grain_keys",
            F.coalesce("shared_grain_rows", F.lit(0)).cast("long").alias("shared_grain_rows"),
        ))
    return _union(rows)


def movie_fact_distinct_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The movie performance fact with exact repeats collapsed and a copy
    count, published as a table (restated rows stay separate)."""
    f = Warehouse(spark, root).table("fact_movie_performance")
    collapsed = f.groupBy(*f.columns).agg(F.count(F.lit(1)).alias("copies"))
    return publish(collapsed, out or new_path(spark, "movie-fact-distinct"))


def fact_triple_fanout(spark: SparkSession, root: str) -> DataFrame:
    """(movie, day, market) keys carried by several fact rows and the sums a
    self-join on that key would give (sum times row count)."""
    f = Warehouse(spark, root).table("fact_movie_performance")
    g = f.groupBy("movie_key", "time_key", "market_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("box_office_rev").cast("decimal(38,2)").alias("revenue"),
        F.sum("tickets_sold").alias("tickets"),
    ).filter(F.col("row_count") > 1)
    return g.select(
        "movie_key", "time_key", "market_key", "row_count", "revenue",
        (F.col("revenue") * F.col("row_count")).cast("decimal(38,2)").alias("inflated_revenue"),
        "tickets",
        (F.col("tickets") * F.col("row_count")).alias("inflated_tickets"),
    )


def late_arrival_profile(spark: SparkSession, root: str, threshold_days: int = 30) -> DataFrame:
    """Rows, late rows and the longest delay per fact table and event year.
    The delay in whole days from the event day's midnight, rounded down, is
    the calendar-day difference of arrival and event."""
    wh = Warehouse(spark, root)
    frames = []
    for fact in FACTS:
        f = wh.table(fact).select("time_key", "loaded_at").join(wh.days("full_date", "year"), "time_key")
        delay = F.datediff(F.to_date("loaded_at"), F.col("full_date"))
        frames.append(f.groupBy("year").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(delay > threshold_days, 1)).alias("late_rows"),
            F.max(delay).cast("long").alias("max_delay_days"),
        ).select(F.lit(fact).alias("table_name"), "year", "row_count", "late_rows", "max_delay_days"))
    return _union(frames)


def movie_attributes_clean(spark: SparkSession, root: str) -> DataFrame:
    """Report-ready movie attributes: word-capitalised title, rating and
    type with defaults for blanks."""
    m = Warehouse(spark, root).table("dim_movie")
    return m.select("movie_key", clean_name("movie_title").alias("title"),
                    blank_to("content_rating", "Unrated").alias("rating"),
                    blank_to("content_type", "Unknown").alias("content_type"))


def theater_city_clean(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned city spelling per theater, whether it has one, and
    whether it moved (current location differs from the city)."""
    t = Warehouse(spark, root).table("dim_theater")
    city, current = clean_name("location_city"), clean_name("current_location_name")
    moved = F.when(F.col("location_city").isNotNull() & F.col("current_location_name").isNotNull(), city != current)
    return t.select("theater_key", city.alias("city"), F.col("location_city").isNotNull().alias("has_city"),
                    moved.alias("moved"))


def movie_title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned titles shared by several movies, with spellings and release
    years among them."""
    m = Warehouse(spark, root).table("dim_movie")
    g = m.groupBy(clean_name("movie_title").alias("title")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.countDistinct("movie_title").alias("spellings"),
        F.countDistinct("year").alias("release_years"),
    )
    return g.filter(F.col("movies") >= 2)


def theater_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Theater records that are the same venue: linked by an equal
    non-empty source id (trimmed, upper-cased) or by equal name and address
    (trimmed, lower-cased, both present), transitively."""
    t = Warehouse(spark, root).table("dim_theater")
    sid = F.upper(F.trim("theater_source_id"))
    by_id = t.filter(F.length(sid) > 0).select("theater_key", F.concat(F.lit("id:"), sid).alias("group"))
    name, address = F.lower(F.trim("theater_name")), F.lower(F.trim("address"))
    by_place = t.filter(F.col("theater_name").isNotNull() & F.col("address").isNotNull()).select(
        "theater_key", F.to_json(F.array(F.lit("place"), name, address)).alias("group")
    )
    comp = connected_components(t.select("theater_key"), by_id.unionByName(by_place), node="theater_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select("theater_key", F.col("component").alias("group_key"), "group_size")
