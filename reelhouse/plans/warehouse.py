"""The ratings warehouse: land, stage, load, reload, merge and collect statistics.

Tables live in one catalog database and at fixed locations under a warehouse root:

===================== ==================================================================
``movies``            typed catalogue, plain ORC
``movies_bucketed``   the same rows, 8 hash buckets on movie_id, sorted within buckets
``ratings_analytics`` typed ratings, 8 hash buckets on movie_id, Snappy ORC
``ratings_partitioned`` typed ratings plus ``rating_year``, one folder per year
``*_raw``             external all-text CSV tables over the landed exports
===================== ==================================================================

Every load is an overwrite of its table's location, so running a step again, or
resuming a build that stopped in the middle of a write, leaves exactly the rows of one
clean run and no stray files. The build records each finished step in a small log
table, and a resumed build skips the steps already done.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from reelhouse.operators.relational import shuffle_join
from reelhouse.plans import quality
from reelhouse.plans.loading import (
    LOADED_LATE_RATINGS_SQL,
    LOADED_MOVIES_SQL,
    LOADED_RATINGS_SQL,
    MOVIES_COLUMNS,
    RATINGS_BY_YEAR_COLUMNS,
    RATINGS_COLUMNS,
    load_movies_frame,
    load_ratings_frame,
    with_rating_year,
)
from reelhouse.session import run_id, table_path, utc_session
from reelhouse.sources.catalog import (
    bucket_count,
    compute_one_partition_stats,
    compute_partition_stats,
    compute_table_stats,
    create_database,
    overwrite_partitions,
    read_if_written,
    recorded_partition_stats,
    recorded_table_stats,
    register_external,
    scan_table,
    table_location,
    write_bucketed,
    write_partitioned,
    write_sorted_buckets,
    write_table,
)
from reelhouse.sources.csv import land_csv, scan_csv
from reelhouse.sources.raw import CSV_HEADERS, DATASETS

BUCKETS = 8
WAREHOUSE_TABLES = ["movies", "movies_bucketed", "ratings_analytics", "ratings_partitioned"]
STAGED_TABLES = ["movies_raw", "ratings_raw", "tags_raw", "links_raw"]
COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables are stored under ``root``."""

    spark: SparkSession
    db: str
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, db: str) -> "Warehouse":
        utc_session(spark)
        create_database(spark, db, f"{root.rstrip('/')}/_db")
        return cls(spark, db, root.rstrip("/"))

    def name(self, table: str) -> str:
        return f"{self.db}.{table}"

    def path(self, table: str) -> str:
        return table_path(self.root, table)

    def landing(self, dataset: str) -> str:
        return table_path(self.root, f"landing/{dataset}")

    def table(self, table: str, columns: list[str] | None = None) -> DataFrame:
        return scan_table(self.spark, self.name(table), columns)


# ---------------------------------------------------------------- land and stage


def land_raw_exports(wh: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Land each raw export (keyed by dataset: movies, ratings, tags, links) as header CSV
    in its own directory, replacing earlier copies. Returns (dataset, rows_written)."""
    written = []
    for dataset, df in raw.items():
        written.append((dataset, land_csv(df, wh.landing(dataset), CSV_HEADERS[dataset])))
    schema = StructType([StructField("dataset", StringType()), StructField("rows_written", LongType())])
    return wh.spark.createDataFrame(written, schema)


def stage_raw_tables(wh: Warehouse, datasets: list[str] | None = None) -> DataFrame:
    """Register the landed directories as external all-text tables; (table_name, row_count).

    The counts come from full scans of the staged tables, combined into one job.
    """
    counts = []
    for dataset in datasets or list(DATASETS):
        staged = DATASETS[dataset][1]
        register_external(wh.spark, wh.name(staged), wh.landing(dataset), CSV_HEADERS[dataset])
        counts.append(wh.table(staged).agg(F.lit(staged).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def scan_landed(wh: Warehouse, dataset: str, columns: list[str]) -> DataFrame:
    """Read a landed dataset back as text columns named ``columns``."""
    return scan_csv(wh.spark, wh.landing(dataset), columns)


# ------------------------------------------------------------------------ loads


def load_movies(wh: Warehouse, movies: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Replace ``movies`` and ``movies_bucketed`` with the typed catalogue rows."""
    movies = movies.select(*MOVIES_COLUMNS)
    write_table(movies, wh.name("movies"), wh.path("movies"))
    write_sorted_buckets(
        wh.table("movies").select(*MOVIES_COLUMNS),
        wh.name("movies_bucketed"),
        wh.path("movies_bucketed"),
        "movie_id",
        ["movie_id"],
        buckets,
    )
    return wh.table("movies")


def load_table(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Replace a plain columnar table with ``rows``."""
    write_table(rows, wh.name(table), wh.path(table))
    return wh.table(table)


def load_ratings(wh: Warehouse, ratings: DataFrame, buckets: int = BUCKETS, record_stats: bool = True) -> DataFrame:
    """Replace ``ratings_analytics`` (Snappy ORC, hash buckets on movie_id) and record
    its row count (unless a later statistics step will)."""
    write_bucketed(ratings.select(*RATINGS_COLUMNS), wh.name("ratings_analytics"), wh.path("ratings_analytics"), "movie_id", buckets)
    if record_stats:
        compute_table_stats(wh.spark, wh.name("ratings_analytics"))
    return wh.table("ratings_analytics")


def load_ratings_by_year(wh: Warehouse, ratings: DataFrame, record_stats: bool = True) -> DataFrame:
    """Rebuild ``ratings_partitioned`` with one partition per UTC rating year and record
    per-partition row counts (unless a later statistics step will). Partitions of an
    earlier build do not survive."""
    rows = with_rating_year(ratings.select(*RATINGS_COLUMNS)).select(*RATINGS_BY_YEAR_COLUMNS)
    write_partitioned(rows, wh.name("ratings_partitioned"), wh.path("ratings_partitioned"), ["rating_year"])
    if record_stats:
        compute_partition_stats(wh.spark, wh.name("ratings_partitioned"), ["rating_year"])
    return wh.table("ratings_partitioned")


def reload_rating_years(wh: Warehouse, ratings: DataFrame) -> DataFrame:
    """Replace only the year partitions that ``ratings`` has rows for (NULL year too);
    every other partition keeps its rows. Running it twice equals running it once."""
    rows = with_rating_year(ratings.select(*RATINGS_COLUMNS))
    overwrite_partitions(rows, wh.name("ratings_partitioned"))
    for (year,) in rows.select("rating_year").distinct().collect():
        compute_one_partition_stats(wh.spark, wh.name("ratings_partitioned"), "rating_year", year)
    return wh.table("ratings_partitioned")


def append_ratings(wh: Warehouse, ratings: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Append typed ratings to ``ratings_analytics`` with the same bucketing; existing
    files are not rewritten. Updates the recorded row count."""
    write_bucketed(
        ratings.select(*RATINGS_COLUMNS),
        wh.name("ratings_analytics"),
        wh.path("ratings_analytics"),
        "movie_id",
        buckets,
        mode="append",
    )
    compute_table_stats(wh.spark, wh.name("ratings_analytics"))
    return wh.table("ratings_analytics")


def join_bucketed_tables(wh: Warehouse, co_located: bool = False) -> DataFrame:
    """``ratings_analytics`` joined to ``movies_bucketed`` on movie_id; neither table is ever
    copied whole to every task.

    By default both tables are read by location, which splits their files freely, and are
    shuffled by movie_id. A task holds its part of the movies and lets the ratings pass, so its memory
    does not grow with them; adaptive execution splits the partition of a movie that holds
    many of the ratings. With ``co_located`` bucket i of ratings meets bucket i of
    movies by sort-merge without a shuffle, in as many tasks as there are buckets and without a way to
    split one: choose it for tables with enough buckets and no dominant movie.
    """
    spark = wh.spark
    columns = ["user_id", "movie_id", "rating", "rating_time", "title", "genres"]
    if co_located:
        return shuffle_join(wh.table("ratings_analytics"), wh.table("movies_bucketed"), "movie_id").select(*columns)
    ratings = spark.read.orc(table_location(spark, wh.name("ratings_analytics")))
    movies = spark.read.orc(table_location(spark, wh.name("movies_bucketed")))
    return ratings.join(movies.hint("shuffle_hash"), "movie_id").select(*columns)


# ------------------------------------------------------------------- statistics


def table_statistics(wh: Warehouse, tables: list[str] | None = None) -> DataFrame:
    """Compute and record each table's statistics; report (table_name, row_count)."""
    rows = []
    for t in tables or WAREHOUSE_TABLES:
        compute_table_stats(wh.spark, wh.name(t))
        rows.append((t, recorded_table_stats(wh.spark, wh.name(t))[1]))
    return wh.spark.createDataFrame(rows, COUNTS_SCHEMA)


def partition_statistics(wh: Warehouse, table: str = "ratings_partitioned") -> DataFrame:
    """Compute and record per-partition statistics; report (rating_year, row_count)."""
    compute_partition_stats(wh.spark, wh.name(table), ["rating_year"])
    rows = []
    for values, _, count in recorded_partition_stats(wh.spark, wh.name(table)):
        year = values.get("rating_year")
        rows.append((None if year is None else int(year), count))
    schema = StructType([StructField("rating_year", IntegerType()), StructField("row_count", LongType())])
    return wh.spark.createDataFrame(rows, schema)


# ---------------------------------------------------------- current ratings (merge)


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the latest rating_time, then the greatest
    non-NULL rating (NULL loses). Rows missing user, movie or time are left out.

    ``max`` over an ordered struct is an algebraic aggregate, merged map-side, so a pair
    or user with many rows never gathers in one place.
    """
    keyed = ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating_time").isNotNull()
    )
    best = F.max(F.struct("rating_time", F.col("rating").isNotNull().alias("has_rating"), "rating"))
    return keyed.groupBy("user_id", "movie_id").agg(best.alias("b")).select(
        "user_id", "movie_id", "b.rating", "b.rating_time"
    )


PAIR_KEY = ["user_id", "movie_id"]


def bucketed_delivery(updates: DataFrame, buckets: int) -> DataFrame:
    """The latest row per (user, movie) of ``updates``, hash-partitioned on the pair into
    ``buckets`` partitions, the layout of a table bucketed alike.

    Reducing first lets map-side partial aggregation collapse a pair repeated many
    times before any shuffle; the repartition then moves at most one row per pair.
    """
    return latest_per_pair(updates).repartition(buckets, *PAIR_KEY)


def merge_latest_ratings(
    wh: Warehouse, updates: DataFrame, table: str = "current_ratings", buckets: int | None = None
) -> DataFrame:
    """Upsert typed rating rows into the current ratings, one row per (user, movie).

    A merge costs no more than its delivery: the delivery's latest row per pair is appended
    to ``<table>_rows``, bucketed on the pair, and ``table`` is a view that takes the
    latest row of each pair on read, bucket by bucket without a shuffle. Appending a row
    again never changes which one is latest, so a merge that stopped anywhere can simply
    run again. The first merge sets the number of buckets (default: the session's shuffle
    partitions). :func:`compact_latest_ratings` drops outdated rows now and then.
    """
    spark, rows = wh.spark, wh.name(f"{table}_rows")
    if not _define_current(wh, table):
        _log_version(wh, table, _new_version(wh, table), buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        _define_current(wh, table)
    buckets = bucket_count(spark, rows)
    delivery = bucketed_delivery(updates.select(*RATINGS_COLUMNS), buckets).select(*RATINGS_COLUMNS)
    write_bucketed(delivery, rows, table_location(spark, rows), PAIR_KEY, buckets, mode="append", rebalance=False)
    return wh.table(table)


def compact_latest_ratings(wh: Warehouse, table: str = "current_ratings") -> DataFrame:
    """Rewrite the rows behind the current ratings without outdated ones.

    They go to a new version folder. Once it is complete it is logged, and one statement
    points the table at it. Run it while no merge runs.
    """
    _define_current(wh, table)
    path, buckets = _new_version(wh, table), bucket_count(wh.spark, wh.name(f"{table}_rows"))
    written = wh.name(f"{table}_{path.rsplit('/', 1)[1]}")
    write_bucketed(wh.table(table).select(*RATINGS_COLUMNS), written, path, PAIR_KEY, buckets, rebalance=False)
    _log_version(wh, table, path, buckets)
    _define_current(wh, table)
    wh.spark.sql(f"DROP TABLE {written}")
    return wh.table(table)


_VERSION_SCHEMA = "path string, buckets int, finished_at timestamp"


def _new_version(wh: Warehouse, table: str) -> str:
    return f"{wh.path(table)}/v{run_id()}"


def _log_version(wh: Warehouse, table: str, path: str, buckets: int) -> None:
    row = wh.spark.createDataFrame([(path, buckets, dt.datetime.now(dt.timezone.utc))], _VERSION_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(wh.path(f"_{table}_versions"))


def logged_versions(wh: Warehouse, table: str = "current_ratings") -> list[Row]:
    """Finished versions of the current ratings, newest first: one for each compaction."""
    log = read_if_written(wh.spark, wh.path(f"_{table}_versions"), _VERSION_SCHEMA)
    return log.orderBy(F.col("finished_at").desc()).collect() if log else []


def _define_current(wh: Warehouse, table: str) -> bool:
    """Define the current ratings over their newest logged version; False if there is none.

    Also mends a catalog that lost them, or that a stopped compaction left a version behind.
    """
    spark, rows = wh.spark, wh.name(f"{table}_rows")
    versions = logged_versions(wh, table)
    if not versions:
        return False
    newest = versions[0]
    if not spark.catalog.tableExists(rows):
        spark.sql(
            f"CREATE TABLE {rows} (user_id INT, movie_id INT, rating FLOAT, rating_time TIMESTAMP) USING orc "
            f"CLUSTERED BY ({', '.join(PAIR_KEY)}) INTO {newest.buckets} BUCKETS LOCATION '{newest.path}'"
        )
    elif not table_location(spark, rows).endswith(newest.path.rsplit("/", 1)[1]):
        spark.sql(f"ALTER TABLE {rows} SET LOCATION '{newest.path}'")
        spark.catalog.refreshTable(rows)
    spark.sql(
        f"CREATE OR REPLACE VIEW {wh.name(table)} AS SELECT user_id, movie_id, best.rating, best.rating_time FROM ("
        "SELECT user_id, movie_id, max(struct(rating_time, rating IS NOT NULL AS has_rating, rating)) AS best "
        f"FROM {rows} GROUP BY user_id, movie_id)"
    )
    return True


# ----------------------------------------------------------------- quarantine


def quarantine_ratings(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Write clean typed rows to ``ratings_clean`` and bad rows, with their text and
    reason, to ``ratings_quarantine``; return the quarantine table."""
    classified = quality.classify_ratings(raw)
    write_table(quality.clean_ratings(classified), wh.name("ratings_clean"), wh.path("ratings_clean"))
    write_table(quality.quarantined_ratings(classified), wh.name("ratings_quarantine"), wh.path("ratings_quarantine"))
    return wh.table("ratings_quarantine")


# ------------------------------------------------------------------------ build

BUILD_STEPS = [
    "land_raw_csv",
    "stage_raw_tables",
    "load_movies",
    "load_ratings",
    "load_ratings_by_year",
    "table_statistics",
    "partition_statistics",
]
_LOG_SCHEMA = "build_id string, step string, finished_at timestamp"


def _log_path(wh: Warehouse) -> str:
    return wh.path("_build_log")


def finished_steps(wh: Warehouse, build_id: str) -> set[str]:
    """Steps recorded as finished for ``build_id`` (a handful of log rows)."""
    log = read_if_written(wh.spark, _log_path(wh), _LOG_SCHEMA)
    if log is None:
        return set()
    return {r.step for r in log.where(F.col("build_id") == build_id).select("step").distinct().collect()}


def record_step(wh: Warehouse, build_id: str, step: str) -> None:
    """Log a step as finished for ``build_id``."""
    row = wh.spark.createDataFrame([(build_id, step, dt.datetime.now(dt.timezone.utc))], _LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_log_path(wh))


def _step_outputs_present(wh: Warehouse, step: str) -> bool:
    outputs = {
        "stage_raw_tables": STAGED_TABLES,
        "load_movies": ["movies", "movies_bucketed"],
        "load_ratings": ["ratings_analytics"],
        "load_ratings_by_year": ["ratings_partitioned"],
    }.get(step, [])
    return all(wh.spark.catalog.tableExists(wh.name(t)) for t in outputs)


def warehouse_build(
    wh: Warehouse,
    raw: dict[str, DataFrame],
    build_id: str,
    stop_after: str | None = None,
    resume: bool = False,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Run the build in order: land, stage, load movies and ratings (plain, bucketed,
    partitioned), collect table and partition statistics.

    Each step reads the previous step's output: loads read the staged CSV tables, and
    the partitioned load reads the bucketed ratings table instead of typing the CSV a
    second time, and statistics are computed once, by the two statistics steps. With
    ``resume`` the steps already logged for ``build_id`` are skipped as long as their
    tables are still defined. From the first step that has to run, all later ones run too;
    each overwrites its outputs, which also clears files a stopped write left behind. ``stop_after`` ends the run after a step.
    Returns (table_name, row_count) for all eight tables.
    """
    done = finished_steps(wh, build_id) if resume else set()
    for step in BUILD_STEPS:
        if step in done and _step_outputs_present(wh, step):
            continue
        done = set()
        if step == "land_raw_csv":
            land_raw_exports(wh, raw)
        elif step == "stage_raw_tables":
            stage_raw_tables(wh)
        elif step == "load_movies":
            load_movies(wh, load_movies_frame(wh.table("movies_raw"), "movieId"), buckets)
        elif step == "load_ratings":
            staged = wh.table("ratings_raw")
            load_ratings(wh, load_ratings_frame(staged, "userId", "movieId", "rating", "timestamp"), buckets, record_stats=False)
        elif step == "load_ratings_by_year":
            load_ratings_by_year(wh, wh.table("ratings_analytics"), record_stats=False)
        elif step == "table_statistics":
            table_statistics(wh)
        elif step == "partition_statistics":
            partition_statistics(wh)
        record_step(wh, build_id, step)
        if step == stop_after:
            break
    return table_counts(wh)


def table_counts(wh: Warehouse) -> DataFrame:
    """(table_name, row_count) of every warehouse and staged table that exists.

    Loaded tables report their recorded statistics; staged CSV tables are counted.
    """
    rows = []
    for t in WAREHOUSE_TABLES:
        if wh.spark.catalog.tableExists(wh.name(t)):
            rows.append((t, recorded_table_stats(wh.spark, wh.name(t))[1]))
    counts = wh.spark.createDataFrame(rows, COUNTS_SCHEMA)
    for t in STAGED_TABLES:
        if wh.spark.catalog.tableExists(wh.name(t)):
            counts = counts.unionByName(
                wh.table(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            )
    return counts


# --------------------------------------------------------------------------------------
# What the warehouse tables hold, in portable SQL over the raw tables (DuckDB dialect).

_WITH_LR = f"WITH {LOADED_RATINGS_SQL}\n"
_WITH_LR_LL = f"WITH {LOADED_RATINGS_SQL},\n{LOADED_LATE_RATINGS_SQL}\n"

LOADED_MOVIES_TABLE_SQL = f"WITH {LOADED_MOVIES_SQL}\nSELECT movie_id, title, genres FROM lm"

LOADED_RATINGS_TABLE_SQL = _WITH_LR + "SELECT user_id, movie_id, rating, rating_time FROM lr"

RATINGS_BY_YEAR_TABLE_SQL = _WITH_LR + (
    "SELECT user_id, movie_id, rating, rating_time, year(rating_time)::INTEGER AS rating_year FROM lr"
)

APPENDED_RATINGS_TABLE_SQL = _WITH_LR_LL + """
SELECT user_id, movie_id, rating, rating_time FROM lr
UNION ALL SELECT user_id, movie_id, rating, rating_time FROM ll"""

RELOADED_RATINGS_BY_YEAR_SQL = _WITH_LR_LL + """
SELECT user_id, movie_id, rating, rating_time, year(rating_time)::INTEGER AS rating_year FROM lr
WHERE NOT EXISTS (SELECT 1 FROM ll WHERE year(ll.rating_time) IS NOT DISTINCT FROM year(lr.rating_time))
UNION ALL
SELECT user_id, movie_id, rating, rating_time, year(rating_time)::INTEGER AS rating_year FROM ll"""

LATEST_RATINGS_SQL = _WITH_LR_LL + """
SELECT user_id, movie_id, rating, rating_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rating_time DESC, rating DESC NULLS LAST) AS rn
  FROM (SELECT * FROM lr UNION ALL SELECT * FROM ll)
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_time IS NOT NULL)
WHERE rn = 1"""

LANDED_ROW_COUNTS_SQL = """
SELECT 'movies' AS dataset, count(*) AS rows_written FROM movies_raw
UNION ALL SELECT 'ratings', count(*) FROM ratings_raw
UNION ALL SELECT 'tags', count(*) FROM tags_raw
UNION ALL SELECT 'links', count(*) FROM links_raw"""

STAGED_ROW_COUNTS_SQL = """
SELECT 'movies_raw' AS table_name, count(*) AS row_count FROM movies_raw
UNION ALL SELECT 'ratings_raw', count(*) FROM ratings_raw
UNION ALL SELECT 'tags_raw', count(*) FROM tags_raw
UNION ALL SELECT 'links_raw', count(*) FROM links_raw"""

LANDED_RATINGS_TEXT_SQL = """
SELECT nullif(user_id, '') AS user_id, nullif(movie_id, '') AS movie_id,
       nullif(rating, '') AS rating, nullif(rated_at, '') AS rated_at
FROM ratings_raw"""

WAREHOUSE_ROW_COUNTS_SQL = """
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies_raw WHERE movie_id IS DISTINCT FROM 'movieId'
UNION ALL SELECT 'movies_bucketed', count(*) FROM movies_raw WHERE movie_id IS DISTINCT FROM 'movieId'
UNION ALL SELECT 'ratings_analytics', count(*) FROM ratings_raw WHERE user_id IS DISTINCT FROM 'userId'
UNION ALL SELECT 'ratings_partitioned', count(*) FROM ratings_raw WHERE user_id IS DISTINCT FROM 'userId'"""

BUILD_ROW_COUNTS_SQL = WAREHOUSE_ROW_COUNTS_SQL + "\nUNION ALL" + STAGED_ROW_COUNTS_SQL

PARTITION_ROW_COUNTS_SQL = _WITH_LR + """
SELECT year(rating_time)::INTEGER AS rating_year, count(*) AS row_count FROM lr GROUP BY 1"""
