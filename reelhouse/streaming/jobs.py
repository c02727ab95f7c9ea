"""Runnable streaming jobs over a folder of raw tables.

Each job streams ``ratings_raw`` and then ``ratings_late`` (or ``tags_raw``) from
``<folder>``, into a fresh sink under the session's
shared folder, waits until the stream has caught up and returns the sink's final
contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import round_half_up
from reelhouse.plans import analytics
from reelhouse.plans import warehouse
from reelhouse.plans.loading import load_movies_frame, load_ratings_frame
from reelhouse.session import database_name, run_dir, utc_session
from reelhouse.sources.catalog import create_database
from reelhouse.sources.raw import read_raw
from reelhouse.streaming import ratings as streams
from reelhouse.streaming.ratings import Changelog


def deliveries(folder: str, tables: list[str]) -> str:
    """Glob naming the given raw tables of a folder (a file stream needs a pattern or
    a directory, not a single file)."""
    return f"{folder.rstrip('/')}/{{{','.join(tables)}}}.parquet"


def rating_deliveries(folder: str) -> str:
    """Glob naming both rating deliveries of a raw-table folder."""
    return deliveries(folder, ["ratings_raw", "ratings_late"])


def _mean(total: str = "rating_sum", count: str = "rating_cnt"):
    return F.try_divide(F.col(total), F.col(count).cast("double"))


def _run(spark: SparkSession, job: str) -> str:
    utc_session(spark)
    return run_dir(spark, f"streams/{job}")


def _table(spark: SparkSession, name: str) -> str:
    """A table name in a new database of its own."""
    db = database_name("streams")
    create_database(spark, db, run_dir(spark, "streams/_db"))
    return f"{db}.{name}"


def stream_load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both rating deliveries, typed, into an append-only ORC table."""
    root, table = _run(spark, "load"), _table(spark, "ratings")
    streams.stream_typed_ratings(spark, rating_deliveries(folder), f"{root}/ratings", f"{root}/_checkpoint", table=table)
    return spark.table(table)


def stream_ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both rating deliveries into year partitions, appending late rows."""
    root, table = _run(spark, "by_year"), _table(spark, "ratings_partitioned")
    streams.stream_ratings_into_years(
        spark, rating_deliveries(folder), f"{root}/ratings", f"{root}/_checkpoint", table=table
    )
    return spark.table(table).select(
        "user_id", "movie_id", "rating", "rating_time", "rating_year"
    )


def stream_warehouse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per year of both ratings tables after the late delivery has streamed into them."""
    root = _run(spark, "warehouse")
    wh = warehouse.Warehouse.open(spark, f"{root}/tables", database_name("streams"))
    warehouse.load_ratings(wh, load_ratings_frame(read_raw(spark, folder, "ratings_raw")))
    warehouse.load_ratings_by_year(wh, wh.table("ratings_analytics"))
    tables = [wh.name("ratings_analytics"), wh.name("ratings_partitioned")]
    streams.stream_into_warehouse(spark, deliveries(folder, ["ratings_late"]), *tables, f"{root}/_checkpoint")
    return streams.rows_per_year(spark, *tables)


def stream_yearly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Keep per-year count and rounded mean current as ratings stream in."""
    root = _run(spark, "yearly")
    log = Changelog(f"{root}/changes")
    streams.stream_ratings_per_year(spark, rating_deliveries(folder), log, f"{root}/_checkpoint")
    current = log.latest(spark, ["rating_year"])
    return current.select(
        "rating_year", F.col("row_cnt").alias("total_ratings"), round_half_up(_mean()).alias("global_avg")
    ).orderBy(F.col("rating_year").asc_nulls_last())


def stream_monthly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep per-month count and mean current, however late rows arrive."""
    root = _run(spark, "monthly")
    log = Changelog(f"{root}/changes")
    streams.stream_ratings_per_month(spark, rating_deliveries(folder), log, f"{root}/_checkpoint")
    current = log.latest(spark, ["window_start"])
    return current.select("window_start", F.col("row_cnt").alias("num_ratings"), _mean().alias("avg_rating")).orderBy(
        "window_start"
    )


def stream_movie_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep per-movie rows, rows with a user and mean current."""
    root = _run(spark, "per_movie")
    log = Changelog(f"{root}/changes")
    streams.stream_ratings_per_movie(spark, rating_deliveries(folder), log, f"{root}/_checkpoint")
    current = log.latest(spark, ["movie_id"])
    return current.select(
        "movie_id", F.col("row_cnt").alias("num_rows"), F.col("user_cnt").alias("num_ratings"), _mean().alias("avg_rating")
    )


def stream_top_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie sums are kept current by the stream; titles are ranked on read."""
    root = _run(spark, "top_titles")
    log = Changelog(f"{root}/changes")
    streams.stream_ratings_per_movie(spark, rating_deliveries(folder), log, f"{root}/_checkpoint")
    movies = load_movies_frame(read_raw(spark, folder, "movies_raw"))
    summary = analytics.titles_from_movie_sums(log.latest(spark, ["movie_id"]), movies)
    return analytics.rank_titles(summary)


def stream_quarantine_bad_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Route streamed raw ratings to the clean table or, with a reason, to quarantine."""
    root = _run(spark, "quarantine")
    streams.stream_quarantine(
        spark, rating_deliveries(folder), f"{root}/clean", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    return streams.read_batches(spark, f"{root}/quarantine")


def stream_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep per-tag uses, distinct movies and distinct users current as tags stream in."""
    root = _run(spark, "tags")
    streams.stream_tag_usage(spark, deliveries(folder, ["tags_raw"]), f"{root}/state", f"{root}/_checkpoint")
    return streams.current_tag_usage(spark, f"{root}/state")


def stream_tags_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed tags joined to the ratings that their movie got on the same day."""
    root = _run(spark, "tags_beside_ratings")
    streams.stream_tags_beside_ratings(spark, deliveries(folder, ["tags_raw"]), deliveries(folder, ["ratings_raw"]), root, f"{root}/_checkpoint")
    return streams.tags_with_ratings(spark, root)
