"""Ratings in the order of time: sittings, the rating before a tag, and ratings of any past day.

A user may hold a third of all rows, so a timeline is cut into days, each of which is ordered in a task of
its own. What a day has to know of those before it is first reduced to one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelhouse.plans.loading import LOADED_LATE_RATINGS_SQL, LOADED_RATINGS_SQL, RATINGS_COLUMNS, TYPED_TAGS_SQL
from reelhouse.plans.warehouse import PAIR_KEY, Warehouse
from reelhouse.sources.catalog import bucket_count, table_location, write_bucketed

DAY = 24 * 60 * 60
IDLE_MINUTES = 30


def rating_sessions(ratings: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Each user's sittings: ratings with less than ``idle_minutes`` between one and the next.

    Returns ``user_id, session_start, session_end, num_ratings`` (rows) and ``num_movies`` (distinct
    ids). Rows without a user or a time don't count. A sitting may run over any number of days.
    """
    seconds = F.unix_timestamp("rating_time").alias("at")
    rows = ratings.where("user_id IS NOT NULL AND rating_time IS NOT NULL").groupBy("user_id", seconds, "movie_id").agg(F.count("*").alias("n"))
    rows = rows.withColumn("day", F.floor(F.col("at") / DAY))

    def opened(at: str, before: str, order: WindowSpec) -> Column:
        """The newest time up to a row at which a sitting began."""
        return F.max(F.when(F.col(before).isNull() | (F.col(at) - F.col(before) >= idle_minutes * 60), F.col(at))).over(order)

    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    parts = (
        rows.withColumn("before", F.lag("at").over(in_day))
        .withColumn("first", opened("at", "before", in_day))
        .groupBy("user_id", "day", "first")
        .agg(F.max("at").alias("last"), F.sum("n").alias("n"), F.collect_set("movie_id").alias("movies"))
    )
    # A sitting over midnight is in parts, one per day.
    of_user = Window.partitionBy("user_id").orderBy("first")
    return (
        parts.withColumn("before", F.lag("last").over(of_user))
        .withColumn("start", opened("first", "before", of_user))
        .groupBy("user_id", F.timestamp_seconds("start").alias("session_start"))
        .agg(
            F.timestamp_seconds(F.max("last")).alias("session_end"),
            F.sum("n").alias("num_ratings"),
            F.size(F.array_distinct(F.flatten(F.collect_list("movies")))).cast("long").alias("num_movies"),
        )
    )


def rating_before_tag(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every tag row with the user's last rating of that movie before it.

    Adds ``rating, rating_time`` to the columns of ``tags``; both are NULL without such a rating. One in the
    same second isn't earlier. Of several at one time the greatest counts.
    """
    key, whole = ["user_id", "movie_id"], "user_id IS NOT NULL AND movie_id IS NOT NULL AND tag_time IS NOT NULL"
    placed = tags.where(whole)
    # Only the tagged pairs are held in memory; ratings pass by them unsorted, so none are spilled.
    tagged = placed.select(*key).distinct().hint("shuffle_hash")
    rated = ratings.where("rating IS NOT NULL AND rating_time IS NOT NULL").join(tagged, key, "left_semi")
    rated = rated.groupBy(*key, "rating_time").agg(F.max("rating").alias("rating"))
    given = F.struct("rating_time", "rating")
    events = placed.select(*key, F.struct("tag", "tag_time").alias("tagged"), F.lit(None).alias("given"), F.unix_timestamp("tag_time").alias("at"))
    events = events.unionAll(rated.select(*key, F.lit(None), given, F.unix_timestamp("rating_time")))
    events = events.withColumn("day", F.floor(F.col("at") / DAY))

    earlier_days = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*key, "day").agg(F.max("given").alias("newest"))
    days = days.select(*key, "day", F.max("newest").over(earlier_days).alias("carried"))
    earlier_today = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        events.withColumn("last", F.max("given").over(earlier_today))
        .where("tagged IS NOT NULL")
        .join(days, [*key, "day"])
        .withColumn("last", F.coalesce("last", "carried"))
        .select(*key, "tagged.tag", "tagged.tag_time", "last.rating", "last.rating_time")
    )
    none = tags.where(f"NOT ({whole})").select(*key, "tag", "tag_time", F.lit(None).cast("float"), F.lit(None).cast("timestamp"))
    return found.unionAll(none)


# ---------------------------------------------------------------------- history

HISTORY = "rating_history"


def extend_history(wh: Warehouse, ratings: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add ratings to the stored history and return it, each row with the time in which it was current.

    The history is the view ``rating_history`` over stored rows in buckets by user and movie. A row that comes
    late ends the span of the rating before it, as spans are read off the stored times bucket by
    bucket; no stored row is rewritten. A row added again changes nothing, so a run that stopped can be
    repeated.
    """
    spark, rows = wh.spark, wh.name(f"{HISTORY}_rows")
    stored = spark.catalog.tableExists(rows)
    buckets = bucket_count(spark, rows) if stored else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = ratings.where("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_time IS NOT NULL")
    # Once dealt into buckets, the ratings of a moment are together as well, so rows move only once.
    dated = dated.repartition(buckets, *PAIR_KEY).groupBy(*PAIR_KEY, "rating_time").agg(F.max("rating").alias("rating"))
    path = table_location(spark, rows) if stored else wh.path(f"{HISTORY}_rows")
    write_bucketed(dated.select(*RATINGS_COLUMNS), rows, path, PAIR_KEY, buckets, mode="append" if stored else "overwrite", rebalance=False)
    spark.sql(
        f"CREATE OR REPLACE VIEW {wh.name(HISTORY)} AS SELECT user_id, movie_id, rating, valid_from, "
        "lead(valid_from) OVER (PARTITION BY user_id, movie_id ORDER BY valid_from) AS valid_to "
        f"FROM (SELECT user_id, movie_id, rating_time AS valid_from, max(rating) AS rating FROM {rows} GROUP BY user_id, movie_id, rating_time)"
    )
    return wh.table(HISTORY)


def current_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ratings that were current at ``moment``: at most one per user and movie."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# --------------------------------------------------------------------------------------
# The same results in portable SQL over the raw tables (DuckDB dialect).

RATING_SESSIONS_SQL = f"WITH {LOADED_RATINGS_SQL}," + """
gaps AS (
  SELECT *, rating_time - lag(rating_time) OVER (PARTITION BY user_id ORDER BY rating_time) AS gap
  FROM lr WHERE user_id IS NOT NULL AND rating_time IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap >= INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY rating_time) AS session
  FROM gaps)
SELECT user_id, min(rating_time) AS session_start, max(rating_time) AS session_end,
       count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies
FROM numbered GROUP BY user_id, session"""

RATING_BEFORE_TAG_SQL = f"WITH {LOADED_RATINGS_SQL}, typed_tags AS ({TYPED_TAGS_SQL})," + """
rated AS (
  SELECT user_id, movie_id, rating_time, max(rating) AS rating FROM lr
  WHERE rating IS NOT NULL AND rating_time IS NOT NULL GROUP BY ALL)
SELECT t.user_id, t.movie_id, t.tag, t.tag_time, r.rating, r.rating_time
FROM typed_tags t ASOF LEFT JOIN rated r
ON t.user_id = r.user_id AND t.movie_id = r.movie_id AND t.tag_time > r.rating_time"""

RATING_HISTORY_SQL = f"WITH {LOADED_RATINGS_SQL}, {LOADED_LATE_RATINGS_SQL}" + """
SELECT user_id, movie_id, max(rating) AS rating, rating_time AS valid_from,
       lead(rating_time) OVER (PARTITION BY user_id, movie_id ORDER BY rating_time) AS valid_to
FROM (SELECT * FROM lr UNION ALL SELECT * FROM ll)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_time IS NOT NULL
GROUP BY user_id, movie_id, rating_time"""
