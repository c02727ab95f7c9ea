"""Typing raw rows into the warehouse's loaded form.

These are the load rules every analytic job shares: header rows are dropped, repeated
rows stay, bad text becomes NULL and nothing is range-checked. They accept either the
Parquet column names or the CSV header names through keyword arguments, so the same
rules type the raw tables and the staged CSV tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import normalize_tag
from reelhouse.functions.time import year_of
from reelhouse.functions.parsing import blank_to_null, epoch_to_timestamp, to_float, to_int
from reelhouse.operators.relational import cast_columns, drop_header_rows

RATINGS_COLUMNS = ["user_id", "movie_id", "rating", "rating_time"]
RATINGS_BY_YEAR_COLUMNS = RATINGS_COLUMNS + ["rating_year"]
MOVIES_COLUMNS = ["movie_id", "title", "genres"]


def load_ratings_frame(
    raw: DataFrame,
    user: str = "user_id",
    movie: str = "movie_id",
    rating: str = "rating",
    time: str = "rated_at",
) -> DataFrame:
    """Loaded ratings: ``user_id int, movie_id int, rating float, rating_time timestamp``.

    Rows whose user column is exactly 'userId' are header rows and are dropped.
    """
    return cast_columns(
        drop_header_rows(raw, user, "userId"),
        {
            "user_id": to_int(user),
            "movie_id": to_int(movie),
            "rating": to_float(rating),
            "rating_time": epoch_to_timestamp(time),
        },
    )


def with_rating_year(ratings: DataFrame) -> DataFrame:
    """Add ``rating_year``, the UTC calendar year of ``rating_time`` (NULL for NULL)."""
    return ratings.withColumn("rating_year", year_of("rating_time"))


def load_movies_frame(raw: DataFrame, movie: str = "movie_id", title: str = "title", genres: str = "genres") -> DataFrame:
    """Loaded movies: ``movie_id int, title string, genres string``.

    Rows whose movie column is exactly 'movieId' are header rows and are dropped. Title
    and genres are kept as text, except that empty text becomes NULL.
    """
    return cast_columns(
        drop_header_rows(raw, movie, "movieId"),
        {"movie_id": to_int(movie), "title": blank_to_null(title), "genres": blank_to_null(genres)},
    )


def typed_tags_frame(
    raw: DataFrame,
    user: str = "user_id",
    movie: str = "movie_id",
    tag: str = "tag",
    time: str = "tagged_at",
) -> DataFrame:
    """Every tag row with typed ids and time; the tag's text is kept, empty text is NULL.

    Columns: ``user_id int, movie_id int, tag string, tag_time timestamp``.
    """
    return drop_header_rows(raw, user, "userId").select(
        to_int(user).alias("user_id"),
        to_int(movie).alias("movie_id"),
        blank_to_null(tag).alias("tag"),
        epoch_to_timestamp(time).alias("tag_time"),
    )


def load_tags_frame(raw: DataFrame, **columns: str) -> DataFrame:
    """Typed tags with normalised text; rows whose tag normalises to nothing go."""
    return typed_tags_frame(raw, **columns).withColumn("tag", normalize_tag(F.col("tag"))).where(F.col("tag").isNotNull())


def load_links_frame(raw: DataFrame, movie: str = "movie_id", imdb: str = "imdb_id", tmdb: str = "tmdb_id") -> DataFrame:
    """Links with both numeric ids typed by the integer rule; ``imdb_id`` stays text, for its
    leading zeros."""
    return drop_header_rows(raw, movie, "movieId").select(
        to_int(movie).alias("movie_id"),
        blank_to_null(imdb).alias("imdb_id"),
        to_int(tmdb).alias("tmdb_id"),
    )


# --------------------------------------------------------------------------------------
# The same load rules in portable SQL (DuckDB dialect), over views named after the raw
# tables. Query modules prepend these common table expressions to state their results
# independently of the DataFrame code, and tests compare the two.


def sql_integer_rule(col: str, type_name: str = "INTEGER") -> str:
    """SQL text of the integer rule for column ``col``."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?', 0) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS {type_name}) END)"
    )


def sql_float_rule(col: str) -> str:
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS FLOAT)) THEN TRY_CAST({t} AS FLOAT) END)"
    )


def sql_epoch_rule(col: str) -> str:
    secs = sql_integer_rule(col, "BIGINT")
    return (
        f"(CASE WHEN {secs} BETWEEN -62135596800 AND 253402300799 "
        f"THEN make_timestamp({secs} * 1000000) END)"
    )


def sql_round_half_up(total: str, count: str) -> str:
    """Exact half-up rounding to 2 places of ``total / count`` for quarter-step values."""
    return (
        f"(CASE WHEN {count} > 0 THEN sign({total}) * "
        f"floor((200 * abs({total}) + {count}) / (2 * {count})) / 100 END)"
    )


LOADED_RATINGS_SQL = f"""lr AS (
  SELECT {sql_integer_rule('user_id')} AS user_id,
         {sql_integer_rule('movie_id')} AS movie_id,
         {sql_float_rule('rating')} AS rating,
         {sql_epoch_rule('rated_at')} AS rating_time
  FROM ratings_raw WHERE user_id IS DISTINCT FROM 'userId')"""

LOADED_LATE_RATINGS_SQL = LOADED_RATINGS_SQL.replace("lr AS", "ll AS").replace("ratings_raw", "ratings_late")

LOADED_MOVIES_SQL = f"""lm AS (
  SELECT {sql_integer_rule('movie_id')} AS movie_id,
         nullif(title, '') AS title,
         nullif(genres, '') AS genres
  FROM movies_raw WHERE movie_id IS DISTINCT FROM 'movieId')"""

TYPED_TAGS_SQL = f"""
SELECT {sql_integer_rule('user_id')} AS user_id, {sql_integer_rule('movie_id')} AS movie_id,
       nullif(tag, '') AS tag, {sql_epoch_rule('tagged_at')} AS tag_time
FROM tags_raw WHERE user_id IS DISTINCT FROM 'userId'"""

TYPED_LINKS_SQL = f"""
SELECT {sql_integer_rule('movie_id')} AS movie_id, nullif(imdb_id, '') AS imdb_id,
       {sql_integer_rule('tmdb_id')} AS tmdb_id
FROM links_raw WHERE movie_id IS DISTINCT FROM 'movieId'"""

GENRE_TOKENS_SQL = """mg AS (
  SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre
  FROM lm WHERE genres IS NOT NULL)"""
