"""Data-quality reports over raw and loaded tables, and tag usage.

Reports are single-pass aggregates (sums of per-row flags), anti-joins over distinct
ids, and grouped counts; none of them needs more than one shuffle of pre-aggregated
rows per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import split_values
from reelhouse.functions.time import year_of
from reelhouse.functions.parsing import blank_to_null, epoch_seconds, is_half_star, to_float, to_int
from reelhouse.operators.multivalued import distinct_genre_pairs
from reelhouse.operators.relational import computed_once, count_by, drop_header_rows
from reelhouse.plans.loading import (
    GENRE_TOKENS_SQL,
    LOADED_MOVIES_SQL,
    LOADED_RATINGS_SQL,
    sql_epoch_rule,
    sql_float_rule,
    sql_integer_rule,
)

# The ways a raw rating row can fail, in the order they are checked.
REJECT_REASONS = ["bad_user_id", "bad_movie_id", "bad_rating", "bad_time"]

_NOT_HEADER_RATINGS = "FROM ratings_raw WHERE user_id IS DISTINCT FROM 'userId'"


def drop_rating_header_rows(raw: DataFrame, user: str = "user_id") -> DataFrame:
    """Raw rating rows without the repeated CSV header rows, all else unchanged."""
    return drop_header_rows(raw, user, "userId")


DROP_HEADER_ROWS_SQL = f"SELECT user_id, movie_id, rating, rated_at {_NOT_HEADER_RATINGS}"


def _flag_sum(cond) -> F.Column:
    return F.count_if(cond)


def ratings_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw ratings column: rows, missing (NULL or empty), unreadable (text the load
    turns into NULL) and out-of-range ratings (readable but not a half star).

    One scan with one partial aggregate; the four columns become four rows afterwards.
    """
    rows = drop_rating_header_rows(raw)
    typed = {
        "user_id": to_int("user_id"),
        "movie_id": to_int("movie_id"),
        "rating": to_float("rating"),
        "rated_at": epoch_seconds("rated_at"),
    }
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name, value in typed.items():
        missing = blank_to_null(name).isNull()
        aggs.append(_flag_sum(missing).alias(f"{name}__missing"))
        aggs.append(_flag_sum(~missing & value.isNull()).alias(f"{name}__unreadable"))
        out = value.isNotNull() & ~is_half_star(value) if name == "rating" else F.lit(False)
        aggs.append(_flag_sum(out).alias(f"{name}__out_of_range"))
    wide = rows.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__missing").alias("missing"),
                    F.col(f"{name}__unreadable").alias("unreadable"),
                    F.col(f"{name}__out_of_range").alias("out_of_range"),
                )
                for name in typed
            ]
        )
    )
    return wide.select("total_rows", per_column.alias("c")).select(
        "c.column_name", "total_rows", "c.missing", "c.unreadable", "c.out_of_range"
    )


def _sql_quality_row(name: str, typed: str, out_of_range: str = "0") -> str:
    return (
        f"SELECT '{name}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE {name} IS NULL OR {name} = '') AS missing, "
        f"count(*) FILTER (WHERE {name} <> '' AND {typed} IS NULL) AS unreadable, "
        f"{out_of_range} AS out_of_range FROM t"
    )


_SQL_HALF_STAR = "(r BETWEEN 0.5 AND 5.0 AND floor(r * 2) = r * 2)"

RATINGS_QUALITY_REPORT_SQL = (
    f"WITH t AS (SELECT *, {sql_float_rule('rating')} AS r {_NOT_HEADER_RATINGS})\n"
    + "\nUNION ALL\n".join(
        [
            _sql_quality_row("user_id", sql_integer_rule("user_id")),
            _sql_quality_row("movie_id", sql_integer_rule("movie_id")),
            _sql_quality_row("rating", "r", f"count(*) FILTER (WHERE r IS NOT NULL AND NOT {_SQL_HALF_STAR})"),
            _sql_quality_row("rated_at", sql_epoch_rule("rated_at")),
        ]
    )
)


def classify_ratings(raw: DataFrame) -> DataFrame:
    """Raw rating rows (headers dropped) with typed columns and the first failed check.

    ``reason`` is NULL for a clean row. A row is bad when its typed user, movie or time
    is NULL, or its rating is NULL or not a half star from 0.5 to 5.0.
    """
    rows = drop_rating_header_rows(raw)
    typed = rows.select(
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        to_int("user_id").alias("t_user_id"),
        to_int("movie_id").alias("t_movie_id"),
        to_float("rating").alias("t_rating"),
        F.timestamp_seconds(epoch_seconds("rated_at")).alias("t_rating_time"),
    )
    reason = (
        F.when(F.col("t_user_id").isNull(), "bad_user_id")
        .when(F.col("t_movie_id").isNull(), "bad_movie_id")
        .when(F.coalesce(is_half_star("t_rating"), F.lit(False)) == F.lit(False), "bad_rating")
        .when(F.col("t_rating_time").isNull(), "bad_time")
    )
    return computed_once(typed).withColumn("reason", reason)


def clean_ratings(classified: DataFrame) -> DataFrame:
    """Typed clean rows of :func:`classify_ratings`."""
    return classified.where(F.col("reason").isNull()).select(
        F.col("t_user_id").alias("user_id"),
        F.col("t_movie_id").alias("movie_id"),
        F.col("t_rating").alias("rating"),
        F.col("t_rating_time").alias("rating_time"),
    )


def quarantined_ratings(classified: DataFrame) -> DataFrame:
    """Bad rows of :func:`classify_ratings` with their original text and reason."""
    return classified.where(F.col("reason").isNotNull()).select("user_id", "movie_id", "rating", "rated_at", "reason")


QUARANTINE_BAD_RATINGS_SQL = f"""WITH t AS (
  SELECT user_id, movie_id, rating, rated_at,
         {sql_integer_rule('user_id')} AS u, {sql_integer_rule('movie_id')} AS m,
         {sql_float_rule('rating')} AS r, {sql_epoch_rule('rated_at')} AS ts
  {_NOT_HEADER_RATINGS})
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN u IS NULL THEN 'bad_user_id' WHEN m IS NULL THEN 'bad_movie_id'
            WHEN NOT coalesce({_SQL_HALF_STAR}, false) THEN 'bad_rating'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM t WHERE u IS NULL OR m IS NULL OR NOT coalesce({_SQL_HALF_STAR}, false) OR ts IS NULL"""


def movies_quality_report(raw: DataFrame) -> DataFrame:
    """One row counting catalogue rows with bad ids, no title, no genres, the no-genre
    marker, and odd genre lists (empty, padded or repeated tokens)."""
    rows = drop_header_rows(raw, "movie_id", "movieId")
    genres = blank_to_null("genres")
    tokens = split_values(genres)
    odd = genres.isNotNull() & (
        F.exists(tokens, lambda t: (t == "") | (t != F.trim(t)))
        | (F.size(F.array_distinct(tokens)) < F.size(tokens))
    )
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _flag_sum(to_int("movie_id").isNull()).alias("bad_id"),
        _flag_sum(blank_to_null("title").isNull()).alias("no_title"),
        _flag_sum(genres.isNull()).alias("no_genres"),
        _flag_sum(F.col("genres") == "(no genres listed)").alias("unlisted"),
        _flag_sum(odd).alias("odd_genres"),
    )


MOVIES_QUALITY_REPORT_SQL = f"""WITH m AS (
  SELECT *, string_split(genres, '|') AS toks FROM movies_raw WHERE movie_id IS DISTINCT FROM 'movieId')
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE {sql_integer_rule('movie_id')} IS NULL) AS bad_id,
       count(*) FILTER (WHERE title IS NULL OR title = '') AS no_title,
       count(*) FILTER (WHERE genres IS NULL OR genres = '') AS no_genres,
       count(*) FILTER (WHERE genres = '(no genres listed)') AS unlisted,
       count(*) FILTER (WHERE genres <> '' AND (
           len(list_filter(toks, lambda t: t = '' OR t <> trim(t))) > 0
           OR len(list_distinct(toks)) < len(toks))) AS odd_genres
FROM m"""


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows per movie id that no catalogue row carries (NULL ids not reported).

    Ratings are counted per id before the anti-join, so the join sees one row per id.
    """
    counts = count_by(ratings.where(F.col("movie_id").isNotNull()), ["movie_id"], "num_ratings")
    known = movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return counts.join(known, "movie_id", "left_anti")


ORPHAN_RATINGS_SQL = f"WITH {LOADED_RATINGS_SQL},\n{LOADED_MOVIES_SQL}\n" + """
SELECT movie_id, count(*) AS num_ratings FROM lr
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM lm WHERE movie_id IS NOT NULL)
GROUP BY movie_id"""


def movies_without_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct catalogue ids that no rating row refers to."""
    catalogue = movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return catalogue.join(rated, "movie_id", "left_anti")


MOVIES_WITHOUT_RATINGS_SQL = f"WITH {LOADED_RATINGS_SQL},\n{LOADED_MOVIES_SQL}\n" + """
SELECT DISTINCT movie_id FROM lm
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM lr WHERE movie_id IS NOT NULL)"""


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Ids found in two or more catalogue rows, with their distinct titles and genres."""
    return (
        movies.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct("title").alias("num_titles"),
            F.count_distinct("genres").alias("num_genres"),
        )
        .where(F.col("num_rows") >= 2)
    )


DUPLICATE_MOVIE_IDS_SQL = f"WITH {LOADED_MOVIES_SQL}\n" + """
SELECT movie_id, count(*) AS num_rows, count(DISTINCT title) AS num_titles, count(DISTINCT genres) AS num_genres
FROM lm WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 2"""


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice (NULL equals NULL), with copies."""
    cols = raw.columns
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


REPEATED_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies FROM ratings_raw
GROUP BY ALL HAVING count(*) >= 2"""


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more rating rows.

    Rows are first counted per (user, movie, rating value), then summed per pair; the
    distinct value count is the number of non-NULL values. Both steps combine map-side,
    without the doubled rows of a mixed distinct aggregation.
    """
    per_value = (
        ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("n"), F.min("rating_time").alias("t0"), F.max("rating_time").alias("t1"))
    )
    return (
        per_value.groupBy("user_id", "movie_id")
        .agg(
            F.sum("n").alias("num_rows"),
            F.count("rating").alias("num_values"),
            F.min("t0").alias("first_time"),
            F.max("t1").alias("last_time"),
        )
        .where(F.col("num_rows") >= 2)
    )


RERATED_PAIRS_SQL = f"WITH {LOADED_RATINGS_SQL}\n" + """
SELECT user_id, movie_id, count(*) AS num_rows, count(DISTINCT rating) AS num_values,
       min(rating_time) AS first_time, max(rating_time) AS last_time
FROM lr WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING count(*) >= 2"""


def movies_missing_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Ids in exactly one of catalogue and links: 'no_link' or 'no_movie'.

    Both id sets are tagged and unioned, then grouped once; no join is needed.
    """
    ids = (
        movies.where(F.col("movie_id").isNotNull()).select("movie_id", F.lit(1).alias("in_movies"), F.lit(0).alias("in_links"))
        .unionByName(links.where(F.col("movie_id").isNotNull()).select("movie_id", F.lit(0).alias("in_movies"), F.lit(1).alias("in_links")))
    )
    sides = ids.groupBy("movie_id").agg(F.max("in_movies").alias("m"), F.max("in_links").alias("l"))
    return sides.where(F.col("m") != F.col("l")).select(
        "movie_id", F.when(F.col("m") == 1, "no_link").otherwise("no_movie").alias("side")
    )


MOVIES_MISSING_LINKS_SQL = f"WITH {LOADED_MOVIES_SQL},\n" + f"""
lk AS (SELECT {sql_integer_rule('movie_id')} AS movie_id FROM links_raw WHERE movie_id IS DISTINCT FROM 'movieId'),
a AS (SELECT DISTINCT movie_id FROM lm WHERE movie_id IS NOT NULL),
b AS (SELECT DISTINCT movie_id FROM lk WHERE movie_id IS NOT NULL)
SELECT movie_id, 'no_link' AS side FROM a WHERE movie_id NOT IN (SELECT movie_id FROM b)
UNION ALL
SELECT movie_id, 'no_movie' AS side FROM b WHERE movie_id NOT IN (SELECT movie_id FROM a)"""


def shared_title_groups(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct ids, with the count and smallest id."""
    return (
        movies.where(F.col("title").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("title")
        .agg(F.count_distinct("movie_id").alias("num_movies"), F.min("movie_id").alias("min_movie_id"))
        .where(F.col("num_movies") >= 2)
    )


SHARED_TITLE_GROUPS_SQL = f"WITH {LOADED_MOVIES_SQL}\n" + """
SELECT title, count(DISTINCT movie_id) AS num_movies, min(movie_id) AS min_movie_id
FROM lm WHERE title IS NOT NULL AND movie_id IS NOT NULL
GROUP BY title HAVING count(DISTINCT movie_id) >= 2"""


# ------------------------------------------------------------------------------ tags


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per normalised tag: rows, distinct movies and distinct users, most used first."""
    return (
        tags.groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct("movie_id").alias("num_movies"),
            F.count_distinct("user_id").alias("num_users"),
        )
        .orderBy(F.col("num_rows").desc(), F.col("tag").asc())
    )


# Tag normalisation in SQL: NFC, white-space runs (including no-break and other Unicode
# spaces) to one space, trimmed, lower-cased.
_SQL_TAG = (
    "nullif(lower(trim(regexp_replace(nfc_normalize(tag), "
    "'[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}]+', ' ', 'g'))), '')"
)

LOADED_TAGS_SQL = f"""lt AS (
  SELECT {sql_integer_rule('user_id')} AS user_id, {sql_integer_rule('movie_id')} AS movie_id, {_SQL_TAG} AS tag,
         {sql_epoch_rule('tagged_at')} AS tag_time
  FROM tags_raw WHERE user_id IS DISTINCT FROM 'userId')"""

TAG_COUNTS_SQL = f"WITH {LOADED_TAGS_SQL}\n" + """
SELECT tag, count(*) AS num_rows, count(DISTINCT movie_id) AS num_movies, count(DISTINCT user_id) AS num_users
FROM lt WHERE tag IS NOT NULL GROUP BY tag ORDER BY num_rows DESC, tag ASC"""


def tags_per_movie(tags: DataFrame) -> DataFrame:
    """Per movie: tag rows, distinct tags, and the most used tag (ties: smallest tag)."""
    per_tag = count_by(tags.where(F.col("movie_id").isNotNull()), ["movie_id", "tag"], "n")
    return per_tag.groupBy("movie_id").agg(
        F.sum("n").alias("num_rows"),
        F.count(F.lit(1)).alias("num_tags"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("tag"))).getField("tag").alias("top_tag"),
    )


TAGS_PER_MOVIE_SQL = f"WITH {LOADED_TAGS_SQL},\n" + """
pt AS (SELECT movie_id, tag, count(*) AS n FROM lt WHERE tag IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, sum(n)::BIGINT AS num_rows, count(*) AS num_tags, arg_min(tag, (-n, tag)) AS top_tag
FROM pt GROUP BY movie_id"""


def tag_trend_by_year(tags: DataFrame) -> DataFrame:
    """Per normalised tag and UTC year of tagging: tag rows and distinct movies tagged.

    Rows without a valid tag time fall under a NULL year, so a tag's years add up to its
    total row count. Counting goes through (tag, year, movie) partial counts, which
    combine before the shuffle; a tag used on most movies in one year therefore moves one
    small row per movie and map task, never its raw rows, to the task that finishes it.
    Ordered by tag, then year (NULL last).
    """
    dated = tags.withColumn("tag_year", year_of("tag_time"))
    per_movie = count_by(dated, ["tag", "tag_year", "movie_id"], "n")
    out = per_movie.groupBy("tag", "tag_year").agg(
        F.sum("n").alias("num_rows"),
        F.count("movie_id").alias("num_movies"),
    )
    return out.orderBy(F.col("tag").asc(), F.col("tag_year").asc_nulls_last())


TAG_TREND_BY_YEAR_SQL = f"WITH {LOADED_TAGS_SQL}\n" + """
SELECT tag, year(tag_time)::INTEGER AS tag_year, count(*) AS num_rows, count(DISTINCT movie_id) AS num_movies
FROM lt WHERE tag IS NOT NULL GROUP BY 1, 2 ORDER BY tag ASC, tag_year ASC NULLS LAST"""


def tag_genre_profile(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Per normalised tag and genre token: tag rows on movies listing the genre (once
    per distinct genre of the movie) and the number of such movies.

    Tags are counted per (movie, tag) before meeting the genre list, so the join sees
    one row per tagged movie and tag; a tag used millions of times on one movie arrives
    as one row.
    """
    per_movie = count_by(tags.where(F.col("movie_id").isNotNull()), ["movie_id", "tag"], "n")
    joined = per_movie.join(distinct_genre_pairs(movies), "movie_id")
    return joined.groupBy("tag", "genre").agg(F.sum("n").alias("num_rows"), F.count(F.lit(1)).alias("num_movies"))


TAG_GENRE_PROFILE_SQL = f"WITH {LOADED_TAGS_SQL},\n{LOADED_MOVIES_SQL},\n{GENRE_TOKENS_SQL},\n" + """
dg AS (SELECT DISTINCT movie_id, genre FROM mg WHERE movie_id IS NOT NULL),
pt AS (SELECT movie_id, tag, count(*) AS n FROM lt WHERE tag IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2)
SELECT pt.tag, dg.genre, sum(pt.n)::BIGINT AS num_rows, count(*) AS num_movies
FROM pt JOIN dg ON pt.movie_id = dg.movie_id GROUP BY 1, 2"""
