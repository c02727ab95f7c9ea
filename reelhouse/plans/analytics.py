"""Rating analytics over loaded movies and ratings.

Every function takes loaded DataFrames (see :mod:`reelhouse.plans.loading`) and returns
a lazy DataFrame. Queries that join ratings to the catalogue first reduce the ratings to
additive per-movie sums (:func:`rating_sums_by`): a map-side partial aggregate collapses
even the busiest movie to one row per task before the shuffle, and the join then runs
over a table no larger than the number of movie ids. Re-adding the sums per title or
genre gives the same figures as joining every rating row.

Each ``*_SQL`` constant states the same result in portable SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import round_half_up
from reelhouse.functions.time import month_of, year_of
from reelhouse.operators.multivalued import genre_tokens, token_pairs
from reelhouse.operators.relational import (
    add_rating_sums,
    count_by,
    dense_rank_by,
    filter_partition,
    filter_time_prefix,
    global_mean,
    inner_join,
    limit_rows,
    mean_and_count_by,
    mean_of_sums,
    min_support,
    rating_sums_by,
    top_k,
    top_k_per_group,
    top_ranks_per_group,
)
from reelhouse.plans.loading import (
    GENRE_TOKENS_SQL,
    LOADED_MOVIES_SQL,
    LOADED_RATINGS_SQL,
    sql_round_half_up,
)

WITH_RATINGS = f"WITH {LOADED_RATINGS_SQL}\n"
WITH_BOTH = f"WITH {LOADED_RATINGS_SQL},\n{LOADED_MOVIES_SQL}\n"
WITH_GENRES = f"WITH {LOADED_RATINGS_SQL},\n{LOADED_MOVIES_SQL},\n{GENRE_TOKENS_SQL}\n"


def _rated_movies(ratings: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (movie_id, extra keys) rating sums, for ratings whose movie id is known."""
    return rating_sums_by(ratings.where(F.col("movie_id").isNotNull()), ["movie_id", *extra_keys])


def _movie_titles(movies: DataFrame) -> DataFrame:
    """(movie_id, title) of every catalogue row with an id; repeated rows stay."""
    return movies.where(F.col("movie_id").isNotNull()).select("movie_id", "title")


# ---------------------------------------------------------------------- check the load


def preview_ratings(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` loaded rating rows, to confirm the load produced typed values."""
    return limit_rows(ratings.select("user_id", "movie_id", "rating", "rating_time"), n)


# -------------------------------------------------------------------- title rankings


def titles_from_movie_sums(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """(title, num_ratings, avg_rating) from per-movie rating sums (see rating_sums_by).

    Sums join every catalogue row with their movie id, so a repeated catalogue row
    counts its ratings again, and movies sharing a title merge into one group.
    """
    per_movie = per_movie.where(F.col("movie_id").isNotNull())
    per_title = add_rating_sums(inner_join(per_movie, _movie_titles(movies), "movie_id"), ["title"])
    return per_title.select(
        "title",
        F.col("user_cnt").alias("num_ratings"),
        mean_of_sums().alias("avg_rating"),
    )


def title_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating count and unrounded mean for every title that has a joined rating."""
    return titles_from_movie_sums(_rated_movies(ratings), movies)


def rank_titles(summary: DataFrame, min_ratings: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` best titles of a title summary by mean rounded to 2 places, among
    titles with at least ``min_ratings`` ratings; ties go to the smaller title."""
    kept = min_support(summary, "num_ratings", min_ratings, inclusive=True)
    ranked = kept.select("title", round_half_up("avg_rating").alias("avg_rating"), "num_ratings")
    return top_k(ranked, [F.col("avg_rating").desc_nulls_last(), F.col("title").asc_nulls_last()], k)


TITLE_RATING_SUMMARY_SQL = WITH_BOTH + """
SELECT m.title, count(r.user_id) AS num_ratings, avg(r.rating) AS avg_rating
FROM lr r JOIN lm m ON r.movie_id = m.movie_id
GROUP BY m.title"""


def top_rated_titles(movies: DataFrame, ratings: DataFrame, min_ratings: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` best titles by mean rating rounded to 2 places, among titles with at
    least ``min_ratings`` ratings that have a user; ties go to the smaller title."""
    return rank_titles(title_rating_summary(movies, ratings), min_ratings, k)


TOP_RATED_TITLES_SQL = WITH_BOTH + f"""
SELECT title, {sql_round_half_up('s', 'c')} AS avg_rating, n AS num_ratings
FROM (SELECT m.title, sum(r.rating::DOUBLE) AS s, count(r.rating) AS c, count(r.user_id) AS n
      FROM lr r JOIN lm m ON r.movie_id = m.movie_id GROUP BY m.title)
WHERE n >= 50
ORDER BY avg_rating DESC NULLS LAST, title ASC NULLS LAST
LIMIT 10"""


def top_rated_titles_by_year(movies: DataFrame, ratings: DataFrame, min_ratings: int = 50, k: int = 10) -> DataFrame:
    """Per UTC year, the ``k`` best titles by rounded mean among titles with at least
    ``min_ratings`` ratings that year, numbered by ``position``."""
    dated = ratings.where(F.col("rating_time").isNotNull()).withColumn("rating_year", year_of("rating_time"))
    per_movie_year = _rated_movies(dated, ("rating_year",))
    per_title_year = add_rating_sums(inner_join(per_movie_year, _movie_titles(movies), "movie_id"), ["rating_year", "title"])
    kept = min_support(per_title_year, "user_cnt", min_ratings, inclusive=True).select(
        "rating_year",
        "title",
        round_half_up(mean_of_sums()).alias("avg_rating"),
        F.col("user_cnt").alias("num_ratings"),
    )
    order = [F.col("avg_rating").desc_nulls_last(), F.col("title").asc_nulls_last()]
    return top_k_per_group(kept, ["rating_year"], order, k).select(
        "rating_year", "position", "title", "avg_rating", "num_ratings"
    )


TOP_RATED_TITLES_BY_YEAR_SQL = WITH_BOTH + f"""
SELECT rating_year, position::INTEGER AS position, title, avg_rating, num_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY rating_year
             ORDER BY avg_rating DESC NULLS LAST, title ASC NULLS LAST) AS position
  FROM (SELECT rating_year, title, {sql_round_half_up('s', 'c')} AS avg_rating, n AS num_ratings
        FROM (SELECT year(r.rating_time)::INTEGER AS rating_year, m.title,
                     sum(r.rating::DOUBLE) AS s, count(r.rating) AS c, count(r.user_id) AS n
              FROM lr r JOIN lm m ON r.movie_id = m.movie_id
              WHERE r.rating_time IS NOT NULL GROUP BY 1, 2)
        WHERE n >= 50))
WHERE position <= 10"""


# -------------------------------------------------------------------------- genres


def genre_counts(movies: DataFrame) -> DataFrame:
    """Movie rows listing each exact genre token, largest first (unrated movies too)."""
    counts = count_by(genre_tokens(movies, []), ["genre"], "movie_count")
    return counts.orderBy(F.col("movie_count").desc(), F.col("genre").asc())


GENRE_COUNTS_SQL = f"WITH {LOADED_MOVIES_SQL},\n{GENRE_TOKENS_SQL}\n" + """
SELECT genre, count(*) AS movie_count FROM mg GROUP BY genre
ORDER BY movie_count DESC, genre ASC"""


def movie_genre_pairs(movies: DataFrame) -> DataFrame:
    """One row per (catalogue row, genre token), with the row's id and title."""
    return genre_tokens(movies, ["movie_id", "title"]).select("movie_id", "title", "genre")


MOVIE_GENRE_PAIRS_SQL = f"WITH {LOADED_MOVIES_SQL},\n{GENRE_TOKENS_SQL}\n" + """
SELECT movie_id, title, genre FROM mg"""


def _genre_title_groups(movies: DataFrame, ratings: DataFrame, more_than: int) -> DataFrame:
    """(genre, title, avg_rating, vote_count) for groups with more than ``more_than`` votes.

    Each (catalogue row, token) pair counts its movie's ratings, so repeated tokens and
    repeated rows count again.
    """
    tokens = genre_tokens(movies.where(F.col("movie_id").isNotNull()), ["movie_id", "title"])
    groups = add_rating_sums(inner_join(_rated_movies(ratings), tokens, "movie_id"), ["genre", "title"])
    return min_support(groups, "user_cnt", more_than, inclusive=False).select(
        "genre", "title", mean_of_sums().alias("avg_rating"), F.col("user_cnt").alias("vote_count")
    )


def top_titles_per_genre(movies: DataFrame, ratings: DataFrame, more_than: int = 50, n: int = 3) -> DataFrame:
    """Per genre, the titles holding the ``n`` best distinct unrounded means among titles
    with more than ``more_than`` votes in it; ties share a dense rank."""
    groups = _genre_title_groups(movies, ratings, more_than)
    return top_ranks_per_group(groups, ["genre"], "avg_rating", n).select("genre", "title", "avg_rating", "rank")


_GENRE_TITLE_GROUPS_SQL = WITH_GENRES + """,
gt AS (SELECT g.genre, g.title, avg(r.rating) AS avg_rating, count(r.user_id) AS vote_count
       FROM lr r JOIN mg g ON r.movie_id = g.movie_id GROUP BY g.genre, g.title HAVING count(r.user_id) > 50),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY genre ORDER BY avg_rating DESC NULLS LAST)::INTEGER AS rank FROM gt)
"""

TOP_TITLES_PER_GENRE_SQL = _GENRE_TITLE_GROUPS_SQL + """
SELECT genre, title, avg_rating, rank FROM ranked WHERE rank <= 3"""


def genre_title_ranks(movies: DataFrame, ratings: DataFrame, more_than: int = 50) -> DataFrame:
    """Dense rank of every title within each genre by unrounded mean, uncut."""
    groups = _genre_title_groups(movies, ratings, more_than)
    return dense_rank_by(groups, ["genre"], "avg_rating").select("genre", "title", "avg_rating", "vote_count", "rank")


GENRE_TITLE_RANKS_SQL = _GENRE_TITLE_GROUPS_SQL + """
SELECT genre, title, avg_rating, vote_count, rank FROM ranked"""


def _distinct_genres_per_movie(movies: DataFrame) -> DataFrame:
    return genre_tokens(movies.where(F.col("movie_id").isNotNull()), ["movie_id"]).distinct()


def genre_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre token: distinct movies listing it, rating rows with a user on those
    movies, and their mean rating rounded to 2 places.

    A rating counts once per distinct genre of its movie. Genres whose movies have no
    ratings (or only rows without an id) appear with zero ratings.
    """
    per_genre = add_rating_sums(
        _distinct_genres_per_movie(movies).join(_rated_movies(ratings), "movie_id", "left"),
        ["genre"],
    )
    movies_per_genre = _distinct_genres_per_movie(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("num_movies"))
    all_genres = genre_tokens(movies, []).distinct()
    return (
        all_genres.join(movies_per_genre, "genre", "left")
        .join(per_genre, "genre", "left")
        .select(
            "genre",
            F.coalesce("num_movies", F.lit(0)).alias("num_movies"),
            F.coalesce("user_cnt", F.lit(0)).alias("num_ratings"),
            round_half_up(mean_of_sums()).alias("avg_rating"),
        )
    )


GENRE_RATING_SUMMARY_SQL = WITH_GENRES + f""",
dg AS (SELECT DISTINCT movie_id, genre FROM mg WHERE movie_id IS NOT NULL),
rs AS (SELECT dg.genre, sum(r.rating::DOUBLE) AS s, count(r.rating) AS c, count(r.user_id) AS n
       FROM dg JOIN lr r ON r.movie_id = dg.movie_id GROUP BY dg.genre),
nm AS (SELECT genre, count(*) AS num_movies FROM dg GROUP BY genre)
SELECT g.genre, coalesce(nm.num_movies, 0) AS num_movies, coalesce(rs.n, 0) AS num_ratings,
       {sql_round_half_up('rs.s', 'rs.c')} AS avg_rating
FROM (SELECT DISTINCT genre FROM mg) g
LEFT JOIN nm ON nm.genre = g.genre LEFT JOIN rs ON rs.genre = g.genre"""


def genre_yearly_trend(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (genre, UTC year): rating rows and their mean rounded to 2 places."""
    dated = ratings.where(F.col("rating_time").isNotNull()).withColumn("rating_year", year_of("rating_time"))
    joined = inner_join(_rated_movies(dated, ("rating_year",)), _distinct_genres_per_movie(movies), "movie_id")
    return add_rating_sums(joined, ["genre", "rating_year"]).select(
        "genre",
        "rating_year",
        F.col("row_cnt").alias("total_ratings"),
        round_half_up(mean_of_sums()).alias("avg_rating"),
    )


GENRE_YEARLY_TREND_SQL = WITH_GENRES + f""",
dg AS (SELECT DISTINCT movie_id, genre FROM mg WHERE movie_id IS NOT NULL)
SELECT dg.genre, year(r.rating_time)::INTEGER AS rating_year, count(*) AS total_ratings,
       {sql_round_half_up('sum(r.rating::DOUBLE)', 'count(r.rating)')} AS avg_rating
FROM lr r JOIN dg ON r.movie_id = dg.movie_id
WHERE r.rating_time IS NOT NULL GROUP BY 1, 2"""


def ratings_cube(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating counts and means by genre, UTC year and star value, with all subtotals.

    A column that a row totals over is NULL and has its flag set (``all_genres``, ``all_years``,
    ``all_ratings``); a NULL without the flag is a group of its own. A rating counts once for each distinct
    genre of its movie, and once in totals over genres. Ratings are counted per movie first; each
    such count then goes to its genres and to the total in one pass.
    """
    counted = ratings.groupBy("movie_id", year_of("rating_time").alias("rating_year"), "rating").agg(F.count("*").alias("n"))
    genres = _distinct_genres_per_movie(movies).groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    total = F.array(F.lit(None).cast("string"))
    spread = F.posexplode(F.concat(total, F.coalesce("genres", F.array().cast("array<string>")))).alias("place", "genre")
    each = counted.join(genres, "movie_id", "left").select("rating_year", "rating", "n", spread)
    each = each.withColumn("all_genres", F.col("place") == 0).withColumn("stars", F.col("rating").cast("double") * F.col("n"))
    group, valued = ["genre", "all_genres"], F.when(F.col("stars").isNotNull(), F.col("n"))
    sets = [[*group, "rating_year", "rating"], [*group, "rating_year"], [*group, "rating"], group]
    return (
        each.groupingSets([[F.col(c) for c in cols] for cols in sets], *group, "rating_year", "rating")
        .agg(
            (F.grouping("rating_year") == 1).alias("all_years"),
            (F.grouping("rating") == 1).alias("all_ratings"),
            F.sum("n").alias("num_ratings"),
            F.try_divide(F.sum("stars"), F.sum(valued)).alias("avg_rating"),
        )
        .select("genre", "rating_year", "rating", "all_genres", "all_years", "all_ratings", "num_ratings", "avg_rating")
    )


RATINGS_CUBE_SQL = WITH_GENRES + """,
dg AS (SELECT DISTINCT movie_id, genre FROM mg WHERE movie_id IS NOT NULL),
each_rating AS (
  SELECT dg.genre, false AS all_genres, r.rating_time, r.rating FROM lr r JOIN dg ON r.movie_id = dg.movie_id
  UNION ALL SELECT NULL, true, rating_time, rating FROM lr),
yearly AS (SELECT genre, all_genres, year(rating_time)::INTEGER AS rating_year, rating FROM each_rating)
SELECT genre, rating_year, rating, all_genres, grouping(rating_year) = 1 AS all_years, grouping(rating) = 1 AS all_ratings,
       count(*) AS num_ratings, avg(rating) AS avg_rating
FROM yearly GROUP BY GROUPING SETS ((genre, all_genres, rating_year, rating), (genre, all_genres, rating_year),
                                    (genre, all_genres, rating), (genre, all_genres))"""


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """How many catalogue rows list each unordered pair of distinct genre tokens."""
    return count_by(token_pairs(movies.where(F.col("genres").isNotNull()), "genres"), ["genre_a", "genre_b"], "num_movies")


GENRE_COOCCURRENCE_SQL = f"WITH {LOADED_MOVIES_SQL},\n" + """
rows_ AS (SELECT row_number() OVER () AS rid, genres FROM lm WHERE genres IS NOT NULL),
tok AS (SELECT DISTINCT rid, unnest(string_split(genres, '|')) AS genre FROM rows_)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS num_movies
FROM tok a JOIN tok b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY 1, 2"""


# ------------------------------------------------------------------------- time trends


def yearly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC year: all rating rows and the mean rating rounded to 2 places."""
    yearly = ratings.withColumn("rating_year", year_of("rating_time")).withColumn("_row", F.lit(1))
    out = mean_and_count_by(yearly, ["rating_year"], "rating", "_row", "global_avg", "total_ratings")
    out = out.select("rating_year", "total_ratings", round_half_up("global_avg").alias("global_avg"))
    return out.orderBy(F.col("rating_year").asc_nulls_last())


YEARLY_RATING_TREND_SQL = WITH_RATINGS + f"""
SELECT year(rating_time)::INTEGER AS rating_year, count(*) AS total_ratings,
       {sql_round_half_up('sum(rating::DOUBLE)', 'count(rating)')} AS global_avg
FROM lr GROUP BY 1 ORDER BY 1 NULLS LAST"""


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC (year, month) with rows: rating rows and rounded mean, oldest first."""
    dated = ratings.where(F.col("rating_time").isNotNull())
    out = dated.groupBy(
        year_of("rating_time").alias("rating_year"), month_of("rating_time").alias("rating_month")
    ).agg(F.count(F.lit(1)).alias("total_ratings"), round_half_up(F.avg("rating")).alias("avg_rating"))
    return out.orderBy("rating_year", "rating_month")


MONTHLY_RATING_TREND_SQL = WITH_RATINGS + f"""
SELECT year(rating_time)::INTEGER AS rating_year, month(rating_time)::INTEGER AS rating_month,
       count(*) AS total_ratings,
       {sql_round_half_up('sum(rating::DOUBLE)', 'count(rating)')} AS avg_rating
FROM lr WHERE rating_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def rating_histogram_by_year(ratings: DataFrame) -> DataFrame:
    """Rows per (UTC year, rating value); NULL year and NULL rating are groups too."""
    return count_by(ratings, [year_of("rating_time").alias("rating_year"), F.col("rating")], "num_ratings")


RATING_HISTOGRAM_BY_YEAR_SQL = WITH_RATINGS + """
SELECT year(rating_time)::INTEGER AS rating_year, rating, count(*) AS num_ratings
FROM lr GROUP BY 1, 2"""


def year_over_year_rating_change(ratings: DataFrame) -> DataFrame:
    """Per UTC year: rows, unrounded mean and their change from the previous year present.

    The per-year table has one row per calendar year, so the ordered window over it is
    tiny whatever the number of ratings.
    """
    yearly = (
        ratings.where(F.col("rating_time").isNotNull())
        .groupBy(year_of("rating_time").alias("rating_year"))
        .agg(F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating"))
    )
    w = Window.orderBy("rating_year")
    prev = F.lag(F.struct("rating_year", "total_ratings", "avg_rating")).over(w)
    return yearly.withColumn("_prev", prev).select(
        "rating_year",
        "total_ratings",
        "avg_rating",
        F.col("_prev.rating_year").alias("prev_year"),
        (F.col("total_ratings") - F.col("_prev.total_ratings")).alias("count_change"),
        (F.col("avg_rating") - F.col("_prev.avg_rating")).alias("avg_change"),
    )


YEAR_OVER_YEAR_RATING_CHANGE_SQL = WITH_RATINGS + """,
y AS (SELECT year(rating_time)::INTEGER AS rating_year, count(*) AS total_ratings, avg(rating) AS avg_rating
      FROM lr WHERE rating_time IS NOT NULL GROUP BY 1)
SELECT rating_year, total_ratings, avg_rating,
       lag(rating_year) OVER w AS prev_year,
       total_ratings - lag(total_ratings) OVER w AS count_change,
       avg_rating - lag(avg_rating) OVER w AS avg_change
FROM y WINDOW w AS (ORDER BY rating_year)"""


# ----------------------------------------------------------------------------- periods


def ratings_in_period(ratings: DataFrame, prefix: str = "2018-03") -> DataFrame:
    """Loaded ratings whose UTC time text starts with ``prefix``."""
    return filter_time_prefix(ratings, "rating_time", prefix)


RATINGS_IN_PERIOD_SQL = WITH_RATINGS + """
SELECT * FROM lr WHERE strftime(rating_time, '%Y-%m-%d %H:%M:%S') LIKE '2018-03%'"""


def period_mean_by_scan(ratings: DataFrame, prefix: str = "2018") -> DataFrame:
    """Unrounded mean rating over the rows whose time text starts with ``prefix``."""
    return global_mean(filter_time_prefix(ratings, "rating_time", prefix), "rating")


PERIOD_MEAN_BY_SCAN_SQL = WITH_RATINGS + """
SELECT avg(rating) AS avg_rating FROM lr
WHERE strftime(rating_time, '%Y-%m-%d %H:%M:%S') LIKE '2018%'"""


def period_mean_by_partition(ratings_by_year: DataFrame, year: int = 2018) -> DataFrame:
    """Unrounded mean rating of one year partition; only that partition is read."""
    return global_mean(filter_partition(ratings_by_year, "rating_year", year), "rating")


PERIOD_MEAN_BY_PARTITION_SQL = WITH_RATINGS + """
SELECT avg(rating) AS avg_rating FROM lr WHERE year(rating_time) = 2018"""


def ratings_of_year(ratings_by_year: DataFrame, year: int = 2018) -> DataFrame:
    """Every row of one year partition, repeated rows kept."""
    return filter_partition(ratings_by_year, "rating_year", year)


RATINGS_OF_YEAR_SQL = WITH_RATINGS + """
SELECT *, year(rating_time)::INTEGER AS rating_year FROM lr WHERE year(rating_time) = 2018"""


def global_mean_rating(ratings: DataFrame) -> DataFrame:
    """Unrounded mean and count of all non-NULL ratings, as one row."""
    return ratings.agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("num_ratings"))


GLOBAL_MEAN_RATING_SQL = WITH_RATINGS + """
SELECT avg(rating) AS avg_rating, count(rating) AS num_ratings FROM lr"""


# ------------------------------------------------------------------------ per key


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per movie id of the ratings (NULL included): rows, rows with a user, mean."""
    return rating_sums_by(ratings, ["movie_id"]).select(
        "movie_id",
        F.col("row_cnt").alias("num_rows"),
        F.col("user_cnt").alias("num_ratings"),
        mean_of_sums().alias("avg_rating"),
    )


MOVIE_RATING_SUMMARY_SQL = WITH_RATINGS + """
SELECT movie_id, count(*) AS num_rows, count(user_id) AS num_ratings, avg(rating) AS avg_rating
FROM lr GROUP BY movie_id"""


def user_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, unrounded mean, first and last rating time.

    Rows are first reduced per (user, movie) to additive parts (rows, rating sum and
    count, first and last time), then summed per user; the distinct movie count is the
    number of pairs with a movie. This avoids the doubled rows of Spark's mixed
    distinct/non-distinct aggregation, and both steps combine map-side, so a user with
    a third of all rows never reaches one task as raw rows.
    """
    pairs = ratings.where(F.col("user_id").isNotNull()).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating").cast("double")).alias("s"),
        F.count("rating").alias("c"),
        F.min("rating_time").alias("t0"),
        F.max("rating_time").alias("t1"),
    )
    return pairs.groupBy("user_id").agg(
        F.sum("n").alias("num_ratings"),
        F.count("movie_id").alias("num_movies"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )


USER_RATING_SUMMARY_SQL = WITH_RATINGS + """
SELECT user_id, count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies,
       avg(rating) AS avg_rating, min(rating_time) AS first_time, max(rating_time) AS last_time
FROM lr WHERE user_id IS NOT NULL GROUP BY user_id"""


def most_active_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rating rows, ties to the smaller id."""
    counts = count_by(ratings.where(F.col("user_id").isNotNull()), ["user_id"], "num_ratings")
    return top_k(counts, [F.col("num_ratings").desc(), F.col("user_id").asc()], k)


MOST_ACTIVE_USERS_SQL = WITH_RATINGS + """
SELECT user_id, count(*) AS num_ratings FROM lr WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY num_ratings DESC, user_id ASC LIMIT 10"""


def most_active_users_by_year(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC year, the ``k`` users with the most rating rows that year."""
    kept = ratings.where(F.col("user_id").isNotNull() & F.col("rating_time").isNotNull())
    counts = count_by(kept, [year_of("rating_time").alias("rating_year"), F.col("user_id")], "num_ratings")
    order = [F.col("num_ratings").desc(), F.col("user_id").asc()]
    return top_k_per_group(counts, ["rating_year"], order, k).select("rating_year", "position", "user_id", "num_ratings")


MOST_ACTIVE_USERS_BY_YEAR_SQL = WITH_RATINGS + """
SELECT rating_year, position::INTEGER AS position, user_id, num_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY rating_year ORDER BY num_ratings DESC, user_id ASC) AS position
  FROM (SELECT year(rating_time)::INTEGER AS rating_year, user_id, count(*) AS num_ratings
        FROM lr WHERE user_id IS NOT NULL AND rating_time IS NOT NULL GROUP BY 1, 2))
WHERE position <= 10"""


# ---------------------------------------------------------------------------- joins


def ratings_with_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating joined to the title and genres of each catalogue row with its id."""
    catalogue = movies.where(F.col("movie_id").isNotNull()).select("movie_id", "title", "genres")
    return inner_join(ratings, catalogue, "movie_id").select(
        "user_id", "movie_id", "rating", "rating_time", "title", "genres"
    )


RATINGS_WITH_TITLES_SQL = WITH_BOTH + """
SELECT r.user_id, r.movie_id, r.rating, r.rating_time, m.title, m.genres
FROM lr r JOIN lm m ON r.movie_id = m.movie_id"""


# ------------------------------------------------------------ rating profiles


def genre_rating_distribution(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre token and rating value: how many ratings gave that value to the genre's
    movies, and their share of the genre's non-NULL ratings.

    A rating counts once for each distinct genre of its movie. Ratings are first counted
    per (movie, value), so only that histogram meets the catalogue; the share is taken
    over a genre's few value rows.
    """
    per_movie = count_by(ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()), ["movie_id", "rating"], "n")
    per_genre = inner_join(per_movie, _distinct_genres_per_movie(movies), "movie_id").groupBy("genre", "rating").agg(
        F.sum("n").alias("num_ratings")
    )
    total = F.sum("num_ratings").over(Window.partitionBy("genre"))
    return per_genre.select("genre", "rating", "num_ratings", (F.col("num_ratings") / total).alias("share"))


GENRE_RATING_DISTRIBUTION_SQL = WITH_GENRES + """,
dg AS (SELECT DISTINCT movie_id, genre FROM mg WHERE movie_id IS NOT NULL),
c AS (SELECT dg.genre, r.rating, count(*) AS num_ratings
      FROM lr r JOIN dg ON r.movie_id = dg.movie_id WHERE r.rating IS NOT NULL GROUP BY 1, 2)
SELECT genre, rating, num_ratings, num_ratings / sum(num_ratings) OVER (PARTITION BY genre) AS share FROM c"""


def user_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and genre token: ratings given to the genre's movies, their mean, the
    user's overall mean, and the difference (positive: the user likes the genre more
    than usual).

    Only ratings with a user, a known movie and a value count. A rating counts once per
    distinct genre of its movie. The user's overall mean covers all of the user's
    ratings with a value, whatever the movie.
    """
    rated = ratings.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    genres = _distinct_genres_per_movie(movies).groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    # Ratings pass the join unsorted and are summed once those of a user are together. Summing them any
    # earlier would keep nearly every rating in memory, as few in a task share a user and a genre.
    listed = rated.join(genres.hint("shuffle_hash"), "movie_id", "left").select("user_id", "rating", "genres").repartition("user_id")
    # The NULL genre stands for all of the user's ratings.
    every = F.array(F.lit(None).cast("string"))
    each = listed.select("user_id", "rating", F.explode(F.concat(every, F.coalesce("genres", F.array().cast("array<string>")))).alias("genre"))
    means = each.groupBy("user_id", "genre").agg(F.count("*").alias("num_ratings"), F.avg("rating").alias("genre_avg"))
    overall = F.max(F.when(F.col("genre").isNull(), F.col("genre_avg"))).over(Window.partitionBy("user_id"))
    return means.withColumn("user_avg", overall).where("genre IS NOT NULL").select(
        "user_id", "genre", "num_ratings", "genre_avg", "user_avg", (F.col("genre_avg") - F.col("user_avg")).alias("affinity")
    )


USER_GENRE_AFFINITY_SQL = WITH_GENRES + """,
dg AS (SELECT DISTINCT movie_id, genre FROM mg WHERE movie_id IS NOT NULL),
rr AS (SELECT * FROM lr WHERE user_id IS NOT NULL AND rating IS NOT NULL),
u AS (SELECT user_id, avg(rating) AS user_avg FROM rr GROUP BY 1),
g AS (SELECT rr.user_id, dg.genre, count(*) AS num_ratings, avg(rr.rating) AS genre_avg
      FROM rr JOIN dg ON rr.movie_id = dg.movie_id GROUP BY 1, 2)
SELECT g.user_id, g.genre, g.num_ratings, g.genre_avg, u.user_avg, g.genre_avg - u.user_avg AS affinity
FROM g JOIN u ON g.user_id = u.user_id"""


def genre_audience_overlap(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per pair of genre tokens with a common user: ``num_users`` who rated movies of both, and their
    ``share`` of those who rated movies of either.

    Users are first counted by the set of genres that they rated, so pairs are made once per set.
    """
    rated = ratings.where("user_id IS NOT NULL AND movie_id IS NOT NULL").select("user_id", "movie_id").distinct()
    genres = F.array_sort(F.collect_set("genre")).alias("genres")
    sets = rated.join(_distinct_genres_per_movie(movies), "movie_id").groupBy("user_id").agg(genres)
    sets = sets.groupBy("genres").agg(F.count("*").alias("n"))
    one = sets.select("genres", "n", F.explode("genres").alias("genre_a"))
    pairs = one.select("genre_a", F.explode("genres").alias("genre_b"), "n").where("genre_a < genre_b")
    both = pairs.groupBy("genre_a", "genre_b").agg(F.sum("n").alias("num_users"))
    users = one.groupBy("genre_a").agg(F.sum("n").alias("users_a"))
    found = both.join(users, "genre_a").join(users.toDF("genre_b", "users_b"), "genre_b")
    share = F.col("num_users") / (F.col("users_a") + F.col("users_b") - F.col("num_users"))
    return found.select("genre_a", "genre_b", "num_users", share.alias("share"))


GENRE_AUDIENCE_OVERLAP_SQL = WITH_GENRES + """,
ug AS (SELECT DISTINCT lr.user_id, mg.genre FROM lr JOIN mg ON lr.movie_id = mg.movie_id WHERE lr.user_id IS NOT NULL),
g AS (SELECT genre, count(*) AS n FROM ug GROUP BY 1),
p AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS num_users
      FROM ug a JOIN ug b ON a.user_id = b.user_id AND a.genre < b.genre GROUP BY 1, 2)
SELECT genre_a, genre_b, num_users, num_users / (a.n + b.n - num_users) AS share
FROM p JOIN g a ON a.genre = genre_a JOIN g b ON b.genre = genre_b"""


def rating_time_of_day(ratings: DataFrame) -> DataFrame:
    """Per UTC weekday (1 = Sunday .. 7 = Saturday) and hour of day: ratings given and
    their unrounded mean, for rows with a rating time."""
    dated = ratings.where(F.col("rating_time").isNotNull())
    return dated.groupBy(
        F.dayofweek("rating_time").alias("weekday"), F.hour("rating_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating"))


RATING_TIME_OF_DAY_SQL = WITH_RATINGS + """
SELECT (dayofweek(rating_time) + 1)::INTEGER AS weekday, hour(rating_time)::INTEGER AS hour,
       count(*) AS num_ratings, avg(rating) AS avg_rating
FROM lr WHERE rating_time IS NOT NULL GROUP BY 1, 2"""


def user_cohort_activity(ratings: DataFrame) -> DataFrame:
    """Per cohort (UTC year of a user's first dated rating) and rating year: the cohort's
    users who rated that year and their rating rows, oldest cohort and year first.

    Ratings are first counted per (user, year), combining map-side; the cohort is the
    smallest year in a window over each user's (user, year) rows, which number at most
    the years covered, so even a user with a third of all ratings brings only a few
    rows to its task.
    """
    dated = ratings.where(F.col("user_id").isNotNull() & F.col("rating_time").isNotNull())
    per_user_year = count_by(dated.withColumn("rating_year", year_of("rating_time")), ["user_id", "rating_year"], "n")
    cohorts = per_user_year.withColumn("cohort_year", F.min("rating_year").over(Window.partitionBy("user_id")))
    out = cohorts.groupBy("cohort_year", "rating_year").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").alias("num_ratings")
    )
    return out.orderBy("cohort_year", "rating_year")


USER_COHORT_ACTIVITY_SQL = WITH_RATINGS + """,
uy AS (SELECT user_id, year(rating_time)::INTEGER AS rating_year, count(*) AS n
       FROM lr WHERE user_id IS NOT NULL AND rating_time IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, min(rating_year) OVER (PARTITION BY user_id) AS cohort_year FROM uy)
SELECT cohort_year, rating_year, count(*) AS active_users, sum(n)::BIGINT AS num_ratings
FROM c GROUP BY 1, 2 ORDER BY 1, 2"""


def genre_drift_by_cohort(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per cohort (UTC year of a user's first rating) and genre token: the mean rating in the
    cohort's first year and in the latest year in which anyone of it rated, and the change.

    Means cover ratings with a value, each once per distinct genre of its movie, and are NULL
    where there are none. Only the two years' ratings meet the catalogue, summed per movie.
    """
    dated = ratings.where("user_id IS NOT NULL AND rating_time IS NOT NULL").withColumn("rating_year", year_of("rating_time"))
    users = dated.groupBy("user_id").agg(F.min("rating_year").alias("cohort_year"), F.max("rating_year").alias("latest"))
    cohorts = users.groupBy("cohort_year").agg(F.max("latest").alias("last_year"))
    placed = dated.join(users.select("user_id", "cohort_year"), "user_id").join(cohorts, "cohort_year")
    ends = placed.where(F.col("rating_year").isin(F.col("cohort_year"), F.col("last_year")))
    sums = inner_join(_rated_movies(ends, ("cohort_year", "last_year", "rating_year")), _distinct_genres_per_movie(movies), "movie_id")

    def mean_in(year: str) -> Column:
        there = F.col("rating_year") == F.col(year)
        return F.try_divide(F.sum(F.when(there, F.col("rating_sum"))), F.sum(F.when(there, F.col("rating_cnt"))))

    means = sums.groupBy("cohort_year", "genre", "last_year").agg(mean_in("cohort_year").alias("first_avg"), mean_in("last_year").alias("last_avg"))
    return means.where("first_avg IS NOT NULL OR last_avg IS NOT NULL").withColumn("avg_change", F.col("last_avg") - F.col("first_avg"))


GENRE_DRIFT_BY_COHORT_SQL = WITH_GENRES + """,
dg AS (SELECT DISTINCT movie_id, genre FROM mg WHERE movie_id IS NOT NULL),
d AS (SELECT *, year(rating_time)::INTEGER AS y, min(year(rating_time)::INTEGER) OVER (PARTITION BY user_id) AS cohort_year
      FROM lr WHERE user_id IS NOT NULL AND rating_time IS NOT NULL),
c AS (SELECT *, max(y) OVER (PARTITION BY cohort_year) AS last_year FROM d)
SELECT cohort_year, genre, last_year, avg(rating) FILTER (y = cohort_year) AS first_avg,
       avg(rating) FILTER (y = last_year) AS last_avg, last_avg - first_avg AS avg_change
FROM c JOIN dg ON c.movie_id = dg.movie_id WHERE rating IS NOT NULL AND y IN (cohort_year, last_year) GROUP BY 1, 2, 3"""


def rating_by_movie_age(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows and their mean by the movie's age in the UTC year of the rating.

    A movie came out in the year in parentheses at the end of its title, the earliest if its rows differ.
    The age is NULL without that year or a rating time. Every rating counts in one row.
    """
    year = F.regexp_extract("title", r"\(([0-9]{4})\)\s*\z", 1)
    released = movies.groupBy("movie_id").agg(F.min(F.when(year != "", year).cast("int")).alias("release_year"))
    counted = rating_sums_by(ratings.withColumn("rating_year", year_of("rating_time")), ["movie_id", "rating_year"])
    aged = counted.join(released, "movie_id", "left").withColumn("movie_age", F.col("rating_year") - F.col("release_year"))
    return add_rating_sums(aged, ["movie_age"]).select("movie_age", F.col("row_cnt").alias("num_ratings"), mean_of_sums().alias("avg_rating"))


RATING_BY_MOVIE_AGE_SQL = WITH_BOTH + """,
released AS (
  SELECT movie_id, min(nullif(regexp_extract(title, '\\(([0-9]{4})\\)\\s*$', 1), '')::INTEGER) AS y
  FROM lm WHERE movie_id IS NOT NULL GROUP BY 1)
SELECT (year(r.rating_time) - m.y)::INTEGER AS movie_age, count(*) AS num_ratings, avg(r.rating) AS avg_rating
FROM lr r LEFT JOIN released m ON r.movie_id = m.movie_id GROUP BY 1"""


def genre_share_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per UTC rating year and genre token: rating rows given to movies listing the
    genre (once per distinct genre of the movie), the year's dated rating rows, and the
    share. A movie's ratings count toward each of its genres, so a year's shares can add
    up to more than one; ratings of movies outside the catalogue count only in the total.

    Ratings are counted per (movie, year) before meeting the genre list, so the join
    and the per-genre sums see one row per movie and year, never raw ratings.
    """
    dated = ratings.where(F.col("rating_time").isNotNull()).withColumn("rating_year", year_of("rating_time"))
    per_movie_year = count_by(dated, ["movie_id", "rating_year"], "n")
    totals = per_movie_year.groupBy("rating_year").agg(F.sum("n").alias("year_ratings"))
    per_genre = (
        inner_join(per_movie_year, _distinct_genres_per_movie(movies), "movie_id")
        .groupBy("rating_year", "genre")
        .agg(F.sum("n").alias("num_ratings"))
    )
    return per_genre.join(totals, "rating_year").select(
        "rating_year",
        "genre",
        "num_ratings",
        "year_ratings",
        (F.col("num_ratings") / F.col("year_ratings")).alias("share"),
    )


GENRE_SHARE_BY_YEAR_SQL = WITH_GENRES + """,
dg AS (SELECT DISTINCT movie_id, genre FROM mg WHERE movie_id IS NOT NULL),
y AS (SELECT year(rating_time)::INTEGER AS rating_year, movie_id FROM lr WHERE rating_time IS NOT NULL),
t AS (SELECT rating_year, count(*) AS year_ratings FROM y GROUP BY 1),
g AS (SELECT y.rating_year, dg.genre, count(*) AS num_ratings FROM y JOIN dg ON y.movie_id = dg.movie_id GROUP BY 1, 2)
SELECT g.rating_year, g.genre, g.num_ratings, t.year_ratings, g.num_ratings / t.year_ratings AS share
FROM g JOIN t ON g.rating_year = t.rating_year"""


def movie_yearly_trend(ratings: DataFrame) -> DataFrame:
    """Per movie id and UTC rating year, for dated ratings of a known movie: rating rows
    and their mean rounded to 2 places, to follow each title's reception over time.

    One aggregation keyed by (movie, year) with map-side partial sums; a movie holding
    a third of all ratings spreads over its years and arrives at each task as partial
    sums, never as raw rows.
    """
    dated = ratings.where(F.col("movie_id").isNotNull() & F.col("rating_time").isNotNull())
    sums = rating_sums_by(dated.withColumn("rating_year", year_of("rating_time")), ["movie_id", "rating_year"])
    return sums.select(
        "movie_id",
        "rating_year",
        F.col("row_cnt").alias("total_ratings"),
        round_half_up(mean_of_sums()).alias("avg_rating"),
    )


MOVIE_YEARLY_TREND_SQL = WITH_RATINGS + f"""
SELECT movie_id, year(rating_time)::INTEGER AS rating_year, count(*) AS total_ratings,
       {sql_round_half_up('sum(rating::DOUBLE)', 'count(rating)')} AS avg_rating
FROM lr WHERE movie_id IS NOT NULL AND rating_time IS NOT NULL GROUP BY 1, 2"""


def user_rating_drift(ratings: DataFrame) -> DataFrame:
    """Per user: mean rating in the first and the latest active UTC year, and its change.

    Ratings are first summed per user and year; the two years are then the smallest and
    largest of those few rows.
    """
    counted = ratings.where("user_id IS NOT NULL AND rating IS NOT NULL AND rating_time IS NOT NULL")
    yearly = counted.groupBy("user_id", year_of("rating_time").alias("rating_year")).agg(F.avg(F.col("rating").cast("double")).alias("mean"))
    year = F.struct("rating_year", "mean")
    return yearly.groupBy("user_id").agg(F.min(year).alias("first"), F.max(year).alias("last")).select(
        "user_id",
        F.col("first.rating_year").alias("first_year"),
        F.col("last.rating_year").alias("last_year"),
        F.col("first.mean").alias("first_avg"),
        F.col("last.mean").alias("last_avg"),
        (F.col("last.mean") - F.col("first.mean")).alias("rating_change"),
    )


USER_RATING_DRIFT_SQL = f"WITH {LOADED_RATINGS_SQL},\n" + """
y AS (SELECT user_id, year(rating_time)::INTEGER AS yr, avg(rating::DOUBLE) AS mean FROM lr
      WHERE user_id IS NOT NULL AND rating IS NOT NULL AND rating_time IS NOT NULL GROUP BY 1, 2)
SELECT user_id, min(yr) AS first_year, max(yr) AS last_year, arg_min(mean, yr) AS first_avg,
       arg_max(mean, yr) AS last_avg, arg_max(mean, yr) - arg_min(mean, yr) AS rating_change
FROM y GROUP BY user_id"""


def movie_overview(movies: DataFrame, links: DataFrame, ratings: DataFrame, tag_summary: DataFrame) -> DataFrame:
    """One row per catalogue movie: title, genres, external ids, ratings and tags.

    ``tag_summary`` has ``movie_id, num_rows, top_tag``. Every side is reduced to one row per
    movie before the joins, so repeated catalogue or link rows never raise a count.
    """
    named = movies.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.min(F.struct("title", "genres")).alias("m"))
    linked = links.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.min(F.struct("imdb_id", "tmdb_id")).alias("l"))
    rated = ratings.where("movie_id IS NOT NULL").groupBy("movie_id").agg(
        F.count("user_id").alias("num_ratings"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    )
    joined = named.join(linked, "movie_id", "left").join(rated, "movie_id", "left").join(tag_summary, "movie_id", "left")
    return joined.select(
        "movie_id",
        "m.title",
        "m.genres",
        "l.imdb_id",
        "l.tmdb_id",
        F.coalesce("num_ratings", F.lit(0)).alias("num_ratings"),
        "avg_rating",
        F.coalesce("num_rows", F.lit(0)).cast("long").alias("num_tag_rows"),
        "top_tag",
    )
