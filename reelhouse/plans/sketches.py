"""Approximate and sampled views of the ratings.

* Distinct users per year use HyperLogLog++ (``approx_count_distinct``): fixed-size
  per-group registers merged map-side, cheap when groups are few and large.
* Distinct raters per movie are counted exactly. With many groups holding few users
  each, a register set per movie per task (about 13 KB at 1% error) outweighs the
  distinct (movie, user) pairs it summarises; Spark's two-phase distinct aggregation
  shuffles at most those pairs, keyed by (movie, user), so a hot movie is spread out.
* Rating quantiles come from a (group, rating value) histogram: star ratings take few
  values, so the histogram is small and its cumulative counts give exact ranks, well
  inside any rank tolerance.
* Frequent movies are counted exactly in one aggregation; the threshold is taken from
  the same aggregate's total, whose shuffle Spark reuses, so the ratings are scanned once.
* Sampling is a per-row Bernoulli draw from a hash of the row's place in its file:
  repeatable for a seed and the same input files, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import year_of
from reelhouse.operators.multivalued import distinct_genre_pairs
from reelhouse.operators.quantiles import histogram, weighted_quantiles
from reelhouse.operators.relational import inner_join
from reelhouse.plans.loading import LOADED_RATINGS_SQL

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Per non-NULL movie id: distinct non-NULL users (0 when none), counted exactly."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("approx_raters"))
    )


EXACT_DISTINCT_RATERS_PER_MOVIE_SQL = f"WITH {LOADED_RATINGS_SQL}\n" + """
SELECT movie_id, count(DISTINCT user_id) AS approx_raters FROM lr
WHERE movie_id IS NOT NULL GROUP BY movie_id"""


def approx_distinct_users_per_year(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per non-NULL UTC year: estimated distinct non-NULL users with a rating."""
    return (
        ratings.where(F.col("rating_time").isNotNull())
        .groupBy(year_of("rating_time").alias("rating_year"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def approx_median_rating_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre token with ratings: the median of the ratings its movies received.

    A rating counts once for each distinct genre its movie carries. Ratings are first
    counted per (movie, value); only that small histogram meets the catalogue.
    """
    per_movie = histogram(ratings.where(F.col("movie_id").isNotNull()), ["movie_id"], "rating")
    per_genre = (
        inner_join(per_movie, distinct_genre_pairs(movies), "movie_id")
        .groupBy("genre", "rating")
        .agg(F.sum("weight").alias("weight"))
    )
    return weighted_quantiles(per_genre, ["genre"], "rating", {"median_rating": 0.5})


def approx_rating_quartiles_by_year(ratings: DataFrame) -> DataFrame:
    """Per UTC year with ratings: lower quartile, median and upper quartile."""
    dated = ratings.where(F.col("rating_time").isNotNull()).withColumn("rating_year", year_of("rating_time"))
    hist = histogram(dated, ["rating_year"], "rating")
    return weighted_quantiles(hist, ["rating_year"], "rating", {"q1": 0.25, "q2": 0.5, "q3": 0.75})


def approx_most_rated_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding more than ``share`` of all rating rows with a movie id."""
    counts = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") > total * F.lit(share))


MOST_RATED_MOVIES_SQL = f"WITH {LOADED_RATINGS_SQL}\n" + """
SELECT movie_id, count(*) AS approx_rows FROM lr WHERE movie_id IS NOT NULL GROUP BY movie_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM lr WHERE movie_id IS NOT NULL)"""


def sample_ratings(ratings: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``; repeatable per seed.

    ``ratings`` must come straight from Parquet files: a hash of the seed and a row's place
    (file name and row number) decides, so the sample does not depend on how the files are
    split over tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return ratings.where(draw < int(fraction * (1 << 40)))
