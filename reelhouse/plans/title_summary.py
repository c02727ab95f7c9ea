"""Title figures that follow changes to the ratings without recounting them.

The stored table counts rows per title and star value. A delivery adds to these counts and an
erasure takes from them, each by what its own rows come to. Counts are whole numbers, so adding rows
and removing them again restores the figures exactly; means are taken on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.analytics import WITH_BOTH
from reelhouse.plans.loading import LOADED_LATE_RATINGS_SQL
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.catalog import overwrite_partitions, write_partitioned

TABLE = "title_figures"


def _title_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Joined rating rows per title and star value, and those with a user.

    Ratings are counted per movie before they meet the catalogue, so a popular movie takes no more
    room in the join than any other.
    """
    per_movie = ratings.groupBy("movie_id", "rating").agg(F.count("*").alias("num_rows"), F.count("user_id").alias("num_ratings"))
    joined = per_movie.join(movies.select("movie_id", "title"), "movie_id")
    return joined.groupBy("title", "rating").agg(F.sum("num_rows").alias("num_rows"), F.sum("num_ratings").alias("num_ratings"))


def change_title_summary(wh: Warehouse, movies: DataFrame, ratings: DataFrame, change: str, removed: bool = False) -> DataFrame:
    """Let the title figures follow ``ratings`` that were added, or ``removed``; returns them.

    ``change`` names the change. Its counts are a partition of their own, so a change that stopped
    can be applied again, and one applied twice counts once. The first change creates the table.
    """
    sign = F.lit(-1 if removed else 1)
    counts = _title_counts(movies, ratings).select(
        "title", "rating", (sign * F.col("num_rows")).alias("num_rows"), (sign * F.col("num_ratings")).alias("num_ratings"), F.lit(change).alias("change")
    )
    if wh.spark.catalog.tableExists(wh.name(TABLE)):
        overwrite_partitions(counts, wh.name(TABLE))
    else:
        write_partitioned(counts, wh.name(TABLE), wh.path(TABLE), ["change"])
    return title_summary(wh)


def title_summary(wh: Warehouse) -> DataFrame:
    """``title, num_ratings, avg_rating`` of every title with ratings left."""
    total = wh.table(TABLE).groupBy("title", "rating").agg(F.sum("num_rows").alias("n"), F.sum("num_ratings").alias("num_ratings"))
    valued = F.col("n") * F.col("rating").isNotNull().cast("int")
    # Values that are no longer there are left out, so a huge misread rating leaves no trace.
    return total.where("n > 0").groupBy("title").agg(
        F.sum("num_ratings").alias("num_ratings"), F.try_divide(F.sum(F.col("rating").cast("double") * F.col("n")), F.sum(valued)).alias("avg_rating")
    )


#: The figures after the late delivery came and users 1 and 2 went (DuckDB dialect).
REFRESHED_TITLES_SQL = WITH_BOTH + f""",
{LOADED_LATE_RATINGS_SQL},
remaining AS (SELECT * FROM (SELECT * FROM lr UNION ALL SELECT * FROM ll) WHERE (user_id IN (1, 2)) IS NOT TRUE)
SELECT m.title, count(r.user_id) AS num_ratings, avg(r.rating) AS avg_rating
FROM remaining r JOIN lm m ON r.movie_id = m.movie_id GROUP BY m.title"""
