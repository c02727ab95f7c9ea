"""Streaming jobs and SQL statements of their final results.

A stream over both rating deliveries ends in the same state as a batch query over their
union, so each result is stated as the batch statement over both deliveries.
"""

from reelhouse.plans import analytics, quality
from reelhouse.plans.loading import LOADED_RATINGS_SQL, TYPED_TAGS_SQL

BOTH_DELIVERIES = "(SELECT * FROM ratings_raw UNION ALL SELECT * FROM ratings_late) AS both_deliveries"


def over_both_deliveries(sql: str) -> str:
    """The same statement with ratings_raw replaced by the union of both deliveries."""
    return sql.replace("FROM ratings_raw", f"FROM {BOTH_DELIVERIES}")


STREAMED_RATINGS_BY_YEAR_SQL = over_both_deliveries(
    f"WITH {LOADED_RATINGS_SQL}\n"
    "SELECT user_id, movie_id, rating, rating_time, year(rating_time)::INTEGER AS rating_year FROM lr"
)
STREAMED_YEARLY_TREND_SQL = over_both_deliveries(analytics.YEARLY_RATING_TREND_SQL)
STREAMED_WAREHOUSE_ROWS_SQL = over_both_deliveries(
    f"WITH {LOADED_RATINGS_SQL}\n"
    "SELECT year(rating_time)::INTEGER AS rating_year, count(*) AS analytics_rows, count(*) AS partitioned_rows"
    " FROM lr GROUP BY 1"
)
STREAMED_MONTHLY_COUNTS_SQL = over_both_deliveries(
    f"WITH {LOADED_RATINGS_SQL}\n"
    "SELECT date_trunc('month', rating_time)::TIMESTAMP AS window_start, count(*) AS num_ratings,"
    " avg(rating) AS avg_rating FROM lr WHERE rating_time IS NOT NULL GROUP BY 1 ORDER BY 1"
)
STREAMED_MOVIE_COUNTS_SQL = over_both_deliveries(analytics.MOVIE_RATING_SUMMARY_SQL)
STREAMED_TOP_RATED_TITLES_SQL = over_both_deliveries(analytics.TOP_RATED_TITLES_SQL)
STREAMED_QUARANTINE_SQL = over_both_deliveries(quality.QUARANTINE_BAD_RATINGS_SQL)
STREAMED_TAGS_WITH_RATINGS_SQL = f"""WITH {LOADED_RATINGS_SQL}, typed_tags AS ({TYPED_TAGS_SQL}),
days AS (
  SELECT movie_id, rating_time::DATE AS day, count(*) AS num_ratings, avg(rating) AS avg_rating
  FROM lr WHERE rating_time IS NOT NULL GROUP BY ALL)
SELECT t.user_id, t.movie_id, t.tag, t.tag_time, d.num_ratings, d.avg_rating
FROM typed_tags t JOIN days d ON t.movie_id = d.movie_id AND t.tag_time::DATE = d.day"""
