"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

The raw tables are read from ``<folder>/<table>.parquet``. Every job pins the session
to UTC, types the raw rows with the shared load rules and returns a lazy DataFrame;
nothing is collected on the driver. Jobs that must write (warehouse loads, streams)
live in :mod:`reelhouse.plans.warehouse` and :mod:`reelhouse.streaming`, and their
runnable forms are at the end of this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import affinity, analytics, clustering, delivery, erasure, quality, recommend, similar, sketches, timelines, title_summary, user_rows
from reelhouse.plans import warehouse as wh_plan
from reelhouse.plans.loading import load_links_frame, load_movies_frame, load_ratings_frame, load_tags_frame, typed_tags_frame
from reelhouse.session import database_name, run_dir, run_id, shared_dir, utc_session
from reelhouse.sources.raw import DATASETS, read_raw


def loaded_ratings(spark: SparkSession, folder: str, table: str = "ratings_raw") -> DataFrame:
    """Typed ratings from a raw ratings table (``ratings_raw`` or ``ratings_late``)."""
    utc_session(spark)
    return load_ratings_frame(read_raw(spark, folder, table))


def loaded_movies(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return load_movies_frame(read_raw(spark, folder, "movies_raw"))


def loaded_tags(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return load_tags_frame(read_raw(spark, folder, "tags_raw"))


def loaded_links(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return load_links_frame(read_raw(spark, folder, "links_raw"))


def raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    utc_session(spark)
    return read_raw(spark, folder, table)


# ------------------------------------------------------------------------ analytics


def preview_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Any five typed ratings, to confirm the load produced typed values."""
    return analytics.preview_ratings(loaded_ratings(spark, folder))


def top_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best titles by rounded mean among titles with at least 50 ratings."""
    return analytics.top_rated_titles(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def title_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count and mean of every title, the base of title rankings."""
    return analytics.title_rating_summary(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def top_rated_titles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the ten best titles among titles with at least 50 ratings that year."""
    return analytics.top_rated_titles_by_year(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows listing each genre token, largest first."""
    return analytics.genre_counts(loaded_movies(spark, folder))


def movie_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (catalogue row, genre token) with the movie's id and title."""
    return analytics.movie_genre_pairs(loaded_movies(spark, folder))


def top_titles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, titles with the three best distinct means among titles with over 50 votes."""
    return analytics.top_titles_per_genre(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def genre_title_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of every title within each genre, for titles with over 50 votes."""
    return analytics.genre_title_ranks(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: movies listing it, their ratings and the rounded mean."""
    return analytics.genre_rating_summary(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def genre_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and year: ratings and rounded mean."""
    return analytics.genre_yearly_trend(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows listing each pair of distinct genres together."""
    return analytics.genre_cooccurrence(loaded_movies(spark, folder))


def yearly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: all ratings and the rounded mean, oldest first."""
    return analytics.yearly_rating_trend(loaded_ratings(spark, folder))


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: ratings and rounded mean, oldest first."""
    return analytics.monthly_rating_trend(loaded_ratings(spark, folder))


def rating_histogram_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: how many ratings gave each star value."""
    return analytics.rating_histogram_by_year(loaded_ratings(spark, folder))


def year_over_year_rating_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: count and mean and their change from the previous year present."""
    return analytics.year_over_year_rating_change(loaded_ratings(spark, folder))


def ratings_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings of March 2018 (a time-text prefix, read as a time range)."""
    return analytics.ratings_in_period(loaded_ratings(spark, folder), "2018-03")


def global_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of all non-NULL ratings."""
    return analytics.global_mean_rating(loaded_ratings(spark, folder))


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie id of the ratings: rows, rows with a user and mean rating."""
    return analytics.movie_rating_summary(loaded_ratings(spark, folder))


def user_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: ratings, distinct movies, mean, first and last rating time."""
    return analytics.user_rating_summary(loaded_ratings(spark, folder))


def most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most rating rows."""
    return analytics.most_active_users(loaded_ratings(spark, folder))


def most_active_users_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the ten users with the most rating rows."""
    return analytics.most_active_users_by_year(loaded_ratings(spark, folder))


def ratings_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating joined to the title and genres of each catalogue row of its movie."""
    return analytics.ratings_with_titles(loaded_movies(spark, folder), loaded_ratings(spark, folder))


# ----------------------------------------------------------------------- data quality


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ratings without repeated CSV header rows, otherwise unchanged."""
    return quality.drop_rating_header_rows(raw_table(spark, folder, "ratings_raw"))


def ratings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw ratings column: missing, unreadable and out-of-range values."""
    return quality.ratings_quality_report(raw_table(spark, folder, "ratings_raw"))


def movies_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of catalogue rows with bad ids, missing titles or genres and odd genre lists."""
    return quality.movies_quality_report(raw_table(spark, folder, "movies_raw"))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per movie id that the catalogue does not carry."""
    return quality.orphan_ratings(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def movies_without_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movie ids no rating refers to."""
    return quality.movies_without_ratings(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def duplicate_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids on several catalogue rows, with their distinct titles and genres."""
    return quality.duplicate_movie_ids(loaded_movies(spark, folder))


def repeated_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating rows delivered more than once, with their copies."""
    return quality.repeated_rows(raw_table(spark, folder, "ratings_raw"))


def rerated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """User and movie pairs rated more than once."""
    return quality.rerated_pairs(loaded_ratings(spark, folder))


def movies_missing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Movies without a link row, and link rows naming unknown movies."""
    return quality.movies_missing_links(loaded_movies(spark, folder), loaded_links(spark, folder))


def shared_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by several movie ids, which title rankings merge."""
    return quality.shared_title_groups(loaded_movies(spark, folder))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised tag: uses, distinct movies and distinct users."""
    return quality.tag_counts(loaded_tags(spark, folder))


def tags_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: tag rows, distinct tags and the most used tag."""
    return quality.tags_per_movie(loaded_tags(spark, folder))


def tag_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised tag and UTC year: tag rows and distinct movies tagged."""
    return quality.tag_trend_by_year(loaded_tags(spark, folder))


def tag_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised tag and genre: tag rows on the genre's movies and their number."""
    return quality.tag_genre_profile(loaded_movies(spark, folder), loaded_tags(spark, folder))


# ------------------------------------------------------------- sketches and sampling


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters of each movie."""
    return sketches.approx_distinct_raters_per_movie(loaded_ratings(spark, folder))


def approx_distinct_users_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per year (HyperLogLog++)."""
    return sketches.approx_distinct_users_per_year(loaded_ratings(spark, folder))


def approx_median_rating_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Median rating of each genre's ratings."""
    return sketches.approx_median_rating_by_genre(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def approx_rating_quartiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rating quartiles per year."""
    return sketches.approx_rating_quartiles_by_year(loaded_ratings(spark, folder))


def approx_most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies holding more than 1% of all ratings, with their counts."""
    return sketches.approx_most_rated_movies(loaded_ratings(spark, folder))


def sample_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of the typed ratings."""
    return sketches.sample_ratings(loaded_ratings(spark, folder), fraction=0.01, seed=17)


# ------------------------------------------------------------------------ warehouse


def fresh_warehouse(spark: SparkSession, job: str) -> wh_plan.Warehouse:
    """A new database with its own root under the session's shared folder."""
    utc_session(spark)
    return wh_plan.Warehouse.open(spark, run_dir(spark, f"warehouse/{job}"), database_name())


def raw_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw exports keyed by dataset name (movies, ratings, tags, links)."""
    return {dataset: raw_table(spark, folder, source) for dataset, (source, _) in DATASETS.items()}


def land_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Land the four exports as header CSV directories; rows written per dataset."""
    return wh_plan.land_raw_exports(fresh_warehouse(spark, "land"), raw_exports(spark, folder))


def stage_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land, then register the CSV directories as external text tables; rows per table."""
    wh = fresh_warehouse(spark, "stage")
    wh_plan.land_raw_exports(wh, raw_exports(spark, folder))
    return wh_plan.stage_raw_tables(wh)


def scan_raw_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Land the ratings as CSV and read them back as four text columns."""
    wh = fresh_warehouse(spark, "scan")
    wh_plan.land_raw_exports(wh, {"ratings": raw_table(spark, folder, "ratings_raw")})
    return wh_plan.scan_landed(wh, "ratings", ["user_id", "movie_id", "rating", "rated_at"])


def load_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed catalogue into the plain and the sorted-bucket movie tables."""
    return wh_plan.load_movies(fresh_warehouse(spark, "movies"), loaded_movies(spark, folder))


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed ratings into the Snappy ORC table with 8 buckets on movie_id."""
    return wh_plan.load_ratings(fresh_warehouse(spark, "ratings"), loaded_ratings(spark, folder))


def load_ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the year-partitioned ratings table with per-partition counts."""
    return wh_plan.load_ratings_by_year(fresh_warehouse(spark, "by_year"), loaded_ratings(spark, folder))


def period_mean_by_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of 2018 from a filtered scan of the unpartitioned ratings table.

    The year becomes a timestamp range that reaches the ORC reader as a pushed filter.
    """
    table = wh_plan.load_ratings(fresh_warehouse(spark, "scan_mean"), loaded_ratings(spark, folder))
    return analytics.period_mean_by_scan(table, "2018")


def period_mean_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of 2018 read from that year's partition only."""
    table = load_ratings_by_year(spark, folder)
    return analytics.period_mean_by_partition(table, 2018)


def ratings_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the 2018 partition of the year-partitioned table."""
    return analytics.ratings_of_year(load_ratings_by_year(spark, folder), 2018)


def ratings_join_bucketed_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Bucketed ratings joined to sorted-bucket movies, never broadcast whole."""
    wh = fresh_warehouse(spark, "bucketed_join")
    wh_plan.load_movies(wh, loaded_movies(spark, folder))
    wh_plan.load_ratings(wh, loaded_ratings(spark, folder))
    return wh_plan.join_bucketed_tables(wh)


def append_late_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load ratings, then append the late delivery with the same buckets."""
    wh = fresh_warehouse(spark, "append")
    wh_plan.load_ratings(wh, loaded_ratings(spark, folder))
    return wh_plan.append_ratings(wh, loaded_ratings(spark, folder, "ratings_late"))


def reload_rating_years(spark: SparkSession, folder: str) -> DataFrame:
    """Load ratings by year, then replace only the late delivery's years."""
    wh = fresh_warehouse(spark, "reload")
    wh_plan.load_ratings_by_year(wh, loaded_ratings(spark, folder))
    return wh_plan.reload_rating_years(wh, loaded_ratings(spark, folder, "ratings_late"))


def load_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The typed tags table, loaded anew from the raw tag rows with their text unchanged."""
    wh = fresh_warehouse(spark, "tags")
    return wh_plan.load_table(wh, "tags", typed_tags_frame(raw_table(spark, folder, "tags_raw")))


def load_links(spark: SparkSession, folder: str) -> DataFrame:
    """The typed links table, loaded anew from the raw link rows."""
    return wh_plan.load_table(fresh_warehouse(spark, "links"), "links", loaded_links(spark, folder))


def restart_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of a build that stopped while writing the ratings and was then resumed.

    The stopped write is played by files of some raw rows left in the table's folder.
    """
    wh, raw, build = fresh_warehouse(spark, "restart"), raw_exports(spark, folder), run_id()
    wh_plan.warehouse_build(wh, raw, build, stop_after="load_movies")
    raw["movies"].write.mode("overwrite").orc(wh.path("ratings_analytics"))
    return wh_plan.warehouse_build(wh, raw, build, resume=True)


def merge_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Current rating per user and movie after merging the late delivery."""
    wh = fresh_warehouse(spark, "merge")
    wh_plan.merge_latest_ratings(wh, loaded_ratings(spark, folder))
    return wh_plan.merge_latest_ratings(wh, loaded_ratings(spark, folder, "ratings_late"))


def load_user_tables(wh: wh_plan.Warehouse, raw: dict[str, DataFrame]) -> None:
    """Land and load the exports that hold rows of users."""
    wh_plan.land_raw_exports(wh, {dataset: raw[dataset] for dataset in ("ratings", "tags")})
    wh_plan.stage_raw_tables(wh, ["ratings", "tags"])
    wh_plan.load_ratings(wh, load_ratings_frame(raw["ratings"]))
    wh_plan.load_ratings_by_year(wh, wh.table("ratings_analytics"))
    wh_plan.load_table(wh, "tags", typed_tags_frame(raw["tags"]))


def erase_user_data(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables that hold users' rows, then erase users 1 and 2 from all of them."""
    wh = fresh_warehouse(spark, "erase")
    load_user_tables(wh, raw_exports(spark, folder))
    return erasure.erase_users(wh, [1, 2], run_id())


def find_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load every table that holds users' rows, then find all rows of users 1 and 2."""
    wh, raw = fresh_warehouse(spark, "find"), raw_exports(spark, folder)
    load_user_tables(wh, raw)
    wh_plan.merge_latest_ratings(wh, wh.table("ratings_analytics"))
    wh_plan.merge_latest_ratings(wh, loaded_ratings(spark, folder, "ratings_late"))
    wh_plan.quarantine_ratings(wh, raw["ratings"])
    return user_rows.find_user_rows(wh, [1, 2])


def quarantine_bad_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw ratings into clean typed rows and quarantined rows with a reason."""
    return wh_plan.quarantine_ratings(fresh_warehouse(spark, "quarantine"), raw_table(spark, folder, "ratings_raw"))


def table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Load all warehouse tables and report their recorded row counts."""
    wh = fresh_warehouse(spark, "table_stats")
    wh_plan.load_movies(wh, loaded_movies(spark, folder))
    wh_plan.load_ratings(wh, loaded_ratings(spark, folder))
    wh_plan.load_ratings_by_year(wh, wh.table("ratings_analytics"))
    return wh_plan.table_statistics(wh)


def partition_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Load ratings by year and report recorded per-partition row counts."""
    wh = fresh_warehouse(spark, "partition_stats")
    wh_plan.load_ratings_by_year(wh, loaded_ratings(spark, folder))
    return wh_plan.partition_statistics(wh)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole build (land, stage, load, statistics); row count per table."""
    wh = fresh_warehouse(spark, "build")
    return wh_plan.warehouse_build(wh, raw_exports(spark, folder), build_id=run_id())


def refresh_title_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stored title figures after the late delivery came in and users 1 and 2 went."""
    wh, movies = fresh_warehouse(spark, "titles"), loaded_movies(spark, folder)
    ratings, late = loaded_ratings(spark, folder), loaded_ratings(spark, folder, "ratings_late")
    title_summary.change_title_summary(wh, movies, ratings, "first load")
    title_summary.change_title_summary(wh, movies, late, "late delivery")
    gone = ratings.unionAll(late).where(F.col("user_id").isin(1, 2))
    return title_summary.change_title_summary(wh, movies, gone, "erasure", removed=True)


def take_in_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings that the late delivery adds to both loaded ratings tables."""
    wh = fresh_warehouse(spark, "delivery")
    wh_plan.load_ratings(wh, loaded_ratings(spark, folder))
    wh_plan.load_ratings_by_year(wh, wh.table("ratings_analytics"))
    return delivery.take_in(wh, raw_table(spark, folder, "ratings_late"), "late")


def reconcile_rating_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings that only one of the two tables got, as the late delivery was appended to one alone."""
    wh = fresh_warehouse(spark, "reconcile")
    wh_plan.load_ratings(wh, loaded_ratings(spark, folder))
    wh_plan.load_ratings_by_year(wh, wh.table("ratings_analytics"))
    wh_plan.append_ratings(wh, loaded_ratings(spark, folder, "ratings_late"))
    return delivery.differing_ratings(wh)


def ratings_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with the time in which it was current, late ratings included."""
    wh = fresh_warehouse(spark, "history")
    timelines.extend_history(wh, loaded_ratings(spark, folder))
    return timelines.extend_history(wh, loaded_ratings(spark, folder, "ratings_late"))


def cluster_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded ratings, stored a second time for lookups by user and by movie alike."""
    wh = fresh_warehouse(spark, "clustered")
    wh_plan.load_ratings(wh, loaded_ratings(spark, folder))
    return clustering.cluster_ratings(wh, wh.table("ratings_analytics"), files=4 * spark.sparkContext.defaultParallelism)


# ------------------------------------------------------------------- recommendations


def als_user_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unrated movies per user with the highest predicted rating."""
    shared_dir(spark)
    return recommend.als_user_recommendations(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def evaluate_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the recommendation model on each user's latest rating, which it has not seen."""
    shared_dir(spark)
    classified = quality.classify_ratings(raw_table(spark, folder, "ratings_raw"))
    return recommend.evaluate_recommendations(quality.clean_ratings(classified))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For each movie, the ten movies whose ratings agree most with its own."""
    classified = quality.classify_ratings(raw_table(spark, folder, "ratings_raw"))
    return similar.similar_movies(quality.clean_ratings(classified))


def liked_together(spark: SparkSession, folder: str) -> DataFrame:
    """All sets of movies that at least one in twenty users like together."""
    classified = quality.classify_ratings(raw_table(spark, folder, "ratings_raw"))
    return affinity.liked_together(quality.clean_ratings(classified))


def movie_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Standing of every rated movie in the graph of similar movies."""
    clean = quality.clean_ratings(quality.classify_ratings(raw_table(spark, folder, "ratings_raw")))
    return affinity.movie_influence(clean.select("movie_id").distinct(), similar.similar_movies(clean))


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of catalogue movies, overall and per genre, that the model recommends to anyone."""
    shared_dir(spark)
    movies = loaded_movies(spark, folder)
    recommendations = recommend.als_user_recommendations(movies, loaded_ratings(spark, folder))
    return recommend.recommendation_coverage(movies, recommendations)


# ---------------------------------------------------------------- rating profiles


def rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's rating sittings, parted by 30 idle minutes."""
    return timelines.rating_sessions(loaded_ratings(spark, folder))


def rating_before_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag with what the user had last rated the movie before."""
    tags = typed_tags_frame(raw_table(spark, folder, "tags_raw"))
    return timelines.rating_before_tag(tags, loaded_ratings(spark, folder))


def genre_drift_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort and genre: mean rating in the cohort's first and latest year."""
    return analytics.genre_drift_by_cohort(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def rating_by_movie_age(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count and mean by the age of the movie when it was rated."""
    return analytics.rating_by_movie_age(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def ratings_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Rating counts and means by genre, year and star value with all subtotals."""
    return analytics.ratings_cube(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def user_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: whether ratings grew harsher or kinder from the first year to the latest."""
    return analytics.user_rating_drift(loaded_ratings(spark, folder))


def movie_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogue movie with its external ids, ratings and most used tag."""
    return analytics.movie_overview(
        loaded_movies(spark, folder), loaded_links(spark, folder), loaded_ratings(spark, folder), tags_per_movie(spark, folder)
    )


def genre_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and star value: ratings and their share of the genre."""
    return analytics.genre_rating_distribution(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def user_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and genre: mean rating there against the user's overall mean."""
    return analytics.user_genre_affinity(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def genre_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of genres: how many users rate both, to plan campaigns across them."""
    return analytics.genre_audience_overlap(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def rating_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC weekday and hour: ratings given and their mean."""
    return analytics.rating_time_of_day(loaded_ratings(spark, folder))


def user_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-rating-year cohort and year: active users of the cohort and their ratings."""
    return analytics.user_cohort_activity(loaded_ratings(spark, folder))


def genre_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC year and genre: ratings of the genre's movies and their share of the year."""
    return analytics.genre_share_by_year(loaded_movies(spark, folder), loaded_ratings(spark, folder))


def movie_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and UTC year: rating rows and rounded mean rating."""
    return analytics.movie_yearly_trend(loaded_ratings(spark, folder))
