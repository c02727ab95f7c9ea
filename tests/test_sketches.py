"""Approximate answers against brute force, sampling properties and recommendations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from reelhouse import jobs
from reelhouse.plans import sketches

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def loaded(spark):
    folder = scale_dir(SCALE)
    return jobs.loaded_movies(spark, folder), jobs.loaded_ratings(spark, folder)


def test_distinct_raters_within_error(loaded):
    _, ratings = loaded
    got = sketches.approx_distinct_raters_per_movie(ratings)
    exact = ratings.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.count_distinct("user_id").alias("exact"))
    pdf = got.join(exact, "movie_id", "full_outer").toPandas()
    assert pdf["approx_raters"].notna().all() and pdf["exact"].notna().all()
    err = (pdf["approx_raters"] - pdf["exact"]).abs() / pdf["exact"].clip(lower=1)
    assert (err <= 0.10).all()
    assert (err <= 0.05).mean() >= 0.95


def test_distinct_users_per_year_within_error(loaded):
    _, ratings = loaded
    got = sketches.approx_distinct_users_per_year(ratings)
    exact = ratings.where("rating_time IS NOT NULL").groupBy(F.year("rating_time").alias("rating_year")).agg(
        F.count_distinct("user_id").alias("exact")
    )
    pdf = got.join(exact, "rating_year", "full_outer").toPandas()
    assert ((pdf["approx_users"] - pdf["exact"]).abs() <= 0.05 * pdf["exact"]).all()


def _rank_ok(values: pd.Series, picked: float, q: float) -> bool:
    s = values.sort_values().reset_index(drop=True)
    n = len(s)
    lo = int((s < picked).sum()) + 1
    hi = int((s <= picked).sum())
    target = q * n
    return picked in set(s) and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n)


def test_quartiles_by_year_rank_bounds(loaded):
    _, ratings = loaded
    got = sketches.approx_rating_quartiles_by_year(ratings).toPandas()
    data = ratings.where("rating IS NOT NULL AND rating_time IS NOT NULL").select(
        F.year("rating_time").alias("y"), "rating"
    ).toPandas()
    assert len(got) == data["y"].nunique()
    for row in got.itertuples():
        vals = data.loc[data["y"] == row.rating_year, "rating"]
        assert row.q1 <= row.q2 <= row.q3
        for q, v in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert _rank_ok(vals, v, q)


def test_median_by_genre_rank_bounds(loaded):
    movies, ratings = loaded
    got = sketches.approx_median_rating_by_genre(movies, ratings).toPandas()
    pairs = movies.where("movie_id IS NOT NULL").select("movie_id", F.explode(F.split("genres", r"\|", -1)).alias("genre")).distinct()
    data = ratings.where("rating IS NOT NULL").join(pairs, "movie_id").select("genre", "rating").toPandas()
    assert set(got["genre"]) == set(data["genre"])
    for row in got.itertuples():
        assert _rank_ok(data.loc[data["genre"] == row.genre, "rating"], row.median_rating, 0.5)


def test_most_rated_movies_exact(loaded):
    _, ratings = loaded
    got = {r.movie_id: r.approx_rows for r in sketches.approx_most_rated_movies(ratings).collect()}
    counts = ratings.where("movie_id IS NOT NULL").groupBy("movie_id").count().toPandas()
    total = counts["count"].sum()
    heavy = counts[counts["count"] > 0.01 * total]
    assert got == dict(zip(heavy["movie_id"], heavy["count"]))


def test_sample_is_repeatable_and_sized(loaded):
    _, ratings = loaded
    n = ratings.count()
    a = sketches.sample_ratings(ratings, 0.01, seed=5)
    b = sketches.sample_ratings(ratings, 0.01, seed=5)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(rows_a) - n * 0.01) <= 5 * sd
    assert a.subtract(ratings).count() == 0


def test_sample_does_not_depend_on_file_splits(spark):
    key, found = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    for size in ("128m", "40k"):
        spark.conf.set(key, size)
        found.append(sorted(map(tuple, jobs.sample_ratings(spark, scale_dir("sf0.01")).collect()), key=str))
    spark.conf.set(key, before)
    assert found[0] == found[1] and found[0]
