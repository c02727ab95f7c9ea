"""A small hand-built catalogue and rating set with known answers.

Each line of the fixture is a movie with n identical ratings from users 0..n-1 at the
first second of 2018, chosen to sit on both sides of the vote thresholds, to tie, to
share a title and to carry NULLs.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pyarrow as pa
import pytest

from reelhouse.plans import analytics, quality

T2018 = dt.datetime(2018, 1, 1)
MOVIES = [
    (1, "A", "X|Y", 51, 5.0), (2, "B", "X", 50, 5.0), (3, "C", "X", 51, 5.0), (4, "D", "X", 26, 4.0),
    (5, "D", "X", 26, 5.0), (6, "E", "X", 51, 4.0), (7, "F", "X", 51, 3.0), (8, "G", "X", 49, 5.0),
    (9, "H", "Z|Z", 26, 2.0), (10, "I", None, 51, 1.0), (11, "J", "(no genres listed)", 0, None),
    (12, "K", "Y", 49, 5.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    movies = spark.createDataFrame([(m, t, g) for m, t, g, _, _ in MOVIES], "movie_id int, title string, genres string")
    rows = [(u, m, r, T2018) for m, _, _, n, r in MOVIES for u in range(n)]
    rows += [(u, 99, 5.0, T2018) for u in range(60)]
    rows += [(None, 12, 5.0, dt.datetime(2017, 12, 31, 23, 59, 59)), (1, 7, None, None)]
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating float, rating_time timestamp")
    return movies, ratings


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_rated_titles(golden):
    movies, ratings = golden
    assert rows(analytics.top_rated_titles(movies, ratings)) == [
        ("A", 5.0, 51), ("B", 5.0, 50), ("C", 5.0, 51), ("D", 4.5, 52), ("E", 4.0, 51), ("F", 3.0, 52), ("I", 1.0, 51),
    ]


def test_genre_counts(golden):
    movies, _ = golden
    assert rows(analytics.genre_counts(movies)) == [("X", 8), ("Y", 2), ("Z", 2), ("(no genres listed)", 1)]


def test_yearly_rating_trend(golden):
    _, ratings = golden
    assert rows(analytics.yearly_rating_trend(ratings)) == [(2017, 1, 5.0), (2018, 541, 4.15), (None, 1, None)]


def test_top_titles_per_genre(golden):
    movies, ratings = golden
    got = sorted(rows(analytics.top_titles_per_genre(movies, ratings)))
    assert got == sorted([
        ("X", "A", 5.0, 1), ("X", "C", 5.0, 1), ("X", "D", 4.5, 2), ("X", "E", 4.0, 3), ("Y", "A", 5.0, 1), ("Z", "H", 2.0, 1),
    ])


def test_genre_rating_summary(golden):
    """The rating without a value counts for X but not for its mean; Y's without a user doesn't count."""
    got = sorted(rows(analytics.genre_rating_summary(*golden)))
    assert got == [("(no genres listed)", 1, 0, None), ("X", 8, 356, 4.5), ("Y", 2, 100, 5.0), ("Z", 1, 26, 2.0)]


def test_genre_audience_overlap(golden):
    """X has users 0 to 50, Y the same, Z 0 to 25; the genre without ratings meets none."""
    got = sorted(rows(analytics.genre_audience_overlap(*golden)))
    assert got == [("X", "Y", 51, 1.0), ("X", "Z", 26, 26 / 51), ("Y", "Z", 26, 26 / 51)]


def test_top_rated_titles_by_year(golden):
    """Equal means go by title; K has no rating with a user in 2017."""
    best = [("A", 5.0, 51), ("B", 5.0, 50), ("C", 5.0, 51), ("D", 4.5, 52), ("E", 4.0, 51), ("F", 3.0, 51), ("I", 1.0, 51)]
    got = sorted(rows(analytics.top_rated_titles_by_year(*golden)))
    assert got == [(2018, position, *title) for position, title in enumerate(best, 1)]


def test_year_over_year_rating_change(golden):
    first, second = sorted(rows(analytics.year_over_year_rating_change(golden[1])))
    assert first == (2017, 1, 5.0, None, None, None)
    assert second == (2018, 541, pytest.approx(2244 / 541), 2017, 540, pytest.approx(2244 / 541 - 5))


def test_tag_counts(spark):
    given = [(1, 1, "fun"), (1, 1, "fun"), (2, None, "fun"), (None, 3, "fun"), (1, 1, None), (1, 1, "dark"), (2, 2, "calm")]
    tags = spark.createDataFrame(given, "user_id int, movie_id int, tag string")
    assert rows(quality.tag_counts(tags)) == [("fun", 4, 2, 2), (None, 1, 1, 1), ("calm", 1, 1, 1), ("dark", 1, 1, 1)]


def test_period_means_agree(golden):
    _, ratings = golden
    by_scan = analytics.period_mean_by_scan(ratings, "2018").first()[0]
    text_prefix = analytics.period_mean_by_scan(ratings, "2018-01-01 00").first()[0]
    assert by_scan == pytest.approx(text_prefix)
    assert analytics.period_mean_by_scan(ratings, "1990").first()[0] is None


def test_half_up_rounding(spark):
    # 201/200 = 1.005 exactly: rounds up to 1.01.
    movies = spark.createDataFrame([(1, "T", "X")], "movie_id int, title string, genres string")
    exact = spark.createDataFrame(
        [(u, 1, 1.0 + (0.5 if u < 2 else 0.0), T2018) for u in range(200)],
        "user_id int, movie_id int, rating float, rating_time timestamp",
    )
    assert rows(analytics.top_rated_titles(movies, exact)) == [("T", 1.01, 200)]


def test_preview_rows_come_from_the_load(golden, spark):
    _, ratings = golden
    from collections import Counter

    loaded = Counter(rows(ratings))
    got = Counter(rows(analytics.preview_ratings(ratings, 5)))
    assert sum(got.values()) == 5
    assert all(loaded[r] >= n for r, n in got.items())
    small = ratings.limit(3)
    assert len(rows(analytics.preview_ratings(small, 5))) == 3


def test_user_rating_drift(spark):
    at = [dt.datetime(y, 6, 1) for y in (2001, 2005, 2010)]
    ratings = spark.createDataFrame(
        [(1, 1, 2.0, at[0]), (1, 2, 3.0, at[0]), (1, 1, 0.5, at[1]), (1, None, 4.0, at[2]), (2, 1, 5.0, at[1]), (3, 1, None, at[1]), (None, 1, 1.0, at[0])],
        "user_id int, movie_id int, rating float, rating_time timestamp",
    )
    assert sorted(rows(analytics.user_rating_drift(ratings))) == [(1, 2001, 2010, 2.5, 4.0, 1.5), (2, 2005, 2005, 5.0, 5.0, 0.0)]


def test_movie_overview_counts_no_row_twice(spark):
    movies = spark.createDataFrame([(1, "A", "X"), (1, "A", "X"), (2, None, None), (None, "B", "X")], "movie_id int, title string, genres string")
    links = spark.createDataFrame([(1, "007", 7), (1, "007", 7), (9, "1", 1)], "movie_id int, imdb_id string, tmdb_id int")
    ratings = spark.createDataFrame([(1, 1, 4.0), (1, 1, 4.0), (None, 1, 1.0), (5, 9, 2.0)], "user_id int, movie_id int, rating float")
    tags = spark.createDataFrame([(1, 3, "dark")], "movie_id int, num_rows long, top_tag string")
    assert sorted(rows(analytics.movie_overview(movies, links, ratings, tags))) == [
        (1, "A", "X", "007", 7, 2, 3.0, 3, "dark"), (2, None, None, None, None, 0, None, 0, None),
    ]


SUMMED = [lambda x, y: x, lambda x, y: y, lambda x, y: x * x, lambda x, y: y * y, lambda x, y: x * y]
