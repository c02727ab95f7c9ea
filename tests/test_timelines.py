"""Sittings, tags, past days, kept title figures, subtotals and layouts, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
from collections import Counter

import pytest

from conftest import scanned_files
from reelhouse.plans import analytics, clustering, timelines, title_summary
from reelhouse.plans import warehouse as wp
from reelhouse.session import database_name

RATINGS = "user_id int, movie_id int, rating float, rating_time timestamp"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def counting_reads(spark, df):
    """``df`` with a counter of the rows read from it, repeated reads included."""
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    return spark.createDataFrame(df.rdd.map(seen), df.schema), read


@pytest.fixture()
def wh(spark):
    return wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="times-"), database_name("times"))


def test_sittings_cross_midnight_and_part_at_thirty_minutes(spark):
    rows = [(1, m, 3.0, at(t)) for m, t in [(5, "2020-12-31 23:50:00"), (6, "2021-01-01 00:19:59"), (6, "2021-01-01 00:19:59")]]
    rows += [(1, None, None, at("2021-01-01 00:49:59")), (1, 5, 1.0, at("2021-01-01 01:10:00"))]
    # One rating every 20 minutes for four days is a single sitting.
    rows += [(2, m % 7, 2.0, at("2020-02-27 00:00:00") + dt.timedelta(minutes=20 * m)) for m in range(288)]
    rows += [(None, 5, 3.0, at("2020-01-01 00:00:00")), (3, 5, 3.0, None), (3, 5, 3.0, at("2020-01-01 00:00:00"))]
    found = timelines.rating_sessions(spark.createDataFrame(rows, RATINGS).repartition(5)).collect()
    assert sorted(map(tuple, found)) == [
        (1, at("2020-12-31 23:50:00"), at("2021-01-01 00:19:59"), 3, 2),
        (1, at("2021-01-01 00:49:59"), at("2021-01-01 01:10:00"), 2, 1),
        (2, at("2020-02-27 00:00:00"), at("2020-03-01 23:40:00"), 288, 7),
        (3, at("2020-01-01 00:00:00"), at("2020-01-01 00:00:00"), 1, 1),
    ]


@pytest.mark.parametrize("job", [timelines.rating_sessions])
def test_ratings_are_read_once(spark, job):
    rows = [(u, m, 4.5, at("2020-01-01 10:00:00") + dt.timedelta(hours=m)) for u in range(9) for m in range(30, 34)]
    ratings, read = counting_reads(spark, spark.createDataFrame(rows, RATINGS))
    assert job(ratings).collect()
    assert read.value == len(rows)


def test_ratings_are_not_sorted_to_find_tagged_pairs(spark):
    ratings = spark.createDataFrame([(1, 5, 2.0, at("2020-01-01 10:00:00"))], RATINGS)
    tags = spark.createDataFrame([(1, 5, "late", at("2020-01-02 10:00:00"))], "user_id int, movie_id int, tag string, tag_time timestamp")
    plan = timelines.rating_before_tag(tags, ratings)._jdf.queryExecution().executedPlan().toString()
    assert {line.split("Join")[0].split()[-1] for line in plan.splitlines() if "LeftSemi" in line} == {"ShuffledHash"}


def test_the_last_rating_before_a_tag(spark):
    rated = [(1, 5, 2.0, "2020-01-01 10:00:00"), (1, 5, 4.5, "2020-01-03 10:00:00"), (1, 5, 3.0, "2020-01-03 10:00:00")]
    rated += [(1, 5, None, "2020-01-03 11:00:00"), (1, 6, 1.0, "2020-01-01 00:00:00"), (2, 5, 5.0, "2020-01-01 00:00:00"), (None, 5, 5.0, "2020-01-01 00:00:00")]
    ratings = spark.createDataFrame([(*r[:3], at(r[3])) for r in rated] + [(1, 5, 5.0, None)], RATINGS)
    first, best = (2.0, at("2020-01-01 10:00:00")), (4.5, at("2020-01-03 10:00:00"))
    want = [
        ((1, 5, "before any", at("2020-01-01 09:00:00")), (None, None)),
        ((1, 5, "same second", at("2020-01-01 10:00:00")), (None, None)),
        ((1, 5, "days later", at("2020-01-02 10:00:00")), first),
        ((1, 5, "same second", at("2020-01-03 10:00:00")), first),
        ((1, 5, None, at("2020-01-03 10:00:01")), best),
        ((1, 5, None, at("2020-01-03 10:00:01")), best),
        ((1, 5, "years later", at("2023-01-03 10:00:01")), best),
        ((None, 5, "nobody", at("2023-01-03 10:00:01")), (None, None)),
        ((1, 5, "no time", None), (None, None)),
    ]
    tags = spark.createDataFrame([tag for tag, _ in want], "user_id int, movie_id int, tag string, tag_time timestamp")
    found = timelines.rating_before_tag(tags, ratings).collect()
    assert Counter(map(tuple, found)) == Counter((*tag, *rating) for tag, rating in want)


def test_late_ratings_correct_the_history(spark, wh):
    days = [at(f"2020-01-0{d} 00:00:00") for d in range(1, 8)]
    rows = [(1, 5, 2.0, days[0]), (1, 5, 4.0, days[4]), (1, 5, None, days[4]), (1, 5, 4.0, days[6]), (2, 5, None, days[1]), (1, None, 1.0, days[0]), (1, 6, 1.0, None)]
    late = spark.createDataFrame([(1, 5, 3.0, days[2]), (1, 5, 4.5, days[4])], RATINGS)
    timelines.extend_history(wh, spark.createDataFrame(rows, RATINGS), buckets=3)
    want = {(1, 5, 2.0, days[0], days[2]), (1, 5, 3.0, days[2], days[4]), (1, 5, 4.5, days[4], days[6]), (1, 5, 4.0, days[6], None), (2, 5, None, days[1], None)}
    for _ in range(2):
        history = timelines.extend_history(wh, late)
        assert Counter(map(tuple, history.collect())) == Counter(want)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert {tuple(r)[:3] for r in timelines.current_at(history, days[3]).collect()} == {(1, 5, 3.0), (2, 5, None)}
    assert {tuple(r)[:3] for r in timelines.current_at(history, days[4]).collect()} == {(1, 5, 4.5), (2, 5, None)}


def test_ratings_move_once_into_the_history(spark, wh, monkeypatch):
    days, write, moved = [at(f"2020-01-0{d} 00:00:00") for d in (1, 2)], timelines.write_bucketed, []

    def planned(rows, *args, **options):
        moved.append(rows._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        write(rows, *args, **options)

    monkeypatch.setattr(timelines, "write_bucketed", planned)
    # Half of the rows are one user's for one movie; others come twice or lack an id, a time or a rating.
    rows = [(1, 5, i / 8, days[0]) for i in range(40)] + [(u, 5, 3.0, days[1]) for u in range(20)] * 2
    rows += [(None, 5, 1.0, days[0]), (1, None, 1.0, days[0]), (1, 5, 1.0, None), (2, 6, None, days[0])]
    for ratings in (spark.createDataFrame(rows, RATINGS), spark.createDataFrame(rows[:0], RATINGS)):
        timelines.extend_history(wh, ratings, buckets=3)
    assert moved == [1, 1]
    stored = Counter(map(tuple, wh.table(f"{timelines.HISTORY}_rows").collect()))
    assert stored == Counter([(1, 5, 39 / 8, days[0]), (2, 6, None, days[0]), *((u, 5, 3.0, days[1]) for u in range(20))])


def test_title_figures_follow_changes_exactly(spark, wh):
    movies = spark.createDataFrame([(1, "A"), (2, "A"), (3, None), (4, "B"), (4, "B"), (5, "C"), (None, "D")], "movie_id int, title string")
    now = at("2020-01-01 00:00:00")
    first = spark.createDataFrame([(1, 1, 4.0, now), (None, 2, 1.0, now), (2, 3, None, now), (3, 4, 5.0, now), (3, None, 5.0, now)], RATINGS)
    more = spark.createDataFrame([(1, 1, 3e30, now), (1, 5, 0.1, now), (1, 5, 0.2, now)], RATINGS)

    def figures(summary):
        return {r.title: (r.num_ratings, r.avg_rating) for r in summary.collect()}

    before = {"A": (1, 2.5), None: (1, None), "B": (2, 5.0)}
    assert figures(title_summary.change_title_summary(wh, movies, first, "first")) == before
    for _ in range(2):
        added = figures(title_summary.change_title_summary(wh, movies, more, "second"))
        assert added["C"] == (2, pytest.approx(0.15)) and added["A"][0] == 2 and added["B"] == before["B"]
    assert figures(title_summary.change_title_summary(wh, movies, more, "third", removed=True)) == before
    gone = title_summary.change_title_summary(wh, movies, first.where("movie_id = 4"), "fourth", removed=True)
    assert figures(gone) == {"A": (1, 2.5), None: (1, None)}


def test_subtotals_count_a_rating_once_and_keep_null_groups_apart(spark):
    movies = spark.createDataFrame([(1, "x", "Drama|War|Drama"), (1, "x", "War"), (2, "y", None)], "movie_id int, title string, genres string")
    rows = [(1, 1, 4.0, at("2020-01-01 00:00:00")), (2, 1, None, None), (3, 2, 2.0, at("2020-05-01 00:00:00")), (4, None, 2.0, None)]
    found = analytics.ratings_cube(movies, spark.createDataFrame(rows, RATINGS)).collect()
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in found}
    assert len(cube) == len(found)
    assert cube[None, None, None, True, True, True] == (4, pytest.approx(8 / 3))
    assert cube[None, None, None, True, False, True] == (2, 2.0) and cube[None, None, None, True, True, False] == (1, None)
    assert cube[None, 2020, None, True, False, True] == (2, 3.0) and cube[None, None, 2.0, True, True, False] == (2, 2.0)
    for genre in ("Drama", "War"):
        assert cube[genre, None, None, False, True, True] == (2, 4.0) and cube[genre, None, None, False, False, False] == (1, None)
    # Over all genres: 3 year and star pairs with 2 more by NULL, as many years and stars; 2 ratings per genre.
    assert Counter(r.genre for r in found) == {None: 4 + 2 + 3 + 1, "Drama": 7, "War": 7}


def test_clustered_ratings_serve_both_lookups(spark, wh):
    draw = random.Random(2)
    now = at("2020-01-01 00:00:00")
    rows = [(draw.randrange(300), 7 if i % 3 == 0 else draw.randrange(200), 3.0, now) for i in range(6000)] + [(None, None, None, None)] * 3
    ratings = spark.createDataFrame(rows, RATINGS)
    for _ in range(2):
        table = clustering.cluster_ratings(wh, ratings, files=32)
    files = len(table.inputFiles())
    assert Counter(map(tuple, table.collect())) == Counter(map(tuple, ratings.collect())) and files > 20
    for key, value, most in (("user_id", 5, 0.5), ("movie_id", 9, 0.5), ("movie_id", 7, 0.8), ("user_id", 10**6, 0.5)):
        found = clustering.look_up(wh, key, value)
        got = found.collect()
        assert Counter(map(tuple, got)) == Counter(r for r in rows if r[key == "movie_id"] == value)
        assert scanned_files(found) < most * files
