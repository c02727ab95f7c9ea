"""Deliveries reach both ratings tables once, wherever a run stops."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from reelhouse.plans import delivery
from reelhouse.plans import warehouse as wp
from reelhouse.plans.loading import load_ratings_frame
from reelhouse.session import database_name
from reelhouse.sources.catalog import bucket_count, recorded_table_stats

TEXT = "user_id string, movie_id string, rating string, rated_at string"


def four(df):
    return Counter((r.user_id, r.movie_id, r.rating, r.rating_time) for r in df.collect())


def test_a_delivery_stopped_anywhere_is_taken_in_once(spark, monkeypatch):
    wh = wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="delivery-"), database_name("delivery"))
    loaded = [("1", "5", "4.0", "1500000000")] * 2 + [(None, "5", "4.0", "1500000000"), ("1", "5", "x", None)]
    # Made-up delivery: a header, bad rows, one that is loaded already, a repeated new one and a new opinion.
    rows = [("userId", "movieId", "rating", "timestamp"), ("1", "5", "9", "1500000000"), ("u", "5", "9", "x"), ("u", "5", "9", "x")]
    rows += [(" 1", "5.0", "4", "1500000000"), ("2", "6", "3.5", "1600000000"), ("2", "6", "3.5", "1600000000"), ("1", "5", "2.0", "1600000001")]
    before, raw = load_ratings_frame(spark.createDataFrame(loaded, TEXT)), spark.createDataFrame(rows, TEXT)
    wp.load_ratings(wh, before)
    wp.load_ratings_by_year(wh, wh.table("ratings_analytics"))
    record, append, stopped = wp.record_step, delivery.append_once, set()

    def once(name, act):
        """Stops after the work of each name, the first time."""
        act()
        if name not in stopped:
            stopped.add(name)
            raise InterruptedError

    monkeypatch.setattr(wp, "record_step", lambda *args: once(args[2], lambda: None) or record(*args))
    monkeypatch.setattr(delivery, "append_once", lambda new, table, *args, again: once(table, lambda: append(new, table, *args, again=again)))
    while True:
        try:
            added = four(delivery.take_in(wh, raw, "first"))
            break
        except InterruptedError:
            continue
    assert len(stopped) == 5
    want = Counter({key: 1 for key in four(load_ratings_frame(spark.createDataFrame(rows[5:], TEXT)))})
    assert added == want and len(want) == 2
    for _ in range(2):
        for table in delivery.TABLES:
            assert four(wh.table(table)) == four(before) + want
            assert recorded_table_stats(spark, wh.name(table))[1] == len(loaded) + 2
        assert Counter(r.reason for r in wh.table(delivery.QUARANTINE).collect()) == {"bad_rating": 1, "bad_user_id": 2}
        assert delivery.take_in(wh, raw, "first").count() == 0
    assert bucket_count(spark, wh.name("ratings_analytics")) == wp.BUCKETS
    assert delivery.differing_ratings(wh).count() == 0
    assert delivery.take_in(wh, raw, "the same under another name").count() == 0


def test_differences_count_copies_and_nulls(spark):
    wh = wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="differ-"), database_name("differ"))
    rows = [("1", "5", "4.0", "1500000000")] * 2 + [(None, None, None, None), ("2", "5", "4.0", None)]
    wp.load_ratings(wh, load_ratings_frame(spark.createDataFrame(rows, TEXT)))
    wp.load_ratings_by_year(wh, load_ratings_frame(spark.createDataFrame(rows[1:3] * 2, TEXT)))
    found = {(r.user_id, r.analytics_rows, r.partitioned_rows) for r in delivery.differing_ratings(wh).collect()}
    assert found == {(None, 1, 2), (2, 1, 0)}


def test_larger_tables_are_compared_in_more_parts(spark, monkeypatch):
    wh = wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="parts-"), database_name("parts"))
    rows = load_ratings_frame(spark.createDataFrame([("1", str(movie), "4.0", "1500000000") for movie in range(30)], TEXT))
    wp.load_ratings(wh, rows)
    wp.load_ratings_by_year(wh, rows.where("movie_id > 0"))
    monkeypatch.setattr(delivery, "ROWS_PER_TASK", 2)
    found = delivery.differing_ratings(wh)
    assert [r.movie_id for r in found.collect()] == [0]
    assert "rating_time#" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 30), REPARTITION_BY_NUM" in plan
