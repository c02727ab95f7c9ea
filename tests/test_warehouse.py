"""Warehouse loads: CSV round trips, table layouts, statistics, reloads, merges,
restarts and the physical plans that make them scale."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from conftest import scale_dir
from reelhouse import jobs
from reelhouse.plans import analytics, erasure, user_rows
from reelhouse.plans import warehouse as wp
from reelhouse.plans.loading import load_ratings_frame, typed_tags_frame
from reelhouse.session import database_name
from reelhouse.sources.catalog import MAX_OPEN_FILES, bucket_count, recorded_table_stats
from reelhouse.sources.csv import land_csv, scan_csv
from reelhouse.sources.raw import read_raw

SMALL = "sf0.001"


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture()
def wh(spark):
    return wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="wh-"), database_name("test"))


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up rows with quotes, commas, padding, accents, NULLs and header-like text.
    rows = [
        ("1", 'say "hi", ok', " pad ", "é"),
        ("userId", "movieId", "rating", "timestamp"),
        (None, "", "x", None),
        ("2", "a,b", '"', "🎬"),
        ("3", "two\nlines", "x\r\ny", "z"),
    ]
    df = spark.createDataFrame(rows * 3, "a string, b string, c string, d string").repartition(3)
    path = str(tmp_path / "landed")
    assert land_csv(df, path, ["userId", "movieId", "rating", "timestamp"]) == 15
    files = glob.glob(os.path.join(path, "part-*"))
    assert files
    for f in files:
        with open(f, encoding="utf-8") as fh:
            first = fh.readline().rstrip("\n")
        assert first == "userId,movieId,rating,timestamp"
    back = scan_csv(spark, path, ["a", "b", "c", "d"])

    def blank(d):
        return d.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in d.columns])

    assert multiset(blank(back)) == multiset(blank(df))
    # Landing again replaces the earlier copy.
    land_csv(df.limit(2), path, ["userId", "movieId", "rating", "timestamp"])
    assert scan_csv(spark, path, ["a", "b", "c", "d"]).count() == 2


def test_stage_is_repeatable_and_drop_keeps_files(spark, wh):
    raw = jobs.raw_exports(spark, scale_dir(SMALL))
    wp.land_raw_exports(wh, raw)
    first = multiset(wp.stage_raw_tables(wh))
    assert multiset(wp.stage_raw_tables(wh)) == first
    names = {t.name for t in spark.catalog.listTables(wh.db)}
    assert set(wp.STAGED_TABLES) <= names
    assert dict(first)["ratings_raw"] == raw["ratings"].count()
    spark.sql(f"DROP TABLE {wh.name('tags_raw')}")
    assert glob.glob(os.path.join(local(wh.landing("tags")), "part-*"))


def test_bucketed_layouts_and_stats(spark, wh):
    folder = scale_dir(SMALL)
    wp.load_movies(wh, jobs.loaded_movies(spark, folder))
    first = multiset(wh.table("movies_bucketed"))
    wp.load_movies(wh, jobs.loaded_movies(spark, folder))
    assert multiset(wh.table("movies_bucketed")) == first == multiset(wh.table("movies"))
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('movies_bucketed')}").collect()}
    assert desc["Num Buckets"] == "8" and "movie_id" in desc["Bucket Columns"] and "movie_id" in desc["Sort Columns"]

    ratings = jobs.loaded_ratings(spark, folder)
    table = wp.load_ratings(wh, ratings)
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('ratings_analytics')}").collect()}
    assert desc["Num Buckets"] == "8" and "movie_id" in desc["Bucket Columns"]
    files = glob.glob(os.path.join(local(wh.path("ratings_analytics")), "part-*"))
    assert files and all("snappy" in f for f in files)
    bucket_ids = {int(os.path.basename(f).split("_")[1].split(".")[0]) for f in files}
    assert bucket_ids <= set(range(8))
    assert recorded_table_stats(spark, wh.name("ratings_analytics"))[1] == table.count() == ratings.count()


def test_partitioned_load_reload_and_stats(spark, wh):
    folder = scale_dir(SMALL)
    raw_typed = jobs.loaded_ratings(spark, folder)
    late_typed = jobs.loaded_ratings(spark, folder, "ratings_late")
    wp.load_ratings_by_year(wh, raw_typed)
    stats = {r.rating_year: r.row_count for r in wp.partition_statistics(wh).collect()}
    expected = {r.y: r.n for r in raw_typed.groupBy(F.year("rating_time").alias("y")).agg(F.count("*").alias("n")).collect()}
    assert stats == expected
    assert None in stats

    late_years = {r.y for r in late_typed.select(F.year("rating_time").alias("y")).distinct().collect()}
    before = {y: multiset(wh.table("ratings_partitioned").where(F.col("rating_year").eqNullSafe(y))) for y in stats}
    wp.reload_rating_years(wh, late_typed)
    once = multiset(wh.table("ratings_partitioned"))
    wp.reload_rating_years(wh, late_typed)
    assert multiset(wh.table("ratings_partitioned")) == once
    for y, rows in before.items():
        now = multiset(wh.table("ratings_partitioned").where(F.col("rating_year").eqNullSafe(y)))
        if y in late_years:
            want = multiset(late_typed.where(F.year("rating_time").eqNullSafe(y)).withColumn("rating_year", F.year("rating_time")))
            assert now == want
        else:
            assert now == rows


def test_append_keeps_rows_and_buckets(spark, wh):
    folder = scale_dir(SMALL)
    raw_typed = jobs.loaded_ratings(spark, folder)
    late_typed = jobs.loaded_ratings(spark, folder, "ratings_late")
    wp.load_ratings(wh, raw_typed)
    table = wp.append_ratings(wh, late_typed)
    assert multiset(table) == multiset(raw_typed.unionByName(late_typed))
    assert recorded_table_stats(spark, wh.name("ratings_analytics"))[1] == raw_typed.count() + late_typed.count()


def test_merge_is_idempotent_and_order_free(spark, wh):
    folder = scale_dir(SMALL)
    raw_typed = jobs.loaded_ratings(spark, folder)
    late_typed = jobs.loaded_ratings(spark, folder, "ratings_late")
    wp.merge_latest_ratings(wh, raw_typed)
    merged = multiset(wp.merge_latest_ratings(wh, late_typed))
    assert multiset(wp.merge_latest_ratings(wh, late_typed)) == merged
    assert merged == multiset(wp.latest_per_pair(raw_typed.unionByName(late_typed)))
    keys = wh.table("current_ratings").groupBy("user_id", "movie_id").count()
    assert keys.where("count > 1").count() == 0


def test_merge_adds_files_and_reads_without_a_shuffle(spark, wh):
    folder = scale_dir(SMALL)
    wp.merge_latest_ratings(wh, jobs.loaded_ratings(spark, folder), buckets=4)
    before = set(wh.table("current_ratings_rows").inputFiles())
    late = jobs.loaded_ratings(spark, folder, "ratings_late")
    merged = wp.merge_latest_ratings(wh, late)
    assert before < set(wh.table("current_ratings_rows").inputFiles())
    assert "Exchange" not in _plan(merged)
    assert bucket_count(spark, wh.name("current_ratings_rows")) == 4
    rows = multiset(merged)
    assert multiset(wp.compact_latest_ratings(wh)) == rows
    assert wh.table("current_ratings_rows").count() == len(rows)
    assert "Exchange" not in _plan(wh.table("current_ratings"))
    assert multiset(wp.merge_latest_ratings(wh, late)) == rows


def test_restart_after_broken_write_matches_clean_build(spark):
    folder = scale_dir(SMALL)
    raw = jobs.raw_exports(spark, folder)
    clean = wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="wh-"), database_name("clean"))
    want = multiset(wp.warehouse_build(clean, raw, "b1"))

    broken = wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="wh-"), database_name("broken"))
    wp.warehouse_build(broken, raw, "b2", stop_after="load_movies")
    stray = os.path.join(local(broken.path("ratings_analytics")), "part-00000-stray.c000.snappy.orc")
    os.makedirs(os.path.dirname(stray), exist_ok=True)
    with open(stray, "w") as f:
        f.write("partial")
    got = multiset(wp.warehouse_build(broken, raw, "b2", resume=True))
    assert got == want
    assert not os.path.exists(stray)
    assert wp.finished_steps(broken, "b2") == set(wp.BUILD_STEPS)
    assert multiset(broken.table("ratings_partitioned")) == multiset(clean.table("ratings_partitioned"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans(spark, wh):
    folder = scale_dir(SMALL)
    movies = jobs.loaded_movies(spark, folder)
    ratings = jobs.loaded_ratings(spark, folder)
    by_year = wp.load_ratings_by_year(wh, ratings)
    plan = _plan(analytics.period_mean_by_partition(by_year, 2018))
    assert "PartitionFilters: [isnotnull(rating_year" in plan and "= 2018)" in plan

    table = wp.load_ratings(wh, ratings)
    scan_plan = _plan(analytics.period_mean_by_scan(table, "2018"))
    assert "PushedFilters: [IsNotNull(rating_time), GreaterThanOrEqual(rating_time" in scan_plan

    wp.load_movies(wh, movies)
    assert multiset(wp.join_bucketed_tables(wh)) == multiset(wp.join_bucketed_tables(wh, co_located=True))
    spread = _plan(wp.join_bucketed_tables(wh))
    assert "ShuffledHashJoin" in spread and "BuildRight" in spread and "Sort" not in spread and "Broadcast" not in spread and "Bucketed: true" not in spread
    join_plan = _plan(wp.join_bucketed_tables(wh, co_located=True))
    assert "SortMergeJoin" in join_plan and "Exchange" not in join_plan

    ranked = analytics.top_titles_per_genre(movies, ratings)
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().optimizedPlan().toString()
    for df in (analytics.top_rated_titles(movies, ratings), analytics.yearly_rating_trend(ratings)):
        text = _plan(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_loads_write_rows_without_sorting_them(spark, wh, monkeypatch):
    """Rows without ids, times or ratings and repeated ones stay, over more years than a task has files open."""
    times = [dt.datetime(year, 3, 1, tzinfo=dt.timezone.utc) for year in range(2000, 2003 + MAX_OPEN_FILES)]
    rows = [(i % 7, i % 30, i % 5 / 2, times[i % len(times)]) for i in range(400)] + [(None, None, None, None), (1, None, 2.0, times[0])] * 2
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating float, rating_time timestamp").coalesce(1)
    save, plans = DataFrameWriter.saveAsTable, []

    def explained(writer, name):
        if spark.catalog.tableExists(name):
            plans.append(spark.sql(f"EXPLAIN INSERT INTO {name} TABLE {name}").first()[0])
        save(writer, name)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", explained)
    for _ in range(2):
        wp.load_ratings(wh, ratings)
        wp.load_ratings_by_year(wh, ratings)
        wp.merge_latest_ratings(wh, ratings, buckets=3)
    wp.reload_rating_years(wh, ratings)
    assert len(plans) == 4 and not any("Sort" in plan for plan in plans)
    for table in ("ratings_analytics", "ratings_partitioned"):
        assert multiset(wh.table(table).drop("rating_year")) == multiset(ratings)
    assert {r[0] for r in wh.table("ratings_partitioned").select("rating_year").distinct().collect()} == {None, *(t.year for t in times)}


def test_quarantine_partitions_input(spark, wh):
    raw = read_raw(spark, scale_dir("odd"), "ratings_raw")
    bad = wp.quarantine_ratings(wh, raw)
    clean = wh.table("ratings_clean")
    non_header = raw.where(~F.col("user_id").eqNullSafe("userId")).count()
    assert bad.count() + clean.count() == non_header
    assert clean.where("user_id IS NULL OR movie_id IS NULL OR rating_time IS NULL OR rating IS NULL").count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"bad_user_id", "bad_movie_id", "bad_rating", "bad_time"}
    typed = load_ratings_frame(raw)
    assert clean.count() == typed.where("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_time IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND floor(rating*2) = rating*2").count()


@pytest.mark.parametrize("movies", [50, 1])
def test_join_of_popular_movies_broadcasts_nothing(spark, wh, movies):
    # Made-up ratings: all movies equally popular, or a single one.
    ratings = spark.range(2000).selectExpr(
        "int(id) AS user_id", f"int(id % {movies}) AS movie_id", "float(4) AS rating", "timestamp_seconds(id) AS rating_time"
    )
    catalogue = spark.range(60).selectExpr("int(id) AS movie_id", "concat('t', id) AS title", "'Drama' AS genres")
    wp.load_ratings(wh, ratings)
    wp.load_movies(wh, catalogue)
    for co_located in (False, True):
        joined = wp.join_bucketed_tables(wh, co_located)
        assert "Broadcast" not in _plan(joined)
        assert joined.where("title = concat('t', movie_id)").count() == 2000


def test_bucket_files_are_sorted_whole(spark, wh):
    wp.load_movies(wh, jobs.loaded_movies(spark, scale_dir(SMALL)))
    files = spark.read.orc(local(wh.path("movies_bucketed"))).select("movie_id", "_metadata.file_name").toPandas()
    assert files.file_name.nunique() <= wp.BUCKETS
    for _, ids in files.groupby("file_name").movie_id:
        assert ids.dropna().is_monotonic_increasing


def _latest(rows):
    return sorted(map(tuple, rows.select("user_id", "movie_id", "rating").collect()))


@pytest.mark.parametrize("compacts", [False, True])
@pytest.mark.parametrize("stop_at", ["_log_version", "write_bucketed", "CREATE TABLE", "ALTER TABLE", "CREATE OR REPLACE VIEW", "DROP TABLE"])
def test_merge_stopped_anywhere_loses_nothing(spark, monkeypatch, stop_at, compacts):
    wh = wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="wh-"), database_name("stopped"))
    rating = "user_id int, movie_id int, rating float, rating_time timestamp"
    day = dt.datetime(2020, 1, 1)
    base = spark.createDataFrame([(1, 1, 3.0, day), (2, 1, 4.0, day)], rating)
    late = spark.createDataFrame([(1, 1, 5.0, day + dt.timedelta(1)), (3, 2, 1.0, day)], rating)
    if compacts:
        wp.merge_latest_ratings(wh, base, buckets=2)

    def stop(*_, **__):
        raise InterruptedError(stop_at)

    with monkeypatch.context() as patch:
        if hasattr(wp, stop_at):
            patch.setattr(wp, stop_at, stop)
        else:
            run = type(spark).sql
            patch.setattr(type(spark), "sql", lambda s, q, *a, **k: stop() if q.startswith(stop_at) else run(s, q, *a, **k))
        try:
            if compacts:
                wp.compact_latest_ratings(wh)
            else:
                wp.merge_latest_ratings(wh, base, buckets=2)
        except InterruptedError:
            pass
    if not compacts:
        wp.merge_latest_ratings(wh, base, buckets=2)
    again = wp.Warehouse.open(spark, wh.root, database_name("again"))
    for place in (wh, again):
        assert _latest(wp.merge_latest_ratings(place, late)) == [(1, 1, 5.0), (2, 1, 4.0), (3, 2, 1.0)]


@pytest.mark.parametrize("stop_after", wp.BUILD_STEPS)
def test_build_resumes_from_every_step(spark, stop_after):
    raw = {name: df.limit(300) for name, df in jobs.raw_exports(spark, scale_dir(SMALL)).items()}
    wh = wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="wh-"), database_name("stops"))
    wp.warehouse_build(wh, raw, "b", stop_after=stop_after)
    lost = wp.Warehouse.open(spark, wh.root, database_name("lost"))
    for place in (wh, lost):
        counts = dict(wp.warehouse_build(place, raw, "b", resume=True).collect())
        assert len(counts) == 8 and all(counts.values())
        assert counts["ratings_analytics"] == counts["ratings_partitioned"] == place.table("ratings_analytics").count()


def test_landing_caps_rows_per_file(spark, tmp_path):
    df = spark.createDataFrame([(str(i), f"t{i}") for i in range(25)], "a string, b string").coalesce(1)
    path = str(tmp_path / "capped")
    assert land_csv(df, path, ["movieId", "title"], max_rows_per_file=10) == 25
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(files) == 3
    for f in files:
        with open(f, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "movieId,title"
    assert multiset(scan_csv(spark, path, ["a", "b"])) == multiset(df)


def test_erased_users_leave_every_file_and_do_not_come_back(spark, wh, monkeypatch):
    folder, typed = scale_dir("odd"), ["userId", "movieId", "rating", "timestamp"]
    raw = jobs.raw_exports(spark, folder)
    wp.land_raw_exports(wh, {dataset: raw[dataset].limit(2000) for dataset in ("ratings", "tags")})
    wp.stage_raw_tables(wh, ["ratings", "tags"])
    wp.load_ratings(wh, load_ratings_frame(wh.table("ratings_raw"), *typed))
    wp.load_ratings_by_year(wh, wh.table("ratings_analytics"))
    tags = typed_tags_frame(wh.table("tags_raw"), "userId", "movieId", time="timestamp")
    wp.load_table(wh, "tags", tags)
    users = [r[0] for r in wh.table("ratings_analytics").where("user_id IS NOT NULL").groupBy("user_id").count().orderBy("count").tail(2)]
    before = {t: wh.table(t).where(~erasure._theirs(wh.table(t), users)).collect() for t in user_rows.user_tables(wh)}

    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "write_bucketed", stop)
        with pytest.raises(InterruptedError):
            erasure.erase_users(wh, users, "first")
    report = {r.table_name: r for r in erasure.erase_users(wh, users, "first").collect()}
    for table, rows in before.items():
        assert report[table].removed_rows > 0 or table.startswith("tags")
        assert sorted(map(repr, wh.table(table).collect())) == sorted(map(repr, rows))
        assert report[table].remaining_rows == len(rows) and recorded_table_stats(spark, wh.name(table))[1] in (len(rows), None)
    assert bucket_count(spark, wh.name("ratings_analytics")) == wp.BUCKETS
    again = load_ratings_frame(wh.table("ratings_raw"), *typed)
    assert multiset(again) == multiset(wh.table("ratings_analytics").select(*again.columns))
    files = set(wh.table("ratings_analytics").inputFiles())
    assert {r.removed_rows for r in erasure.erase_users(wh, users, "second").collect()} == {0}
    assert set(wh.table("ratings_analytics").inputFiles()) == files


def test_ratings_are_not_summed_before_those_of_a_user_are_together(spark):
    plan = _plan(jobs.user_genre_affinity(spark, scale_dir(SMALL)))
    assert "keys=[user_id#" in plan and not re.search(r"keys=\[user_id#\d+, movie_id#", plan)
