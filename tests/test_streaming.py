"""Streams over files arriving in a landing folder: restarts lose and repeat nothing,
and final results equal the batch queries over everything that arrived."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import scale_dir
from reelhouse.functions.text import round_half_up
from reelhouse.plans import analytics, quality, warehouse
from reelhouse.plans.loading import load_ratings_frame, load_tags_frame
from reelhouse.session import database_name
from reelhouse.sources.catalog import bucket_count
from reelhouse.sources.raw import RAW_COLUMNS, read_raw
from reelhouse.streaming import ratings as streams
from reelhouse.streaming.ratings import Changelog

SMALL = "sf0.001"


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def deliver(folder: str, table: str, landing: str, name: str, start: int = 0, stop: int | None = None) -> None:
    """Copy a slice of a raw table into the landing folder as one new file."""
    t = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    stop = t.num_rows if stop is None else stop
    pq.write_table(t.slice(start, stop - start), os.path.join(landing, f"{name}.parquet"))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(os.path.join(root, "in"))
    return root


def test_typed_stream_restarts_without_loss_or_repeats(spark, landing):
    folder = scale_dir(SMALL)
    src, sink, cp = f"{landing}/in", f"{landing}/out", f"{landing}/cp"
    deliver(folder, "ratings_raw", src, "a", 0, 5000)
    streams.stream_typed_ratings(spark, src, sink, cp)
    deliver(folder, "ratings_raw", src, "b", 5000)
    streams.stream_typed_ratings(spark, src, sink, cp)
    deliver(folder, "ratings_late", src, "c")
    streams.stream_typed_ratings(spark, src, sink, cp)
    streams.stream_typed_ratings(spark, src, sink, cp)  # nothing new: no change
    both = read_raw(spark, folder, "ratings_raw").unionByName(read_raw(spark, folder, "ratings_late"))
    assert multiset(streams.read_sink(spark, sink)) == multiset(load_ratings_frame(both))


def test_year_partition_stream_appends(spark, landing):
    folder = scale_dir(SMALL)
    src, sink, cp = f"{landing}/in", f"{landing}/out", f"{landing}/cp"
    deliver(folder, "ratings_raw", src, "a")
    streams.stream_ratings_into_years(spark, src, sink, cp)
    deliver(folder, "ratings_late", src, "b")
    streams.stream_ratings_into_years(spark, src, sink, cp)
    got = streams.read_sink(spark, sink)
    both = read_raw(spark, folder, "ratings_raw").unionByName(read_raw(spark, folder, "ratings_late"))
    want = load_ratings_frame(both).withColumn("rating_year", F.year("rating_time"))
    assert multiset(got.select(*want.columns)) == multiset(want)


def test_running_year_aggregate_matches_batch(spark, landing):
    folder = scale_dir(SMALL)
    src, cp = f"{landing}/in", f"{landing}/cp"
    log = Changelog(f"{landing}/changes")
    deliver(folder, "ratings_raw", src, "a", 0, 7000)
    streams.stream_ratings_per_year(spark, src, log, cp)
    before = multiset(log.latest(spark, ["rating_year"]))
    assert log.compact(spark, ["rating_year"]) == 0
    assert multiset(log.latest(spark, ["rating_year"])) == before
    deliver(folder, "ratings_raw", src, "b", 7000)
    deliver(folder, "ratings_late", src, "c")
    streams.stream_ratings_per_year(spark, src, log, cp)
    current = log.latest(spark, ["rating_year"]).select(
        "rating_year",
        F.col("row_cnt").alias("total_ratings"),
        round_half_up(F.col("rating_sum") / F.col("rating_cnt")).alias("global_avg"),
    )
    both = read_raw(spark, folder, "ratings_raw").unionByName(read_raw(spark, folder, "ratings_late"))
    assert multiset(current) == multiset(analytics.yearly_rating_trend(load_ratings_frame(both)))


def test_quarantine_stream_routes_every_row_once(spark, landing):
    folder = scale_dir("odd")
    src, cp = f"{landing}/in", f"{landing}/cp"
    deliver(folder, "ratings_raw", src, "a", 0, 60000)
    streams.stream_quarantine(spark, src, f"{landing}/clean", f"{landing}/bad", cp)
    deliver(folder, "ratings_raw", src, "b", 60000)
    streams.stream_quarantine(spark, src, f"{landing}/clean", f"{landing}/bad", cp)
    raw = read_raw(spark, folder, "ratings_raw")
    classified = quality.classify_ratings(raw)
    assert multiset(streams.read_batches(spark, f"{landing}/bad")) == multiset(quality.quarantined_ratings(classified))
    assert multiset(streams.read_batches(spark, f"{landing}/clean")) == multiset(quality.clean_ratings(classified))


def test_tag_stream_distinct_counts_match_batch(spark, landing):
    folder = scale_dir("odd")
    src, cp = f"{landing}/in", f"{landing}/cp"
    deliver(folder, "tags_raw", src, "a", 0, 2000)
    streams.stream_tag_usage(spark, src, f"{landing}/state", cp)
    deliver(folder, "tags_raw", src, "b", 2000)
    streams.stream_tag_usage(spark, src, f"{landing}/state", cp)
    got = streams.current_tag_usage(spark, f"{landing}/state")
    want = quality.tag_counts(load_tags_frame(read_raw(spark, folder, "tags_raw")))
    assert multiset(got) == multiset(want)


def _forget_last_commit(checkpoint: str) -> None:
    """Leave the checkpoint as a crash after writing the last batch but before
    committing it would: the batch is planned again on restart."""
    folder = os.path.join(checkpoint, "commits")
    last = sorted((f for f in os.listdir(folder) if f.isdigit()), key=int)[-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def test_replayed_batches_change_nothing(spark, landing):
    folder = scale_dir("odd")
    src = f"{landing}/in"
    deliver(folder, "ratings_raw", src, "a", 0, 50000)
    deliver(folder, "ratings_raw", src, "b", 50000)

    sink, cp_rows = f"{landing}/rows", f"{landing}/cp_rows"
    streams.stream_typed_ratings(spark, src, sink, cp_rows)
    before = multiset(streams.read_sink(spark, sink))
    _forget_last_commit(cp_rows)
    streams.stream_typed_ratings(spark, src, sink, cp_rows)
    assert multiset(streams.read_sink(spark, sink)) == before

    log, cp_log = Changelog(f"{landing}/changes"), f"{landing}/cp_log"
    streams.stream_ratings_per_movie(spark, src, log, cp_log)
    before = multiset(log.latest(spark, ["movie_id"]))
    _forget_last_commit(cp_log)
    streams.stream_ratings_per_movie(spark, src, log, cp_log)
    assert multiset(log.latest(spark, ["movie_id"])) == before

    cp_q = f"{landing}/cp_q"
    streams.stream_quarantine(spark, src, f"{landing}/clean", f"{landing}/bad", cp_q)
    before = multiset(streams.read_batches(spark, f"{landing}/bad"))
    _forget_last_commit(cp_q)
    streams.stream_quarantine(spark, src, f"{landing}/clean", f"{landing}/bad", cp_q)
    assert multiset(streams.read_batches(spark, f"{landing}/bad")) == before
    raw = read_raw(spark, folder, "ratings_raw")
    assert streams.read_batches(spark, f"{landing}/clean").count() + len(before) == raw.where(
        ~F.col("user_id").eqNullSafe("userId")
    ).count()


def test_replayed_tag_batch_keeps_distinct_counts(spark, landing):
    folder = scale_dir("odd")
    src, cp = f"{landing}/in", f"{landing}/cp"
    deliver(folder, "tags_raw", src, "a", 0, 3000)
    deliver(folder, "tags_raw", src, "b", 3000)
    streams.stream_tag_usage(spark, src, f"{landing}/state", cp)
    _forget_last_commit(f"{cp}/rows")
    _forget_last_commit(f"{cp}/distinct")
    streams.stream_tag_usage(spark, src, f"{landing}/state", cp)
    want = quality.tag_counts(load_tags_frame(read_raw(spark, folder, "tags_raw")))
    assert multiset(streams.current_tag_usage(spark, f"{landing}/state")) == multiset(want)


def test_long_running_stream_picks_up_new_files(spark, landing):
    folder = scale_dir(SMALL)
    src, sink, cp = f"{landing}/in", f"{landing}/out", f"{landing}/cp"
    deliver(folder, "ratings_raw", src, "a", 0, 4000)
    query = streams.stream_typed_ratings(spark, src, sink, cp, every="1 second")
    try:
        query.processAllAvailable()
        deliver(folder, "ratings_raw", src, "b", 4000)
        query.processAllAvailable()
    finally:
        query.stop()
    want = load_ratings_frame(read_raw(spark, folder, "ratings_raw"))
    assert multiset(streams.read_sink(spark, sink)) == multiset(want)


def test_streamed_table_keeps_its_name_and_takes_small_files_at_once(spark, landing):
    folder = scale_dir(SMALL)
    src, sink, cp = f"{landing}/in", f"{landing}/out", f"{landing}/cp"
    rows = read_raw(spark, folder, "ratings_raw").limit(3000)
    rows.repartition(30).write.mode("append").parquet(src)
    for table in ("default.streamed", "default.streamed"):
        query = streams.stream_ratings_into_years(spark, src, sink, cp, table=table)
        rows.limit(10).coalesce(1).write.mode("append").parquet(src)
    assert len(query.recentProgress) == 1
    assert spark.table("default.streamed").count() == load_ratings_frame(rows).count() + load_ratings_frame(rows.limit(10)).count()


def test_unfinished_snapshot_is_not_read(spark, landing):
    log = Changelog(f"{landing}/changes")
    for batch in range(3):
        log.write_batch(spark.createDataFrame([(1, batch)], "k int, v int"), batch)
    assert log.compact(spark, ["k"]) == 2
    log.write_batch(spark.createDataFrame([(2, 7)], "k int, v int"), 3)
    # A snapshot that stopped before its rows were complete.
    spark.createDataFrame([], "k int, v int").write.parquet(f"{log.snapshots}/upto=3")
    assert multiset(log.latest(spark, ["k"])) == [(1, 2), (2, 7)]


def test_warehouse_stream_stopped_within_a_table_adds_every_row_once(spark, landing, monkeypatch):
    folder = scale_dir("odd")
    wh = warehouse.Warehouse.open(spark, f"{landing}/wh", database_name("streamed"))
    first = read_raw(spark, folder, "ratings_raw").limit(500).cache()
    warehouse.load_ratings(wh, load_ratings_frame(first))
    warehouse.load_ratings_by_year(wh, wh.table("ratings_analytics"))
    tables = [wh.name("ratings_analytics"), wh.name("ratings_partitioned")]
    before = set(spark.table(tables[0]).inputFiles())
    src, add, calls = f"{landing}/in", streams.append_once, []
    deliver(folder, "ratings_late", src, "a", 0, 40)
    deliver(folder, "ratings_late", src, "b", 40)

    def add_part(rows, *args):
        """Stops after it has added some of the rows."""
        calls.append(args)
        if len(calls) == 2:
            add(rows.where("movie_id % 2 = 0"), *args)
            raise InterruptedError
        add(rows, *args)

    with monkeypatch.context() as patch:
        patch.setattr(streams, "append_once", add_part)
        with pytest.raises(StreamingQueryException):
            streams.stream_into_warehouse(spark, src, *tables, f"{landing}/cp", bytes_per_trigger=1)
    for _ in range(2):
        streams.stream_into_warehouse(spark, src, *tables, f"{landing}/cp", bytes_per_trigger=1)
    both = first.unionByName(read_raw(spark, folder, "ratings_late"))
    for table in tables:
        assert multiset(spark.table(table).select("user_id", "movie_id", "rating", "rating_time")) == multiset(load_ratings_frame(both))
    assert before < set(spark.table(tables[0]).inputFiles()) and bucket_count(spark, tables[0]) == warehouse.BUCKETS
    assert all(r.analytics_rows == r.partitioned_rows for r in streams.rows_per_year(spark, *tables).collect())


def test_tags_beside_ratings_keep_no_state_between_batches(spark, landing):
    def arrive(table, name, rows):
        os.makedirs(f"{landing}/{table}", exist_ok=True)
        pq.write_table(pa.table(dict(zip(RAW_COLUMNS[table], zip(*rows)))), f"{landing}/{table}/{name}.parquet")

    def run():
        args = (f"{landing}/tags_raw", f"{landing}/ratings_raw", f"{landing}/out", f"{landing}/cp")
        return streams.stream_tags_beside_ratings(spark, *args)

    arrive("tags_raw", "a", [("1", "5", "odd", "86400"), ("1", "6", "odd", "86400")])
    arrive("ratings_raw", "a", [("2", "5", "3.0", "86401"), ("2", "5", "3.0", "86401"), ("2", "5", "3.0", "172800")])
    assert all(not q.lastProgress["stateOperators"] for q in run())
    arrive("ratings_raw", "b", [("3", "5", "4.5", "172799"), ("3", "5", "unreadable", "172799")])
    run()
    run()  # nothing new: no change
    assert [tuple(r)[1:3] + tuple(r)[4:] for r in streams.tags_with_ratings(spark, f"{landing}/out").collect()] == [(5, "odd", 4, 3.5)]
