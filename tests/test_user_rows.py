"""Finding users' rows in every table, and erasing them from every file."""

from __future__ import annotations

import glob
import tempfile
from collections import Counter

import pyarrow.parquet as parquet
import pytest
from pyarrow import orc
from pyspark.sql import functions as F

from conftest import duck_for, duck_rows, normalise, scale_dir, scanned_files, spark_rows
from reelhouse import jobs
from reelhouse.plans import erasure, user_rows
from reelhouse.plans import warehouse as wp
from reelhouse.plans.loading import load_ratings_frame
from reelhouse.session import database_name
from reelhouse.sources.catalog import bucket_count, recorded_table_stats

# Made-up ratings and tags. User 7 is written in three ways and is the only one to rate in 1999.
RATINGS = [
    ("7", "1", "4.0", "915200000"),
    (" 7", "2", "9", "1500000000"),
    ("7.0", "3", "x", "bad"),
    ("8", "1", "3.5", "1500000001"),
    ("77", "1", "3.5", "1500000001"),
    (None, "1", "2.0", "1500000002"),
    ("u7", "1", "2.0", "1500000003"),
] + [("9", str(m), "1.0", str(1400000000 + m)) for m in range(40)]
TAGS = [("7", "1", "Dark", "915200001"), ("8", "1", "", "1500000001"), ("7", None, None, None)]


@pytest.fixture()
def wh(spark):
    wh = wp.Warehouse.open(spark, tempfile.mkdtemp(prefix="users-"), database_name("users"))
    raw = {
        "ratings": spark.createDataFrame(RATINGS, "user_id string, movie_id string, rating string, rated_at string"),
        "tags": spark.createDataFrame(TAGS, "user_id string, movie_id string, tag string, tagged_at string"),
    }
    jobs.load_user_tables(wh, raw)
    wp.merge_latest_ratings(wh, load_ratings_frame(raw["ratings"]), buckets=2)
    wp.compact_latest_ratings(wh)
    wp.quarantine_ratings(wh, raw["ratings"])
    return wh


def test_rows_of_a_user_in_every_table(spark, wh):
    assert user_rows.find_user_rows(wh, [12345]).count() == 0
    found = user_rows.find_user_rows(wh, [7])
    got = Counter((r.table_name, r.movie_id, r.rating, r.tag, r.event_time is None) for r in found.collect())
    three = [(1, 4.0, None, False), (2, 9.0, None, False), (3, None, None, True)]
    want = Counter((t, *r) for t in ("ratings_raw", "ratings_analytics", "ratings_partitioned") for r in three)
    want += Counter((t, *r) for t in ("tags_raw", "tags") for r in [(1, None, "Dark", False), (None, None, None, True)])
    want += Counter([("ratings_clean", *three[0]), ("ratings_quarantine", *three[1]), ("ratings_quarantine", *three[2])])
    want += Counter([("current_ratings", *three[0]), ("current_ratings", *three[1])])
    assert got == want
    files = wh.table("user_files").groupBy("table_name").agg(F.sum("num_rows"), F.count("*")).collect()
    assert {r[0]: r[1] for r in files} == Counter(t for t, *_ in want.elements())
    assert {r[0]: r[2] for r in files}["ratings_partitioned"] == 3


def test_only_listed_files_are_read(spark, wh):
    found = user_rows.find_user_rows(wh, [7]).where("table_name = 'ratings_partitioned'")
    found.collect()
    assert scanned_files(found) == 3 < len(wh.table("ratings_partitioned").inputFiles())


def users_in_files(wh):
    """User ids in every file below the warehouse's root, whichever table it belongs to."""
    found = set()
    for path in glob.glob(f"{wh.root}/**/part-*", recursive=True):
        if path.endswith(".csv"):
            found |= {line.split(",")[0].strip('" ').removesuffix(".0") for line in open(path, encoding="utf-8")}
        elif path.endswith(("orc", "parquet")):
            rows = orc.read_table(path) if path.endswith("orc") else parquet.read_table(path)
            found |= {str(v).strip().removesuffix(".0") for c in ("user_id", "userId") if c in rows.column_names for v in rows[c].to_pylist()}
    return found


def test_an_erasure_stopped_at_any_step_leaves_no_row_in_any_file(spark, wh, monkeypatch):
    before = {t: [tuple(r) for r in wh.table(t).collect()] for t in user_rows.user_tables(wh)}
    assert len(before) == 8 and "7" in users_in_files(wh)
    record, stopped = wp.record_step, []

    def stop_first(at, name, step):
        """Stops each step once, with its work done but not recorded."""
        if step not in stopped:
            stopped.append(step)
            raise InterruptedError
        record(at, name, step)

    monkeypatch.setattr(wp, "record_step", stop_first)
    while True:
        try:
            report = erasure.erase_users(wh, [7], "first").collect()
            break
        except InterruptedError:
            continue
    assert len(stopped) == 4 * len(before)
    assert "7" not in users_in_files(wh) and {"8", "9", "77", "u7"} <= users_in_files(wh)
    for r in report:
        kept = [row for row in before[r.table_name] if str(row[0]).strip() not in ("7", "7.0")]
        assert Counter(map(repr, map(tuple, wh.table(r.table_name).collect()))) == Counter(map(repr, kept))
        assert (r.removed_rows, r.remaining_rows) == (len(before[r.table_name]) - len(kept), len(kept))
    assert recorded_table_stats(spark, wh.name("ratings_partitioned"))[1] == len(RATINGS) - 3
    years = {r.rating_year for r in wp.partition_statistics(wh).collect()}
    assert years == {2014, 2017}
    assert bucket_count(spark, wh.name("ratings_analytics")) == wp.BUCKETS and bucket_count(spark, wh.name("current_ratings_rows")) == 2
    assert {r.removed_rows for r in erasure.erase_users(wh, [7], "second").collect()} == {0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_found_rows_match_sql(spark, scale):
    folder = scale_dir(scale)
    got = normalise(spark_rows(jobs.find_user_rows(spark, folder)), False)
    assert got == normalise(duck_rows(duck_for(folder), user_rows.USER_ROWS_SQL), False)
