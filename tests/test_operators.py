"""The reusable operators on small made-up frames, including NULLs and ties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.operators import multivalued as mv
from reelhouse.operators import relational as rel
from reelhouse.operators.quantiles import histogram, weighted_quantiles


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_header_filter_and_casts(spark):
    df = spark.createDataFrame([("userId", "1"), ("7", "2"), (None, "3"), ("", "4"), (" userId", "5")], "u string, v string")
    kept = rel.drop_header_rows(df, "u", "userId")
    assert sorted(r.v for r in kept.collect()) == ["2", "3", "4", "5"]
    typed = rel.cast_columns(kept, {"user": F.col("u").try_cast("int"), "value": F.col("v").cast("int")})
    assert typed.columns == ["user", "value"] and typed.count() == 4


def test_grouped_aggregates(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", None, 2), (None, 3.0, None), (None, 5.0, 4)], "k string, x double, c int")
    assert rows(rel.count_by(df, ["k"])) == [("a", 2), (None, 2)]
    assert rows(rel.mean_and_count_by(df, ["k"], "x", "c")) == [("a", 1.0, 2), (None, 4.0, 1)]
    assert rel.global_mean(df.where("k = 'zzz'"), "x").collect()[0][0] is None
    assert rows(rel.min_support(rel.count_by(df, ["k"]), "count", 2, inclusive=False)) == []
    assert len(rows(rel.min_support(rel.count_by(df, ["k"]), "count", 2))) == 2


def test_rating_sums_match_direct_means(spark):
    df = spark.createDataFrame(
        [(1, "a", 4.0, 10), (1, "b", None, 11), (2, "a", 2.5, None), (2, "a", 3.0, 12)],
        "g int, k string, rating double, user_id int",
    )
    sums = rel.add_rating_sums(rel.rating_sums_by(df, ["g", "k"]), ["g"])
    got = rows(sums.select("g", rel.mean_of_sums().alias("m"), "user_cnt", "row_cnt"))
    assert got == [(1, 4.0, 2, 2), (2, 2.75, 1, 2)]


def test_ranking_and_top_k(spark):
    df = spark.createDataFrame(
        [("x", "A", 5.0), ("x", "B", 5.0), ("x", "C", 4.0), ("x", "D", 3.0), ("x", "E", 2.0), ("y", "F", None)],
        "g string, t string, s double",
    )
    ranked = {(r.t, r.rank) for r in rel.dense_rank_by(df, ["g"], "s").collect()}
    assert {("A", 1), ("B", 1), ("C", 2), ("D", 3), ("E", 4), ("F", 1)} == ranked
    assert sorted(r.t for r in rel.top_ranks_per_group(df, ["g"], "s", 3).collect()) == ["A", "B", "C", "D", "F"]
    first = rel.top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("t")], 2)
    assert rows(first.select("g", "position", "t")) == [("x", 1, "A"), ("x", 2, "B"), ("y", 1, "F")]
    assert [r.t for r in rel.top_k(df, [F.col("s").desc_nulls_last(), F.col("t")], 3).collect()] == ["A", "B", "C"]
    assert [r.t for r in rel.sort_rows(df, [F.col("t").desc()]).collect()][:2] == ["F", "E"]
    assert rel.limit_rows(df, 4).count() == 4


def test_time_prefix_and_partition_filters(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame(
        [(dt.datetime(2018, 3, 1),), (dt.datetime(2018, 3, 31, 23, 59, 59),), (dt.datetime(2018, 4, 1),), (None,)],
        "t timestamp",
    ).withColumn("y", F.year("t"))
    assert rel.filter_time_prefix(df, "t", "2018-03").count() == 2
    assert rel.filter_time_prefix(df, "t", "2018-03-3").count() == 1
    assert rel.filter_time_prefix(df, "t", "2018").count() == 3
    assert rel.filter_partition(df, "y", 2018).count() == 3


def test_exploding_and_pairs(spark):
    df = spark.createDataFrame([(1, "Drama|Drama"), (2, "Comedy|"), (3, "a | b"), (4, None), (5, "x|y|z")], "id int, g string")
    got = rows(mv.explode_values(df, "g", "genre").select("id", "genre"))
    assert got == [(1, "Drama"), (1, "Drama"), (2, ""), (2, "Comedy"), (3, " b"), (3, "a "), (5, "x"), (5, "y"), (5, "z")]
    pairs = rows(mv.token_pairs(df.where("g IS NOT NULL"), "g"))
    assert pairs == [("", "Comedy"), (" b", "a "), ("x", "y"), ("x", "z"), ("y", "z")]


def test_weighted_quantiles_are_members_at_the_right_rank(spark):
    values = [1.0] * 3 + [2.0] * 3 + [4.0] * 4
    df = spark.createDataFrame([("g", v) for v in values] + [("g", None), ("h", 5.0)], "k string, v double")
    got = {r.k: (r.lo, r.mid, r.hi) for r in weighted_quantiles(histogram(df, ["k"], "v"), ["k"], "v", {"lo": 0.25, "mid": 0.5, "hi": 0.75}).collect()}
    assert got == {"g": (1.0, 2.0, 4.0), "h": (5.0, 5.0, 5.0)}


def test_joins_keep_rows_and_drop_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, r string")
    inner = rows(rel.inner_join(left, right, "k"))
    assert inner == rows(rel.shuffle_join(left, right, "k")) and len(inner) == 4
    plan = rel.shuffle_join(left, right, "k")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
