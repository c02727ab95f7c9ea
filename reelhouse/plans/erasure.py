"""Erase users from the whole warehouse, landed files included.

Every table that holds rows of users is rewritten without them in its own layout, so no
file keeps an erased row and no later rebuild brings one back. Of a partitioned table only the
partitions with their rows are touched. The rows that stay are first copied aside: a table is only
overwritten once its copy is complete, and an erasure that stopped is finished from there by
running it again under the same name. Before a table counts as done its copy is emptied, as it
would otherwise hold users who are erased later.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import warehouse
from reelhouse.plans.loading import LOADED_RATINGS_SQL, TYPED_TAGS_SQL, sql_integer_rule
from reelhouse.plans.user_rows import belongs_to, stored_as, user_tables
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.catalog import (
    bucket_count,
    bucket_keys,
    compute_partition_stats,
    compute_table_stats,
    empty_partitions,
    overwrite_partitions,
    partition_keys,
    table_location,
    write_bucketed,
    write_table,
)


def _theirs(rows: DataFrame, users: list[int]) -> Column:
    return F.coalesce(belongs_to(rows, users), F.lit(False))


def _touched(wh: Warehouse, table: str, users: list[int]) -> tuple[DataFrame, list]:
    """What has to be rewritten: rows of all partitions with rows of ``users``, and those partitions."""
    rows, keys = wh.table(table), partition_keys(wh.spark, wh.name(table))
    if not keys:
        return rows, []
    key = F.col(keys[0])
    values = [r[0] for r in rows.where(belongs_to(rows, users)).select(key.cast("string")).distinct().collect()]
    # The plain column, so that other partitions' files are not even opened.
    named = key.isin([v for v in values if v is not None])
    return rows.where(named | key.isNull() if None in values else named), values


def _rewrite(wh: Warehouse, table: str, rows: DataFrame, partitions: list) -> None:
    """Replace a table's rows, or those of some partitions, in its layout and record its row counts."""
    spark, name = wh.spark, wh.name(table)
    if table.endswith("_raw"):
        dataset = table.removesuffix("_raw")
        warehouse.land_raw_exports(wh, {dataset: rows})
        warehouse.stage_raw_tables(wh, [dataset])
    elif keys := bucket_keys(spark, name):
        write_bucketed(rows, name, table_location(spark, name), keys, bucket_count(spark, name))
    elif keys := partition_keys(spark, name):
        overwrite_partitions(rows, name)
        left = {r[0] for r in rows.select(F.col(keys[0]).cast("string")).distinct().collect()}
        empty_partitions(spark, name, keys[0], [v for v in partitions if v not in left])
        compute_partition_stats(spark, name, keys)
    else:
        write_table(rows, name, table_location(spark, name))
    compute_table_stats(spark, name)


def _empty_outdated(wh: Warehouse, table: str) -> None:
    """Drop the rows of versions that compactions of the current ratings left behind."""
    for version in warehouse.logged_versions(wh, table)[1:]:
        name = wh.name(f"{table}_outdated")
        write_table(wh.table(f"{table}_rows").limit(0), name, version.path)
        wh.spark.sql(f"DROP TABLE {name}")


def erase_users(wh: Warehouse, users: Iterable[int], name: str) -> DataFrame:
    """Remove every row of ``users`` from all tables with rows of users.

    ``name`` identifies this erasure; no other job may write the tables until it is done.
    Returns ``table_name, removed_rows, remaining_rows``. Tables without rows of the users
    are left as they are, so erasing again changes nothing.
    """
    users, spark, counts = sorted(set(users)), wh.spark, []
    done = warehouse.finished_steps(wh, name)

    def finish(step: str) -> None:
        warehouse.record_step(wh, name, step)
        done.add(step)

    for table in user_tables(wh):
        copy, count = (wh.path(f"_erasures/{name}/{part}/{table}") for part in ("rows", "counts"))
        stored = stored_as(wh, table)
        if f"count {table}" not in done:
            theirs = F.count_if(belongs_to(wh.table(table), users))
            found = wh.table(table).select(
                F.lit(table).alias("table_name"), theirs.alias("removed_rows"), (F.count("*") - theirs).alias("remaining_rows")
            )
            found.write.mode("overwrite").parquet(count)
            finish(f"count {table}")
        counts.append(spark.read.parquet(count))
        if f"erase {table}" in done or not counts[-1].first()["removed_rows"]:
            continue
        if f"rewrite {table}" not in done:
            if f"copy {table}" not in done:
                rows, partitions = _touched(wh, stored, users)
                rows.where(~_theirs(rows, users)).write.mode("overwrite").parquet(copy)
                touched = spark.createDataFrame([(v,) for v in partitions], "value string")
                touched.coalesce(1).write.mode("overwrite").parquet(f"{copy}_partitions")
                finish(f"copy {table}")
            _rewrite(wh, stored, spark.read.parquet(copy), [r.value for r in spark.read.parquet(f"{copy}_partitions").collect()])
            if stored != table:
                _empty_outdated(wh, table)
            finish(f"rewrite {table}")
        wh.table(stored).limit(0).write.mode("overwrite").parquet(copy)
        finish(f"erase {table}")
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more)
    return report


def _counts_sql(name: str, table: str, user: str = "user_id") -> str:
    return (
        f"SELECT '{name}' AS table_name, count(*) FILTER ({user} IN (1, 2)) AS removed_rows, "
        f"count(*) FILTER (({user} IN (1, 2)) IS NOT TRUE) AS remaining_rows FROM {table}"
    )


#: Rows that erasing users 1 and 2 removes and leaves, over the raw tables (DuckDB dialect).
ERASED_ROW_COUNTS_SQL = f"WITH {LOADED_RATINGS_SQL}, typed_tags AS ({TYPED_TAGS_SQL})\n" + "\nUNION ALL ".join(
    [
        _counts_sql("ratings_raw", "ratings_raw", sql_integer_rule("user_id")),
        _counts_sql("tags_raw", "tags_raw", sql_integer_rule("user_id")),
        _counts_sql("ratings_analytics", "lr"),
        _counts_sql("ratings_partitioned", "lr"),
        _counts_sql("tags", "typed_tags"),
    ]
)
