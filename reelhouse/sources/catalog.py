"""Catalog tables: external CSV tables, ORC tables (plain, bucketed, partitioned) and
their recorded statistics.

All warehouse tables are defined over explicit locations under a warehouse root. An
overwrite replaces whatever the location holds, including files left by a run that
stopped in the middle of a write, and a catalog that lost its definitions (a new
session with an in-memory catalog) is simply told again where each table lives.
"""

from __future__ import annotations

import re
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.csv import CSV_READ_OPTIONS
from reelhouse.sources.raw import text_schema

#: Folder name of the partition of rows without a value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STATS = re.compile(r"(\d+) bytes(?:, (\d+) rows)?")
#: Buckets or partitions that a task writes side by side; only rows of further ones are sorted first.
MAX_OPEN_FILES = 8


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")


def register_external(spark: SparkSession, table: str, path: str, columns: list[str], **options) -> DataFrame:
    """(Re)define ``table`` as an external all-text CSV table over ``path``.

    Any earlier definition is dropped first; dropping an external table keeps its files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    opts = {**CSV_READ_OPTIONS, **options}
    return spark.catalog.createTable(table, path=path, source="csv", schema=text_schema(columns), **opts)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet rows at ``path``, or None if nothing was ever written there.

    Any other trouble with the path is an error, so that a log that can't be read is never
    taken for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _writer(df: DataFrame, fmt: str, mode: str, path: str) -> DataFrameWriter:
    """A writer of ``path``. Tables with users get Bloom filters, by which looking up a few
    users skips most parts of every ORC file."""
    writer = df.write.format(fmt).mode(mode).option("path", path)
    return writer.option("orc.bloom.filter.columns", "user_id") if fmt == "orc" and "user_id" in df.columns else writer


def write_table(df: DataFrame, table: str, path: str, fmt: str = "orc", mode: str = "overwrite", **options) -> None:
    """Replace (or append to) a plain columnar table stored at ``path``."""
    _writer(df, fmt, mode, path).options(**options).saveAsTable(table)


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    key: str | list[str],
    buckets: int = 8,
    sort_by: list[str] | None = None,
    compression: str = "snappy",
    mode: str = "overwrite",
    fmt: str = "orc",
    rebalance: bool = True,
) -> None:
    """Write a table hash-bucketed on ``key`` (one or more columns), optionally sorted
    within each bucket file.

    Rows are first rebalanced on the key: each shuffle partition then holds keys of a
    single bucket, and adaptive execution splits a partition swollen by one hot key into
    several files of the same bucket instead of one oversized task. Pass
    ``rebalance=False`` when ``df`` is already hash-partitioned on the key into
    ``buckets`` partitions (a join with a table bucketed alike), so each task writes
    one bucket without another shuffle. ``buckets`` bounds the parallelism of later
    bucketed scans, so choose it for the cluster that reads.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if rebalance:
        df = df.hint("rebalance", *keys)
    writer = _writer(df, fmt, mode, path).option("compression", compression).bucketBy(buckets, *keys)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    with files_side_by_side(df.sparkSession):
        writer.saveAsTable(table)


def write_sorted_buckets(
    df: DataFrame, table: str, path: str, key: str, sort_by: list[str], buckets: int = 8, **options
) -> None:
    """Hash-bucketed table with one file per bucket, sorted by ``sort_by``.

    One task writes each bucket, so choose enough buckets for a bucket to fit one task.
    """
    dealt = df.repartition(buckets, key)
    write_bucketed(dealt, table, path, key, buckets, sort_by=sort_by, rebalance=False, **options)


def write_partitioned(
    df: DataFrame,
    table: str,
    path: str,
    partition_by: list[str],
    fmt: str = "orc",
    mode: str = "overwrite",
) -> None:
    """Rebuild (or append to) a table partitioned by value, one folder per value.

    Rebalancing on the partition columns gives each value its own files while letting
    adaptive execution split large values across tasks. NULL values go to the default
    partition.
    """
    writer = _writer(df.hint("rebalance", *partition_by), fmt, mode, path).partitionBy(*partition_by)
    with files_side_by_side(df.sparkSession):
        writer.saveAsTable(table)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str, default: str):
    before = spark.conf.get(key, default)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def dynamic_partition_overwrite(spark: SparkSession):
    """Make overwrites replace only the partitions present in the new rows."""
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic", "static")


def files_side_by_side(spark: SparkSession):
    """Make writes keep a file open for each bucket or partition that a task meets.

    By default a task sorts all its rows by bucket or partition to write one file after the other, and
    so holds them all in memory or spills them. Tables that are sorted within buckets still are.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES), "0")


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions that ``df`` has rows for; all others stay as they are.

    Columns are matched to the table by position, so they are put in table order first.
    """
    spark = df.sparkSession
    columns = spark.table(table).columns
    partition_cols = partition_keys(spark, table)
    with dynamic_partition_overwrite(spark), files_side_by_side(spark):
        df.select(*columns).hint("rebalance", *partition_cols).write.insertInto(table, overwrite=True)


def empty_partitions(spark: SparkSession, table: str, column: str, values: list[str | None]) -> None:
    """Remove all rows of some partitions, files included, and forget the partitions.

    An overwrite by rows leaves partitions alone that no row belongs to, so these need one each.
    """
    nothing = spark.table(table).drop(column).limit(0)
    known = {unquote(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for value in values:
        if (_NULL_PARTITION if value is None else value) not in known:
            continue
        partition = f"PARTITION ({column} = {'null' if value is None else repr(value)})"
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {table} {partition}").collect()
        # The partition's own location comes first, before the table's.
        location = next(r.data_type for r in described if r.col_name == "Location")
        if not location.rstrip("/").rsplit("/", 1)[1].startswith(f"{column}="):
            raise ValueError(f"{location} is not a folder of one {column}")
        nothing.write.format(_describe(spark, table)["Provider"]).mode("overwrite").save(location)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")


def append_once(rows: DataFrame, table: str, key: str, mark: str, again: bool) -> None:
    """Append ``rows`` to a catalog table in files whose names start with ``mark``.

    ``again`` tells that an earlier run may have stopped while it appended the same rows. Those
    that its files already hold are then left out, row for row.
    """
    spark, columns = rows.sparkSession, rows.sparkSession.table(table).columns
    rows = rows.select(*columns)
    if again:
        stored = spark.read.schema(spark.table(table).schema).orc(table_location(spark, table))
        held = stored.where(F.col("_metadata.file_name").startswith(mark)).select(*columns)
        if not held.isEmpty():
            if partition_keys(spark, table):
                spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            rows = rows.exceptAll(held)
    spark.conf.set("mapreduce.output.basename", mark)
    try:
        rows.hint("rebalance", key).write.insertInto(table)
    finally:
        spark.conf.unset("mapreduce.output.basename")


def scan_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.table(table)
    return df.select(*columns) if columns else df


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location recorded for ``table``."""
    return _describe(spark, table)["Location"]


def bucket_count(spark: SparkSession, table: str) -> int:
    """Number of hash buckets of ``table`` (0 when it is not bucketed)."""
    return int(_describe(spark, table).get("Num Buckets", 0))


def bucket_keys(spark: SparkSession, table: str) -> list[str]:
    """Columns that ``table`` is hash-bucketed on, in order."""
    return re.findall(r"`([^`]+)`", _describe(spark, table).get("Bucket Columns", ""))


def partition_keys(spark: SparkSession, table: str) -> list[str]:
    """Columns that ``table`` is partitioned by."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _describe(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


# ------------------------------------------------------------------------- statistics


def compute_table_stats(spark: SparkSession, table: str) -> None:
    """Record the table's row count and size in the catalog."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")


def compute_partition_stats(spark: SparkSession, table: str, partition_by: list[str]) -> None:
    """Record row count and size of every partition (one grouped count over the table)."""
    spark.sql(f"ANALYZE TABLE {table} PARTITION ({', '.join(partition_by)}) COMPUTE STATISTICS")


def compute_one_partition_stats(spark: SparkSession, table: str, column: str, value: int | None) -> None:
    """Record row count and size of one partition; None names the default partition."""
    spark.sql(f"ANALYZE TABLE {table} PARTITION ({column} = {'null' if value is None else value}) COMPUTE STATISTICS")


def _parse_stats(text: str) -> tuple[int, int | None]:
    m = _STATS.search(text or "")
    if not m:
        return 0, None
    return int(m.group(1)), (int(m.group(2)) if m.group(2) is not None else None)


def recorded_table_stats(spark: SparkSession, table: str) -> tuple[int, int | None]:
    """(bytes, rows) recorded for ``table``; rows is None when never computed."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row.col_name == "Statistics":
            return _parse_stats(row.data_type)
    return 0, None


def recorded_partition_stats(spark: SparkSession, table: str) -> list[tuple[dict[str, str | None], int, int | None]]:
    """[(partition values, bytes, rows)] recorded for every partition of ``table``.

    Partition metadata, not table rows, crosses to the driver: one entry per partition.
    The default partition's value is reported as None.
    """
    out = []
    for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        values = {}
        for part in spec.split("/"):
            name, _, value = part.partition("=")
            values[name] = None if value == _NULL_PARTITION else value
        predicate = ", ".join(f"{k} = {'null' if v is None else repr(v)}" for k, v in values.items())
        size, rows = 0, None
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({predicate})").collect():
            if row.col_name == "Partition Statistics":
                size, rows = _parse_stats(row.data_type)
        out.append((values, size, rows))
    return out
