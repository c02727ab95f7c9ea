"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["movies_raw", "ratings_raw", "ratings_late", "tags_raw", "links_raw"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelhouse-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("reelhouse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, ordered: bool):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def scanned_files(df) -> int:
    """Files that the scans of ``df`` read, once it has run."""

    def leaves(plan):
        inner = {"AdaptiveSparkPlanExec": "finalPhysicalPlan", "ShuffleQueryStageExec": "plan", "BroadcastQueryStageExec": "plan"}
        if name := inner.get(plan.getClass().getSimpleName()):
            return leaves(getattr(plan, name)())
        below = [plan.children().apply(i) for i in range(plan.children().size())]
        return [leaf for child in below for leaf in leaves(child)] or [plan]

    scans = [p for p in leaves(df._jdf.queryExecution().executedPlan()) if p.metrics().contains("numFiles")]
    return sum(p.metrics().apply("numFiles").value() for p in scans)
