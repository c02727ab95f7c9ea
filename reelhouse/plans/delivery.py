"""Take deliveries of ratings into the warehouse, and check that its two ratings tables agree."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import quality, warehouse
from reelhouse.plans.loading import LOADED_LATE_RATINGS_SQL, LOADED_RATINGS_SQL, RATINGS_COLUMNS, with_rating_year
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.catalog import (
    append_once,
    compute_partition_stats,
    compute_table_stats,
    overwrite_partitions,
    recorded_table_stats,
    table_location,
    write_partitioned,
)

QUARANTINE = "delivery_quarantine"
#: Rows, about, that a task compares.
ROWS_PER_TASK = 4_000_000
TABLES = {"ratings_analytics": "movie_id", "ratings_partitioned": "rating_year"}


def take_in(wh: Warehouse, raw: DataFrame, name: str) -> DataFrame:
    """Add a delivery's new ratings to both ratings tables and return them.

    Bad rows go to ``delivery_quarantine`` with their reason. Clean rows that are already loaded are
    skipped, and equal ones count once. ``name`` identifies the delivery: taking it in again adds nothing and
    returns nothing. After a stop, call it again under that name; what is new was stored before the
    tables changed, and files are marked with the delivery, so each table gets exactly the rest.
    """
    spark, step, fresh = wh.spark, f"delivery {name}", wh.path(f"_deliveries/{name}")
    done, mark = warehouse.finished_steps(wh, step), f"delivery-{sha256(name.encode()).hexdigest()[:12]}-"
    if "taken in" in done:
        return wh.table("ratings_analytics").limit(0)
    if "sorted out" not in done:
        classified = quality.classify_ratings(raw)
        bad = quality.quarantined_ratings(classified).withColumn("delivery", F.lit(name))
        if spark.catalog.tableExists(wh.name(QUARANTINE)):
            overwrite_partitions(bad, wh.name(QUARANTINE))
        else:
            write_partitioned(bad, wh.name(QUARANTINE), wh.path(QUARANTINE), ["delivery"])
        clean = quality.clean_ratings(classified).distinct()
        clean.join(wh.table("ratings_analytics"), RATINGS_COLUMNS, "left_anti").write.mode("overwrite").parquet(fresh)
        warehouse.record_step(wh, step, "sorted out")
    if "added" not in done:
        new = with_rating_year(spark.read.parquet(fresh))
        for table, key in TABLES.items():
            append_once(new, wh.name(table), key, mark, again=True)
            spark.catalog.refreshTable(wh.name(table))
            compute_table_stats(spark, wh.name(table))
        compute_partition_stats(spark, wh.name("ratings_partitioned"), ["rating_year"])
        warehouse.record_step(wh, step, "added")
    # The rows stand in the tables now; a second copy would escape an erasure of users.
    wh.table("ratings_analytics").limit(0).write.mode("overwrite").parquet(fresh)
    warehouse.record_step(wh, step, "taken in")
    stored = spark.read.schema(wh.table("ratings_analytics").schema).orc(table_location(spark, wh.name("ratings_analytics")))
    return stored.where(F.col("_metadata.file_name").startswith(mark)).select(*RATINGS_COLUMNS)


def differing_ratings(wh: Warehouse) -> DataFrame:
    """Ratings that the two tables hold in different numbers: the four columns, ``analytics_rows`` and
    ``partitioned_rows``. NULLs are equal. Hardly any rows of a task are equal, so they are counted once equal
    ones are together, in as many parts as keep each in memory by the tables' recorded size."""
    spark, first = wh.spark, F.col("first")
    sides = wh.table("ratings_analytics").select(*RATINGS_COLUMNS, F.lit(True).alias("first"))
    sides = sides.unionAll(wh.table("ratings_partitioned").select(*RATINGS_COLUMNS, F.lit(False)))
    rows = 2 * (recorded_table_stats(spark, wh.name("ratings_analytics"))[1] or 0)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    counted = sides.repartition(parts, *RATINGS_COLUMNS).groupBy(*RATINGS_COLUMNS).agg(
        F.count_if(first).alias("analytics_rows"), F.count_if(~first).alias("partitioned_rows")
    )
    return counted.where("analytics_rows <> partitioned_rows")


# --------------------------------------------------------------------------------------
# Results over the raw tables, with ratings_late as the delivery (DuckDB dialect).

NEW_RATINGS_SQL = f"WITH {LOADED_RATINGS_SQL}, {LOADED_LATE_RATINGS_SQL}" + """
SELECT DISTINCT * FROM ll
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_time IS NOT NULL
  AND rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2
EXCEPT SELECT * FROM lr"""

DIFFERING_RATINGS_SQL = f"WITH {LOADED_RATINGS_SQL}, {LOADED_LATE_RATINGS_SQL}," + """
sides AS (SELECT *, 1 AS a, 1 AS p FROM lr UNION ALL SELECT *, 1, NULL FROM ll)
SELECT user_id, movie_id, rating, rating_time, count(a) AS analytics_rows, count(p) AS partitioned_rows
FROM sides GROUP BY ALL HAVING count(a) <> count(p)"""
