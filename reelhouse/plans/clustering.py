"""Ratings laid out for lookups by user and by movie alike.

Both ids are dealt to bands by their hash, and rows are stored in the order of their two bands'
interleaved bits (a Z-order curve). A file then holds a small part of the users and a small part of the movies.
These parts are kept beside the table: a lookup reads the files that may hold its id and no others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.loading import RATINGS_COLUMNS
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.catalog import write_table

TABLE = "ratings_clustered"
KEYS = ["user_id", "movie_id"]
#: Each key has ``2 ** BITS`` bands.
BITS = 16


def _band(key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(2**BITS)).cast("long")


def _interleaved(bands: list[Column]) -> Column:
    """The bands' bits in turn, highest first."""
    bits = [
        F.shiftleft(F.shiftright(band, bit).bitwiseAND(F.lit(1)), bit * len(bands) + place)
        for bit in range(BITS)
        for place, band in enumerate(bands)
    ]
    return reduce(Column.bitwiseOR, bits)


def cluster_ratings(wh: Warehouse, ratings: DataFrame, files: int) -> DataFrame:
    """Store ``ratings`` anew in about ``files`` files of equal size that serve lookups by either id.

    All rows are kept as they are. Rows of one band, such as those of a very popular movie, are spread over
    files by a hash of the row. Each file's bands are recorded in ``ratings_clustered_files``.
    """
    curve = _interleaved([_band(F.col(key)) for key in KEYS])
    rows = ratings.select(*RATINGS_COLUMNS, curve.alias("curve"), F.hash(*RATINGS_COLUMNS).alias("spread"))
    laid = rows.repartitionByRange(files, "curve", "spread").sortWithinPartitions("curve", "spread")
    write_table(laid.select(*RATINGS_COLUMNS), wh.name(TABLE), wh.path(TABLE))

    ends = [end(_band(F.col(key))).alias(f"{name}_{key}") for key in KEYS for name, end in (("first", F.min), ("last", F.max))]
    held = wh.table(TABLE).groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends)
    write_table(held.coalesce(1), wh.name(f"{TABLE}_files"), wh.path(f"{TABLE}_files"))
    return wh.table(TABLE)


def look_up(wh: Warehouse, key: str, value: int) -> DataFrame:
    """All clustered rows whose ``key``, ``user_id`` or ``movie_id``, is ``value``."""
    band = _band(F.lit(value).cast("int"))
    able = wh.table(f"{TABLE}_files").where(band.between(F.col(f"first_{key}"), F.col(f"last_{key}")))
    files = [r.file for r in able.select("file").collect()]
    return wh.table(TABLE).where(F.col("_metadata.file_path").isin(files) & (F.col(key) == value))
