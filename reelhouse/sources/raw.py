"""The raw exports: their columns, CSV header names and readers.

Raw tables hold the exported text exactly; every column is a nullable string. The
Parquet copies name columns in snake case, while the CSV exports carry the original
header names, which staged tables keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Column names of the raw tables as stored in Parquet.
RAW_COLUMNS = {
    "movies_raw": ["movie_id", "title", "genres"],
    "ratings_raw": ["user_id", "movie_id", "rating", "rated_at"],
    "ratings_late": ["user_id", "movie_id", "rating", "rated_at"],
    "tags_raw": ["user_id", "movie_id", "tag", "tagged_at"],
    "links_raw": ["movie_id", "imdb_id", "tmdb_id"],
}

# Header line of each CSV export, in file order.
CSV_HEADERS = {
    "movies": ["movieId", "title", "genres"],
    "ratings": ["userId", "movieId", "rating", "timestamp"],
    "tags": ["userId", "movieId", "tag", "timestamp"],
    "links": ["movieId", "imdbId", "tmdbId"],
}

# Which raw table each landed dataset comes from, and the staged table it becomes.
DATASETS = {
    "movies": ("movies_raw", "movies_raw"),
    "ratings": ("ratings_raw", "ratings_raw"),
    "tags": ("tags_raw", "tags_raw"),
    "links": ("links_raw", "links_raw"),
}


def text_schema(columns: list[str]) -> StructType:
    """All-string, nullable schema with the given column names."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*RAW_COLUMNS[table])
