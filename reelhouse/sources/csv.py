"""Landing raw exports as header CSV directories and reading them back.

Writing is a distributed overwrite of one directory per dataset: every task writes its
own part file with its own header line. Fields are quoted with '"' and inner quotes
doubled, white space is never trimmed and NULL becomes an empty field. Reading skips one
header line per file and applies a fixed all-text schema, so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.raw import text_schema

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}
# Reading options of landed files: quoted fields may span lines.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "header": "true", "multiLine": "true", "mode": "PERMISSIVE"}


# Rows per landed file: a quoted field may hold a line break, so each CSV file is read
# by one task; bounding file length keeps reads parallel however large the export.
MAX_ROWS_PER_FILE = 2_000_000


def land_csv(df: DataFrame, path: str, header: list[str] | None = None, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> int:
    """Write ``df`` as header CSV to ``path``, replacing earlier contents.

    Columns are renamed positionally to ``header`` when given. Returns the number of
    rows written, observed during the write itself (no second scan).
    """
    out = df.toDF(*header) if header else df
    seen = Observation()
    out = out.observe(seen, F.count(F.lit(1)).alias("rows"))
    (
        out.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", max_rows_per_file)
        .csv(path)
    )
    return int(seen.get["rows"])


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: list[str],
    sep: str = ",",
    quote: str = '"',
    escape: str = '"',
    multi_line: bool = True,
) -> DataFrame:
    """Read a directory of header CSV files as nullable text columns named ``columns``.

    One header line per file is skipped; header text inside the data stays a row. Empty
    fields read as NULL, short lines give NULLs, blank lines give no row. With
    ``multi_line`` (the default) quoted fields may hold line breaks and each file is
    read by one task; pass False for files known to hold one record per line, which
    can then be split.
    """
    return (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", escape)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
