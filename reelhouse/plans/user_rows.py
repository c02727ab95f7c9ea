"""Find the rows that the warehouse holds of given users, in whatever table.

A table is searched if it has a user column, so tables added later are searched as well. Typed
tables carry Bloom filters on that column; landed text is read and typed by the load rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelhouse.functions.parsing import blank_to_null, epoch_to_timestamp, to_float, to_int
from reelhouse.plans.loading import LOADED_RATINGS_SQL, TYPED_TAGS_SQL
from reelhouse.plans.quality import QUARANTINE_BAD_RATINGS_SQL
from reelhouse.plans.warehouse import LATEST_RATINGS_SQL, Warehouse

#: For each column of the result: its type, the rule that reads it from text, and its names in tables.
_COLUMNS: dict[str, tuple[str, Callable[[Column], Column], tuple[str, ...]]] = {
    "user_id": ("int", to_int, ("userId", "user_id")),
    "movie_id": ("int", to_int, ("movieId", "movie_id")),
    "rating": ("float", to_float, ("rating",)),
    "tag": ("string", blank_to_null, ("tag",)),
    "event_time": ("timestamp", epoch_to_timestamp, ("timestamp", "rated_at", "rating_time", "tag_time", "valid_from")),
}
#: Files named one by one in a scan; a user with rows in more files is looked for in all.
MAX_NAMED_FILES = 5000


def _typed(rows: DataFrame, column: str) -> Column:
    """A column of the result, whatever ``rows`` calls it; NULL if it has none."""
    type_name, rule, names = _COLUMNS[column]
    for name in rows.columns:
        if name in names:
            is_text = rows.schema[name].dataType == StringType()
            return (rule(F.col(name)) if is_text else F.col(name)).alias(column)
    return F.lit(None).cast(type_name).alias(column)


def belongs_to(rows: DataFrame, users: Iterable[int]) -> Column:
    """Whether a row is one of the users'; NULL for missing and unreadable ids, which are nobody's."""
    return _typed(rows, "user_id").isin(sorted(set(users)))


def stored_as(wh: Warehouse, table: str) -> str:
    """The table whose files hold the rows of ``table``: a view's own rows, or the table itself."""
    views = {r.viewName for r in wh.spark.sql(f"SHOW VIEWS IN {wh.db}").collect()}
    return f"{table}_rows" if table in views else table


def user_tables(wh: Warehouse) -> list[str]:
    """All tables with rows of users, landed ones first, as later loads read those."""
    tables = {r.tableName for r in wh.spark.sql(f"SHOW TABLES IN {wh.db}").collect() if not r.isTemporary}
    tables -= {stored_as(wh, t) for t in tables if stored_as(wh, t) != t}
    named = [t for t in tables if set(_COLUMNS["user_id"][2]) & set(wh.table(t).columns)]
    return sorted(named, key=lambda t: (not t.endswith("_raw"), t))


def list_user_files(wh: Warehouse, users: Iterable[int]) -> DataFrame:
    """The files that hold rows of ``users``: ``table_name, file, num_rows``.

    It becomes the table ``user_files``, which holds no data of the users themselves.
    """
    found = []
    for table in user_tables(wh):
        rows = wh.table(stored_as(wh, table))
        theirs = rows.where(belongs_to(rows, users)).select(F.col("_metadata.file_path").alias("file"))
        found.append(theirs.groupBy(F.lit(table).alias("table_name"), "file").agg(F.count("*").alias("num_rows")))
    listed = reduce(DataFrame.unionAll, found) if found else wh.spark.createDataFrame([], "table_name string, file string, num_rows long")
    listed.coalesce(1).write.mode("overwrite").option("path", wh.path("user_files")).saveAsTable(wh.name("user_files"))
    return wh.table("user_files")


def find_user_rows(wh: Warehouse, users: Iterable[int]) -> DataFrame:
    """Every row of ``users`` in every table, typed and as often as it is stored.

    Returns ``table_name, user_id, movie_id, rating, tag, event_time``; a value that a table lacks, or
    holds as unreadable text, is NULL. The files with their rows are listed first, and only
    those are read for the rest.
    """
    users, found = sorted(set(users)), []
    listed = list_user_files(wh, users)
    counts = {r.table_name: r["count"] for r in listed.groupBy("table_name").count().collect()}
    few = [table for table, n in counts.items() if n <= MAX_NAMED_FILES]
    named = defaultdict(list)
    for r in listed.where(F.col("table_name").isin(few)).collect():
        named[r.table_name].append(r.file)
    for table in user_tables(wh):
        rows = wh.table(table)
        if table not in counts:
            rows = rows.limit(0)
        elif table in few and stored_as(wh, table) == table:
            rows = rows.where(F.col("_metadata.file_path").isin(named[table]))
        found.append(rows.where(belongs_to(rows, users)).select(F.lit(table).alias("table_name"), *(_typed(rows, c) for c in _COLUMNS)))
    return reduce(DataFrame.unionAll, found)


def _found_sql(name: str, rows: str, time: str = "rating_time", tag: bool = False) -> str:
    rating, text = ("NULL::FLOAT", "tag") if tag else ("rating", "NULL::VARCHAR")
    return f"SELECT '{name}' AS table_name, user_id, movie_id, {rating} AS rating, {text} AS tag, {time} AS event_time FROM {rows} WHERE user_id IN (1, 2)"


_BAD_RATINGS_SQL = LOADED_RATINGS_SQL.replace("lr AS", "bad AS").replace("ratings_raw", f"({QUARANTINE_BAD_RATINGS_SQL})").replace(
    " WHERE user_id IS DISTINCT FROM 'userId'", ""
)
#: Rows of users 1 and 2 in a warehouse with all its tables, over the raw tables (DuckDB dialect).
USER_ROWS_SQL = f"WITH {LOADED_RATINGS_SQL}, {_BAD_RATINGS_SQL}, typed_tags AS ({TYPED_TAGS_SQL}), latest AS ({LATEST_RATINGS_SQL})\n" + "\nUNION ALL ".join(
    [
        *(_found_sql(name, "lr") for name in ("ratings_raw", "ratings_analytics", "ratings_partitioned")),
        *(_found_sql(name, "typed_tags", "tag_time", tag=True) for name in ("tags_raw", "tags")),
        _found_sql("current_ratings", "latest"),
        _found_sql("ratings_quarantine", "bad"),
        _found_sql("ratings_clean", "(SELECT * FROM lr EXCEPT ALL SELECT * FROM bad)"),
    ]
)
