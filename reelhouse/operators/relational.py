"""Relational building blocks: filters, joins, aggregates, ranking and top-k.

Each function takes and returns DataFrames and names its columns through arguments, so
Catalyst sees one declarative plan: filters reach the file scan, aggregates split into a
map-side partial step and a final step, and rank filters become ``WindowGroupLimit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import time_text_starts_with


def _cols(keys: Sequence[str | Column] | str | Column) -> list[str | Column]:
    if isinstance(keys, (str, Column)):
        return [keys]
    return list(keys)


# ---------------------------------------------------------------- projections, filters


def computed_once(rows: DataFrame) -> DataFrame:
    """``rows`` unchanged, with every column worked out before later filters and columns use it.

    A filter on a computed column otherwise repeats its expression, as do further columns
    made of it. That costs more than all else where the expression parses text.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def drop_header_rows(df: DataFrame, column: str, header: str | None = None) -> DataFrame:
    """Drop rows whose ``column`` is exactly the header text (``column`` by default).

    The comparison is case-sensitive, untrimmed and NULL-safe, so rows with NULL or
    empty values stay.
    """
    header = column if header is None else header
    return df.where(~F.col(column).eqNullSafe(F.lit(header)))


def cast_columns(df: DataFrame, mapping: dict[str, Column]) -> DataFrame:
    """Project, rename and type: ``{output name: typing expression over input columns}``.

    The typing expressions yield NULL for bad text rather than failing, so every input
    row gives one output row.
    """
    return df.select(*[expr.alias(name) for name, expr in mapping.items()])


def filter_time_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose UTC time text starts with ``prefix`` (a range for whole periods)."""
    return df.where(time_text_starts_with(column, prefix))


def filter_partition(df: DataFrame, column: str, value) -> DataFrame:
    """Equality on a partition column, so only that partition's files are listed."""
    return df.where(F.col(column) == F.lit(value))


# ---------------------------------------------------------------------------- joins


def inner_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner equi-join; NULL keys never match. Spark picks the strategy from sizes."""
    return left.join(right, on, "inner")


def shuffle_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner equi-join that never copies either side whole to every task.

    The sort-merge hint keeps both sides partitioned by key, so neither has to fit in
    memory; over tables bucketed alike on the key no exchange is needed at all.
    """
    return left.join(right.hint("shuffle_merge"), on, "inner")


# ----------------------------------------------------------------------- aggregates


def count_by(df: DataFrame, keys, alias: str = "count") -> DataFrame:
    """``COUNT(*)`` per key; NULL keys form one group."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(alias))


def mean_and_count_by(
    df: DataFrame,
    keys,
    value: str,
    counted: str,
    mean_alias: str = "avg_rating",
    count_alias: str = "num_ratings",
) -> DataFrame:
    """``AVG(value)`` and ``COUNT(counted)`` per key, each skipping its own NULLs."""
    return df.groupBy(*_cols(keys)).agg(
        F.avg(value).alias(mean_alias), F.count(counted).alias(count_alias)
    )


def min_support(df: DataFrame, count_column: str, threshold: int = 50, inclusive: bool = True) -> DataFrame:
    """Keep groups whose count reaches ``threshold`` (``>=``) or passes it (``>``)."""
    c = F.col(count_column)
    return df.where(c >= threshold if inclusive else c > threshold)


def global_mean(df: DataFrame, value: str, alias: str = "avg_rating") -> DataFrame:
    """Ungrouped mean: always one row, NULL on empty input."""
    return df.agg(F.avg(value).alias(alias))


def rating_sums_by(df: DataFrame, keys, rating: str = "rating", user: str = "user_id") -> DataFrame:
    """Additive per-key rating statistics, the form to aggregate before a join.

    ``rating_sum`` and ``rating_cnt`` give the mean of non-NULL ratings, ``user_cnt``
    counts rows with a user and ``row_cnt`` counts all rows. Because they are sums, the
    per-key rows can be joined and re-added per coarser key, with the same result as
    joining every rating row.
    """
    return df.groupBy(*_cols(keys)).agg(
        F.sum(rating).alias("rating_sum"),
        F.count(rating).alias("rating_cnt"),
        F.count(user).alias("user_cnt"),
        F.count(F.lit(1)).alias("row_cnt"),
    )


def add_rating_sums(df: DataFrame, keys) -> DataFrame:
    """Re-add :func:`rating_sums_by` columns per coarser key."""
    return df.groupBy(*_cols(keys)).agg(
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_cnt").alias("rating_cnt"),
        F.sum("user_cnt").alias("user_cnt"),
        F.sum("row_cnt").alias("row_cnt"),
    )


def mean_of_sums(sum_col: str = "rating_sum", count_col: str = "rating_cnt") -> Column:
    """Mean from a sum and a count, NULL when nothing was counted."""
    return F.try_divide(F.col(sum_col), F.col(count_col).cast("double"))


# ---------------------------------------------------------------- ranking and top-k


def dense_rank_by(df: DataFrame, keys, score: str, alias: str = "rank") -> DataFrame:
    """Dense rank by descending score within each group; ties share a rank, no gaps."""
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(score).desc_nulls_last())
    return df.withColumn(alias, F.dense_rank().over(w))


def top_ranks_per_group(df: DataFrame, keys, score: str, n: int = 3, alias: str = "rank") -> DataFrame:
    """Rows holding the ``n`` best distinct scores per group (possibly more than n rows)."""
    return dense_rank_by(df, keys, score, alias).where(F.col(alias) <= n)


def top_k_per_group(df: DataFrame, keys, order: Sequence[Column], k: int, alias: str = "position") -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered from 1.

    The row-number filter is planned as ``WindowGroupLimit`` on both sides of the
    shuffle, so each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w)).where(F.col(alias) <= k)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """A total order over the output."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``, planned as ``TakeOrderedAndProject``."""
    return df.orderBy(*order).limit(k)
