"""Quantiles of a value from a per-group histogram.

Star ratings take few distinct values, so counting (group, value) pairs first shrinks
any amount of rating rows to a small histogram; the map-side partial aggregate does most
of that before the shuffle, and a hot group costs no more than a cold one. Quantiles
are then read off cumulative counts, which gives exact order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys: list[str], value: str, weight_alias: str = "weight") -> DataFrame:
    """(keys, value, weight): how many non-NULL ``value`` rows each group holds."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias(weight_alias))
    )


def weighted_quantiles(
    hist: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    weight: str = "weight",
) -> DataFrame:
    """One row per group with, for each ``name: p``, the value at sorted rank ceil(p*n).

    ``hist`` holds one row per (group, distinct value) with its ``weight``; n is the
    group's total weight. The chosen value is an actual member of the group.
    """
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = hist.select(
        *keys,
        value,
        F.sum(weight).over(ordered).alias("_cum"),
        (F.sum(weight).over(ordered) - F.col(weight)).alias("_prev"),
        F.sum(weight).over(whole).alias("_total"),
    )
    picks = []
    for name, p in probs.items():
        target = F.greatest(F.lit(1), F.ceil(F.col("_total") * F.lit(p)))
        hit = (F.col("_prev") < target) & (target <= F.col("_cum"))
        picks.append(F.min(F.when(hit, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*picks)
