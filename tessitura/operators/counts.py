"""Grouped counts, frequency order and top-k ranking.

Counts are hash aggregations with map-side partial counts, so a hot key (one
artist holding a large share of tracks, one book holding many lines) is
combined inside each task before the shuffle and never lands whole on one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Row count per group, as column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def by_frequency(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Largest count first; ties by key ascending with nulls first."""
    return counts.orderBy(F.desc(count), F.asc_nulls_first(key))


def top_k(counts: DataFrame, key: str, k: int = 10, count: str = "count") -> DataFrame:
    """Ranks 1..k by count descending, ties by key ascending.

    The limit runs as a distributed top-k (each task keeps its k best), so only
    k rows reach the ranking window.
    """
    order = [F.desc(count), F.asc_nulls_first(key)]
    best = counts.orderBy(*order).limit(k)
    ranked = best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, count)
    return ranked.orderBy("rank")


def preview(df: DataFrame, group: str, order: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the smallest ``order`` value in each group."""
    w = Window.partitionBy(group).orderBy(F.col(order))
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k).drop("_n")
