"""Frequent items with a bounded count error, in one pass over the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An estimate exceeds the true count by at most this, divided by the number of items the sketch tracks, of all rows.
SKETCH_ERROR = 3.5


def frequent_items(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Items whose estimated count reaches ``share`` of all rows, as ``(column, estimate)``.

    An estimate is never below the true count and at most ``error`` of all rows
    above it. So every item with at least ``share`` of the rows is listed, and
    none with less than ``share - error``. Null items are ignored and not counted.
    """
    if not 0 < error < share:
        raise ValueError("need 0 < error < share")
    most, tracked = math.ceil(1 / (share - error)), math.ceil(SKETCH_ERROR / error)
    items = df.select(F.col(column).alias("item")).filter(F.col("item").isNotNull())
    found = items.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(item, {most}, {max(tracked, most)})").alias("top"))
    return (found.select("rows", F.inline("top")).filter(F.col("count") >= F.lit(share) * F.col("rows"))
            .select(F.col("item").alias(column), F.col("count").alias("estimate")))
