"""Label vocabulary and categorical-slot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessitura.operators.counts import count_by
from tessitura.session import materialize


def frequency_labels(df: DataFrame, label: str) -> list:
    """Distinct labels, most frequent first, ties by value (the label vocabulary is small)."""
    counts = count_by(df, label).orderBy(F.desc("count"), F.asc(label))
    return [r[label] for r in counts.collect()]


def categorical_slots(points: DataFrame, size: int, max_categories: int = 4,
                      indices: str = "indices", values: str = "values") -> DataFrame:
    """Slots of sparse points holding at most ``max_categories`` distinct values.

    An absent entry is the value 0. Categories number 0 first when present,
    then the other values ascending. The entries are exploded and counted per
    (slot, value) once; everything after works on that small table and on one
    row per slot, and no point is densified.
    """
    spark = points.sparkSession
    n_points = points.count()
    entries = points.select(F.explode(F.arrays_zip(F.col(indices).alias("slot"),
                                                   F.col(values).alias("value"))).alias("e")) \
        .select(F.col("e.slot").alias("slot"), F.col("e.value").alias("value"))
    seen = materialize(count_by(entries, "slot", "value", name="n"))
    stats = seen.groupBy("slot").agg(F.sum("n").alias("present"), F.count(F.lit(1)).alias("k"),
                                     F.max((F.col("value") == 0).cast("int")).alias("has_zero"))
    slots = (spark.range(size).select(F.col("id").cast("int").alias("slot"))
             .join(stats, "slot", "left")
             .select("slot", (F.coalesce("present", F.lit(0)) < n_points).alias("absent"),
                     F.coalesce("k", F.lit(0)).alias("k"), F.coalesce("has_zero", F.lit(0)).alias("has_zero")))
    slots = slots.withColumn("zero_added", F.col("absent") & (F.col("has_zero") == 0))
    chosen = slots.filter(F.col("k") + F.col("zero_added").cast("int") <= max_categories)
    values_ = (seen.join(chosen.select("slot"), "slot", "left_semi").select("slot", "value")
               .unionByName(chosen.filter("zero_added").select("slot", F.lit(0.0).alias("value"))))
    order = Window.partitionBy("slot").orderBy((F.col("value") != 0).cast("int"), "value")
    return values_.select("slot", "value", (F.row_number().over(order) - 1).cast("int").alias("category"))
