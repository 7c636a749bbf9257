"""Reading the corpus tables and keeping intermediate ones in the shared job folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessitura.session import storage_root
from tessitura.sources.sinks import new_stamp

ROWS_PER_CELL = 50_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str, tidy: bool = False) -> DataFrame:
    """``df`` computed once into a new folder on shared storage, and read back from there.

    Later steps don't recompute it and the loss of an executor doesn't lose it. With ``tidy`` Spark drops the
    shuffle files of the computation as soon as it is done, instead of when ``df`` is no longer in use.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/tessitura/llm/{name}-{new_stamp()}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, str(tidy or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: list[str], name: str, largest: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, without one task for a whole group.

    Every group is cut into cells by a hash of ``order``, about 50,000 rows each in the ``largest`` group.
    Rows are ordered within their cell, and a cell starts where the cells before it end. ``order`` must
    tell rows apart for reruns to agree, and no group may be null.
    """
    df = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(max(1, math.ceil(largest / ROWS_PER_CELL)))))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, "_cell").agg(F.count("*").alias("_n")).select(
        group, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (df.withColumn("_row", F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order)))
            .join(starts, [group, "_cell"]).withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_cell", "_row", "_start"))


def ranked(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over the whole table in ``order``, without sorting it in one task.

    The rows are dealt to tasks by range; each task numbers its own rows, after those of the tasks before.
    """
    parts = saved(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranked")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each task
    starts = parts.groupBy("_part").agg(F.count("*").alias("_n")).withColumn(
        "_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (parts.withColumn("_row", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
            .join(starts, "_part").withColumn(name, F.col("_start") + F.col("_row") - 1).drop("_part", "_row", "_start"))
