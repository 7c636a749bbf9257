"""Run a keyed streaming aggregation into an append-only log.

The streaming query keeps its per-key state and source progress in the
checkpoint folder. In update mode each micro-batch emits the new value of
every key it touched; ``foreachBatch`` appends those rows to a log tagged with
the batch id (see ``tessitura.sources.sinks.append_batches``). If a batch is
replayed after a failure, its second attempt is ignored on read, so the log
neither loses nor double-counts a row. The current table is the newest
logged row of each key.

``compact`` is a maintenance step: it writes the current table as a snapshot
with a mark of what it covers. Reads then start from the snapshot and open only
what was logged after the mark. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.sources.sinks import (append_batches, committed_attempts, latest_snapshot, new_stamp,
                                     read_batches, record_version)

BATCH = "batch"


def run_keyed_stream(updates: DataFrame, state_dir: str, available_now: bool = True,
                     processing_time: str | None = None):
    """Start the update-mode query; with ``available_now`` it drains the source and stops."""
    log_dir = f"{state_dir}/log"

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batches(batch.withColumn(BATCH, F.lit(f"b{batch_id:012d}")), log_dir, BATCH)

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _log_rows(spark: SparkSession, state_dir: str, schema: T.StructType, after: str = "") -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
    return read_batches(spark, f"{state_dir}/log", full, BATCH, after)


def _rows(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot, if there is one, and the rows logged after it."""
    path = latest_snapshot(spark, f"{state_dir}/compacted")
    if path is None:
        return _log_rows(spark, state_dir, schema)
    batch, attempt = spark.read.text(f"{path}/_mark").first()[0].split()
    newer = _log_rows(spark, state_dir, schema, attempt).filter(F.col(BATCH) > batch)
    return spark.read.parquet(f"{path}/rows").unionByName(newer)


def _newest(rows: DataFrame, schema: T.StructType, keys) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), BATCH).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col(f"_v.{BATCH}").alias(BATCH))


def current_table(spark: SparkSession, state_dir: str, schema: T.StructType, keys) -> DataFrame:
    """Newest logged row of each key (one committed attempt per batch)."""
    return _newest(_rows(spark, state_dir, schema), schema, keys).drop(BATCH)


def compact(spark: SparkSession, state_dir: str, schema: T.StructType, keys) -> bool:
    """Write the current table as a snapshot that later reads start from; False if nothing was logged yet."""
    attempts = committed_attempts(spark, f"{state_dir}/log")
    rows = _rows(spark, state_dir, schema)
    batch = rows.agg(F.max(BATCH)).first()[0]
    if not attempts or batch is None:
        return False
    version = f"v={new_stamp()}"
    folder = f"{state_dir}/compacted/{version}"
    _newest(rows, schema, keys).write.mode("errorifexists").parquet(f"{folder}/rows")
    spark.createDataFrame([(f"{batch} {attempts[-1]}",)], "value string").coalesce(1).write.text(f"{folder}/_mark")
    record_version(spark, f"{state_dir}/compacted", version)
    return True
