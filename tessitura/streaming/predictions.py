"""Streaming model report over arriving prediction rows.

Rows repeating a (track_id, model, split) already seen are dropped by a
streaming deduplication whose seen keys live in the checkpoint; the
confusion cells are a running count. The report is computed from the
current cells with the same metric code as the batch report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessitura.operators.metrics import metric_report
from tessitura.session import job_folder
from tessitura.sources.tables import SAVED_PREDICTIONS, read_stream_files, table_path
from tessitura.streaming.engine import current_table, run_keyed_stream

CELL_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("split", T.StringType()),
    T.StructField("label", T.StringType()), T.StructField("predicted_label", T.StringType()),
    T.StructField("count", T.LongType()),
])
KEYS = ["model", "split", "label", "predicted_label"]


def prediction_metric_stream(spark: SparkSession, source: str, state_dir: str,
                             max_files: int | None = None) -> DataFrame:
    """Run the prediction stream from ``source`` and return the current metric report."""
    rows = read_stream_files(spark, source, SAVED_PREDICTIONS, max_files)
    updates = rows.dropDuplicates(["track_id", "model", "split"]).groupBy(*KEYS).count()
    run_keyed_stream(updates, state_dir)
    cells = current_table(spark, state_dir, CELL_SCHEMA, KEYS)
    return metric_report(cells, ("model", "split"))


def stream_prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model report kept current over the saved_predictions table read as a stream."""
    src = table_path(tables_dir, "saved_predictions")
    return prediction_metric_stream(spark, src, job_folder(spark, "stream_prediction_metrics", src))
