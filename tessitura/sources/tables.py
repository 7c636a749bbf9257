"""Declared schemas and readers for the input tables.

Every table is read with a declared schema, so a scan never infers types and
a changed upstream file fails loudly instead of shifting columns. Only the
columns a job selects are read from Parquet (column pruning happens at the
scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LIST_COLUMNS = (
    "sections_start", "segments_start", "tatums_start", "bars_start",
    "beats_start", "segments_loudness_max", "segments_timbre", "segments_pitches",
)

TRACKS = T.StructType([
    T.StructField("track_id", T.StringType(), False),
    T.StructField("artist_id", T.StringType(), False),
    T.StructField("artist_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("artist_terms", T.StringType()),
    T.StructField("artist_terms_freq", T.StringType()),
    T.StructField("artist_familiarity", T.DoubleType()),
    T.StructField("song_hotness", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("end_of_fade_in", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("start_of_fade_out", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("time_signature", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in LIST_COLUMNS],
    T.StructField("analyzed_at", T.TimestampNTZType(), False),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

BOOKS = T.StructType([
    T.StructField("book_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType(), False),
])

BOOK_LINES = T.StructType([
    T.StructField("book_id", T.LongType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

SVM_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

SAVED_PREDICTIONS = T.StructType([
    T.StructField("track_id", T.StringType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("split", T.StringType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("predicted_label", T.StringType(), False),
    T.StructField("scored_at", T.TimestampNTZType(), False),
])

SCHEMAS = {
    "tracks": TRACKS,
    "reissues": TRACKS,
    "books": BOOKS,
    "book_lines": BOOK_LINES,
    "svm_sparse": SVM_LINES,
    "svm_multiclass": SVM_LINES,
    "saved_predictions": SAVED_PREDICTIONS,
    "retrained_predictions": SAVED_PREDICTIONS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream_files(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, or one file, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        parent, name = path.rsplit("/", 1)
        # A one-name glob: the file source needs a pattern, and braces match exactly this file.
        return reader.option("basePath", parent).parquet(f"{parent}/{{{name}}}")
    return reader.parquet(path)
