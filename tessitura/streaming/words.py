"""Streaming word count over arriving book lines.

A running ``groupBy(word).count()`` keeps the counts in the streaming state
(checkpointed); each micro-batch logs the new totals of the words it touched.
Restarting from the checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.functions.tokens import word_tokens
from tessitura.session import job_folder
from tessitura.sources.tables import BOOK_LINES, read_stream_files, table_path
from tessitura.streaming.engine import current_table, run_keyed_stream

COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def word_count_stream(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the word-count stream from ``source`` and return the current counts."""
    lines = read_stream_files(spark, source, BOOK_LINES, max_files)
    updates = lines.select(F.explode(word_tokens("value")).alias("word")).groupBy("word").count()
    run_keyed_stream(updates, state_dir)
    return current_table(spark, state_dir, COUNT_SCHEMA, ["word"])


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept current over the book_lines table read as a stream."""
    src = table_path(tables_dir, "book_lines")
    return word_count_stream(spark, src, job_folder(spark, "stream_word_count", src))
