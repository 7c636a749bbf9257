"""Round trips of the sources and sinks, in fresh folders."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.functions.tokens import word_tokens
from tessitura.plans.words import word_counts
from tessitura.sources.sinks import append_batches, read_batches, read_snapshot, replace_output, write_json, write_pairs, write_snapshot
from tessitura.sources.tables import read_table


def test_snapshot_replaces_without_deleting(spark):
    folder = tempfile.mkdtemp(prefix="snap-") + "/t"
    first = write_snapshot(spark.range(3), folder)
    second = write_snapshot(spark.range(5), folder)
    assert read_snapshot(spark, folder).count() == 5
    assert os.path.exists(first.replace("file:", "")) and first != second


def test_second_output_replaces_the_first(spark):
    folder = tempfile.mkdtemp(prefix="report-") + "/out"
    write_json(spark.range(3).repartition(3), folder, single_file=False)
    write_json(spark.range(10, 15), folder)
    assert sorted(r.id for r in spark.read.json(folder).collect()) == [10, 11, 12, 13, 14]
    write_json(spark.read.json(folder).filter("id > 12"), folder)  # reading the folder that it replaces
    assert spark.read.json(folder).columns == ["id"] and spark.read.json(folder).count() == 2
    kept = [d for d in os.listdir(folder) if d.startswith("_replaced-")]
    assert sum(spark.read.json(f"{folder}/{d}").count() for d in kept) == 8


def test_partitioned_output_is_replaced_whole(spark):
    folder = tempfile.mkdtemp(prefix="report-") + "/out"
    rows = spark.range(6).withColumn("split", F.when(F.col("id") < 3, "train").otherwise("test"))
    replace_output(rows, folder, partition_by=("split",))
    replace_output(rows.filter("id < 2"), folder, partition_by=("split",))
    assert sorted(map(tuple, spark.read.parquet(folder).collect())) == [(0, "train"), (1, "train")]


def test_batches_applied_twice_count_once(spark):
    log = tempfile.mkdtemp(prefix="log-") + "/log"
    df = spark.createDataFrame([("a", 1, "b1"), ("b", 2, "b1")], "k string, v int, batch string")
    append_batches(df, log, "batch")
    append_batches(df, log, "batch")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType()),
                           T.StructField("batch", T.StringType())])
    assert read_batches(spark, log, schema, "batch").count() == 2


def test_pairs_text_round_trip_and_refusal(spark):
    # Lines made up for the test, with the awkward spacing the tokenizer must keep.
    lines = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("a,b (c)",)], "value string")
    dest = tempfile.mkdtemp(prefix="pairs-") + "/out"
    counts = word_counts(lines)
    write_pairs(counts, dest)
    text = sorted(r.value for r in spark.read.text(dest).collect())
    assert text == sorted(["(,3)", "(a,1)", "(b,1)", "(a,b,1)", "((c),1)"])
    with pytest.raises(Exception):
        write_pairs(counts, dest)


def test_tokens_golden(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("x\ty z\r",)], "value string")
    got = [r.t for r in df.select(word_tokens("value").alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty z\r"]]


def test_uncommitted_attempt_is_ignored(spark):
    log = tempfile.mkdtemp(prefix="log-") + "/log"
    df = spark.createDataFrame([("a", 1, "b1")], "k string, v int, batch string")
    append_batches(df, log, "batch")
    # An attempt whose job never committed: files present, no _SUCCESS marker.
    broken = spark.createDataFrame([("zz", 9, "b1"), ("zz", 9, "b2")], "k string, v int, batch string")
    broken.write.partitionBy("batch").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(log + "/attempt=a000000000000000-deadbeef")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType()),
                           T.StructField("batch", T.StringType())])
    assert sorted(tuple(r) for r in read_batches(spark, log, schema, "batch").collect()) == [("a", 1, "b1")]


def test_a_large_batch_is_read_by_several_tasks(spark):
    log = tempfile.mkdtemp(prefix="log-") + "/log"
    append_batches(spark.range(0, 4000, numPartitions=4).withColumn("batch", F.lit("b1")), log, "batch")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("batch", T.StringType())])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a log that is too large to broadcast
    try:
        tasks = read_batches(spark, log, schema, "batch").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 4000


def test_list_cells_hold_decimal_numbers_only(spark):
    from tessitura.functions.lists import parse_list
    cell = '[1d, 2.5f, 0x1p3, NaN, -1e3, " 4 ", x]'
    row = spark.createDataFrame([(cell,)], "c string").select(parse_list("c").alias("v")).first().v
    assert row[:3] == [None] * 3 and row[3] != row[3] and row[4:] == [-1000.0, 4.0, None]
