"""Prepare a training corpus: drop poor texts, copies and benchmark passages, then mix and shard the rest.

Each stage takes the documents that the stage before it kept, and returns documents with the same columns.
The last one adds each document's shard and its place there. ``run`` writes every stage's result to the
shared job folder, so a later stage never repeats an earlier one and the loss of an executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessitura.llm import decontaminate, mixing, quality_model, sharding, simhash
from tessitura.llm.tables import read, saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    nodes = quality_model.fit(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_model.quality_scores(nodes, "text") >= quality_model.KEEP_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.without_overlaps(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights; a document can be left out or repeated."""
    return mixing.mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard each one goes to and its slot there."""
    return sharding.sharded(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
