"""Text quality classifier: gradient-boosted trees over statistics of a document's text.

The trees are trained by MLlib on binned features. For scoring they are flattened into arrays, so
that a whole batch of documents walks down a tree in a few numpy steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.llm.tables import read, saved
from tessitura.llm.text import word_lists
from tessitura.session import storage_root
from tessitura.sources.sinks import new_stamp

KEEP_SCORE = 0.7
# Most labelled documents that the classifier is fitted on; which ones depends on their ids alone.
TRAINING_ROWS = 20_000
TREES, DEPTH = 20, 4

SYMBOLS, DIGITS, CAPITALS = b"#*$%&|<>{}[]\\^~_=", b"0123456789", bytes(range(65, 91))
MARKS, LETTERS = b"!?", bytes(range(65, 91)) + bytes(range(97, 123))
STATISTICS = ("log_words", "word_bytes", "symbols", "digits", "capitals", "marks", "letters", "distinct_words",
              "repeated_next", "ended_words", "log_line_bytes", "distinct_lines", "distinct_pairs")


def statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS``; shares are per byte, per word or per line.

    A null, empty or blank text has no words, and all its shares are 0.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words, distinct, pairs, same, ended, last = 0, set(), set(), 0, 0, b""
    for part in word_lists(text, lower=False):
        following = [last, *part]
        distinct.update(part)
        pairs.update(map(hash, zip(following, part)))
        same += sum(map(bytes.__eq__, following, part))
        ended += sum([w[-1] in b".,;:" for w in part])
        words += len(part)
        last = part[-1] if part else last
    lines = [line for line in data.split(b"\n") if line.strip()]

    def share(chars: bytes) -> float:
        return (len(data) - len(data.translate(None, chars))) / max(len(data), 1)

    return [np.log1p(words), len(data) / max(words, 1), share(SYMBOLS), share(DIGITS), share(CAPITALS), share(MARKS),
            share(LETTERS), len(distinct) / max(words, 1), same / max(words, 1), ended / max(words, 1),
            np.log1p(len(data) / max(len(lines), 1)), len(set(lines)) / max(len(lines), 1), len(pairs) / max(words, 1)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts], dtype=object)


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> pd.DataFrame:
    """Train on the texts of ``docs`` with ``labels`` (``doc_id``, ``quality`` 0 or 1) and return the flat trees.

    At most ``training_rows`` labelled ids are used, those with the lowest hashes. Null labels don't count;
    an id labelled both ways counts as good only if most of its labels are. With no label at all, or
    labels of one kind only, the model is a constant.
    """
    marked = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg((F.avg("quality") > 0.5).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    # The labelled sample has a fixed largest size, so it can be sent to where the texts are.
    known = saved(docs.select("doc_id", "text").join(F.broadcast(saved(marked, "quality-labels")), "doc_id")
                  .select("label", text_statistics("text").alias("found")), "quality-training")
    rows, good = known.agg(F.count("*"), F.sum("label")).first()
    if not rows or good in (0, rows):
        value = 0.0 if not rows else 5.0 if good else -5.0
        return pd.DataFrame([(0, 0, value, -1, -1, -1, 0.0)], columns=["tree", "id", "value", "left", "right", "feature", "threshold"])
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=64, stepSize=0.2, minInstancesPerNode=5, seed=17)
    # A few MB at most: more tasks would only add waiting to each of the many small steps.
    model = trees.fit(known.select("label", array_to_vector("found").alias("features")).coalesce(4))
    path = f"{storage_root(docs.sparkSession)}/tessitura/llm/quality-model-{new_stamp()}"
    model.save(path)
    nodes = (docs.sparkSession.read.parquet(f"{path}/data")
             .selectExpr("treeID as tree", "nodeData.id as id", "nodeData.prediction as value", "nodeData.leftChild as left",
                         "nodeData.rightChild as right", "nodeData.split.featureIndex as feature",
                         "get(nodeData.split.leftCategoriesOrThreshold, 0) as threshold").toPandas())
    nodes["value"] *= nodes["tree"].map(dict(enumerate(model.treeWeights)))
    return nodes.sort_values(["tree", "id"]).fillna(0.0)


def scorer(nodes: pd.DataFrame):
    """Function from a matrix of statistics to scores between 0 and 1.

    All trees stand one after another in the same arrays. A leaf points to itself, so every document
    takes the same number of steps in every tree.
    """
    first = nodes.groupby("tree").size().cumsum().shift(fill_value=0)
    base, here = nodes["tree"].map(first).to_numpy(), np.arange(len(nodes))
    leaf = nodes["left"].to_numpy() < 0
    left, right = (np.where(leaf, here, base + nodes[side].to_numpy()) for side in ("left", "right"))
    feature = np.where(leaf, 0, nodes["feature"].to_numpy())
    threshold, value, roots = nodes["threshold"].to_numpy(), nodes["value"].to_numpy(), first.to_numpy()

    def score(found: np.ndarray) -> np.ndarray:
        at = np.tile(roots, (len(found), 1))
        rows = np.arange(len(found))[:, None]
        for _ in range(DEPTH):
            at = np.where(found[rows, feature[at]] <= threshold[at], left[at], right[at])
        return 1 / (1 + np.exp(-2 * value[at].sum(axis=1)))

    return score


def quality_scores(nodes: pd.DataFrame, text: str):
    """Column with the score of a text column: 0 to 1, higher for better texts. The model is a few hundred nodes."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        found = np.array([statistics(t) for t in texts]).reshape(len(texts), len(STATISTICS))
        return pd.Series(scorer(nodes)(found))
    return scores(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, holding out the labels of a quarter of the ids to measure the model on."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    nodes = fit(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_scores(nodes, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))
