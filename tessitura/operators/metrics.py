"""Classifier metrics from one confusion table.

Scored rows are reduced once to confusion cells (group, label, predicted,
count); every metric is then computed from those few rows, so accuracy,
weighted precision, weighted recall and per-class figures cost one pass over
the predictions however many are asked for.

* accuracy = correct / N
* weighted precision = sum over true classes c of (support_c / N) * (tp_c / predicted_c),
  a class never predicted adding 0
* weighted recall = sum over true classes of (support_c / N) * (tp_c / support_c), equal to accuracy
* error = 1 - accuracy
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.operators.counts import count_by

METRIC_NAMES = ("accuracy", "weightedPrecision", "weightedRecall")


def confusion(scored: DataFrame, groups=(), label: str = "label",
              prediction: str = "predicted_label") -> DataFrame:
    """Count of rows per (groups..., label, predicted_label)."""
    return count_by(scored.select(*groups, F.col(label).alias("label"),
                                  F.col(prediction).alias("predicted_label")),
                    *groups, "label", "predicted_label")


def class_stats(cells: DataFrame, groups=()) -> DataFrame:
    """Per group and class: support, predicted and true positives (0 when absent)."""
    g = list(groups)
    support = cells.groupBy(*g, F.col("label").alias("class")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("label") == F.col("predicted_label"), F.col("count")).otherwise(0)).alias("tp"))
    predicted = cells.groupBy(*g, F.col("predicted_label").alias("class")).agg(
        F.sum("count").alias("predicted"))
    both = support.join(predicted, [*g, "class"], "full_outer")
    return both.select(*g, "class", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("support", "predicted", "tp")])


def group_metrics(cells: DataFrame, groups=()) -> DataFrame:
    """Per group: rows, correct, accuracy, weighted_precision, weighted_recall, error."""
    g = list(groups)
    stats = class_stats(cells, g)
    per_group = stats.groupBy(*g).agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("correct"),
        F.sum(F.when(F.col("predicted") > 0, F.col("support") * F.col("tp") / F.col("predicted"))
              .otherwise(F.lit(0.0))).alias("_wp"))
    n = F.col("rows")
    accuracy = F.col("correct") / n
    return per_group.select(*g, F.col("rows").cast("bigint"), F.col("correct").cast("bigint"),
                            accuracy.alias("accuracy"), (F.col("_wp") / n).alias("weighted_precision"),
                            accuracy.alias("weighted_recall"), (F.lit(1.0) - accuracy).alias("error"))


def metric_report(cells: DataFrame, groups=()) -> DataFrame:
    """Long table (groups..., metric, value) of accuracy, weightedPrecision, weightedRecall."""
    m = group_metrics(cells, groups)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"))
        for name, col in zip(METRIC_NAMES, ("accuracy", "weighted_precision", "weighted_recall"))]))
    return m.select(*groups, stacked.alias("m")).select(*groups, "m.metric", "m.value")


def per_class(cells: DataFrame, groups=()) -> DataFrame:
    """Per group and class: support, predicted, tp, precision and recall (null on 0/0)."""
    s = class_stats(cells, groups)
    return s.select(*groups, F.col("class").alias("genre"), "support", "predicted", "tp",
                    F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).alias("precision"),
                    F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"))
