"""Reports over saved classifier predictions (one row per track, model and split).

A rerun may have rewritten part of a prediction folder, so rows repeating a
(track_id, model, split) are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.operators.counts import preview
from tessitura.operators.metrics import confusion, group_metrics, metric_report, per_class
from tessitura.sources.tables import read_table

GROUPS = ("model", "split")
KEY = ("track_id", "model", "split")
RUNS = ("before", "after")


def unique_predictions(spark: SparkSession, tables_dir: str, table: str = "saved_predictions") -> DataFrame:
    """Prediction rows of a table, each (track_id, model, split) once."""
    rows = read_table(spark, tables_dir, table).select(*KEY, "label", "predicted_label")
    return rows.dropDuplicates(list(KEY))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (model, split, label, predicted_label)."""
    return confusion(unique_predictions(spark, tables_dir), GROUPS)


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_metrics(confusion_counts(spark, tables_dir), GROUPS)


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, correct rows and accuracy per model and split."""
    return _metrics(spark, tables_dir).select(*GROUPS, "rows", "correct", "accuracy")


def weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted precision per model and split."""
    return _metrics(spark, tables_dir).select(*GROUPS, "weighted_precision")


def weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted recall (equal to accuracy) per model and split."""
    return _metrics(spark, tables_dir).select(*GROUPS, "weighted_recall")


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One minus accuracy per model and split."""
    return _metrics(spark, tables_dir).select(*GROUPS, "error")


def model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, weighted precision and weighted recall per model and split, as a long table."""
    return metric_report(confusion_counts(spark, tables_dir), GROUPS)


def per_genre_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, predictions, true positives, precision and recall per genre, model and split."""
    return per_class(confusion_counts(spark, tables_dir), GROUPS)


def prediction_preview(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` test rows with the smallest track_id per model.

    The per-model limit is applied inside every task before the shuffle, so a
    model's whole test split never gathers in one task.
    """
    test = unique_predictions(spark, tables_dir).filter(F.col("split") == "test")
    return preview(test, "model", "track_id", k).select("model", "track_id", "label", "predicted_label")


def genre_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, split and genre: tracks, recall and precision before and after retraining, and predictions gained or lost.

    Every row counts towards the up to four genres it names, so one join and
    one aggregation with map-side counts give all figures.
    """
    before = unique_predictions(spark, tables_dir).withColumnsRenamed({"label": "label_before", "predicted_label": "predicted_before"})
    after = unique_predictions(spark, tables_dir, "retrained_predictions").withColumnsRenamed(
        {"label": "label_after", "predicted_label": "predicted_after"})
    names = ("label_before", "predicted_before", "label_after", "predicted_after")
    rows = (before.join(after, list(KEY), "full_outer")
            .withColumn("genre", F.explode(F.array_distinct(F.array_compact(F.array(*names))))))
    was = {n: F.coalesce(F.col(n) == F.col("genre"), F.lit(False)) for n in names}
    in_both = F.col("predicted_before").isNotNull() & F.col("predicted_after").isNotNull()
    counts = rows.groupBy(*GROUPS, "genre").agg(
        *[F.count_if(was[f"label_{run}"]).alias(f"tracks_{run}") for run in RUNS],
        *[F.count_if(was[f"predicted_{run}"]).alias(f"predicted_{run}") for run in RUNS],
        *[F.count_if(was[f"label_{run}"] & was[f"predicted_{run}"]).alias(f"right_{run}") for run in RUNS],
        F.count_if(in_both & was["predicted_after"] & ~was["predicted_before"]).alias("gained"),
        F.count_if(in_both & was["predicted_before"] & ~was["predicted_after"]).alias("lost"))
    return counts.select(*GROUPS, "genre", *[f"tracks_{run}" for run in RUNS],
                         *[F.try_divide(f"right_{run}", f"tracks_{run}").alias(f"recall_{run}") for run in RUNS],
                         *[F.try_divide(f"right_{run}", f"predicted_{run}").alias(f"precision_{run}") for run in RUNS],
                         "gained", "lost")


# Reference SQL (DuckDB) for the reports above.
UNIQUE_PREDICTIONS_SQL = """
SELECT DISTINCT track_id, model, split, label, predicted_label FROM saved_predictions
"""
CONFUSION_CELLS_SQL = f"""
SELECT model, split, label, predicted_label, count(*)::BIGINT AS count
FROM ({UNIQUE_PREDICTIONS_SQL}) u GROUP BY ALL
"""
_CLASS_STATS_SQL = f"""
WITH u AS ({UNIQUE_PREDICTIONS_SQL}),
s AS (SELECT model, split, label AS genre, count(*) AS support,
             sum(CASE WHEN label = predicted_label THEN 1 ELSE 0 END) AS tp FROM u GROUP BY ALL),
p AS (SELECT model, split, predicted_label AS genre, count(*) AS predicted FROM u GROUP BY ALL)
SELECT model, split, genre, coalesce(support, 0)::BIGINT AS support,
       coalesce(predicted, 0)::BIGINT AS predicted, coalesce(tp, 0)::BIGINT AS tp
FROM s FULL OUTER JOIN p USING (model, split, genre)
"""
GROUP_ACCURACY_SQL = f"""
SELECT model, split, count(*)::BIGINT AS rows,
       sum(CASE WHEN label = predicted_label THEN 1 ELSE 0 END)::BIGINT AS correct,
       sum(CASE WHEN label = predicted_label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM ({UNIQUE_PREDICTIONS_SQL}) u GROUP BY ALL
"""
GROUP_WEIGHTED_PRECISION_SQL = f"""
WITH c AS ({_CLASS_STATS_SQL}), n AS (SELECT model, split, sum(support) AS n FROM c GROUP BY ALL)
SELECT model, split,
       sum(CASE WHEN predicted > 0 THEN support / n * tp / predicted ELSE 0 END) AS weighted_precision
FROM c JOIN n USING (model, split) WHERE support > 0 GROUP BY ALL
"""
GROUP_WEIGHTED_RECALL_SQL = f"""
WITH c AS ({_CLASS_STATS_SQL}), n AS (SELECT model, split, sum(support) AS n FROM c GROUP BY ALL)
SELECT model, split, sum(support / n * tp / support) AS weighted_recall
FROM c JOIN n USING (model, split) WHERE support > 0 GROUP BY ALL
"""
GROUP_ERROR_SQL = f"SELECT model, split, 1 - accuracy AS error FROM ({GROUP_ACCURACY_SQL}) a"
METRIC_LONG_TABLE_SQL = f"""
SELECT model, split, 'accuracy' AS metric, accuracy AS value FROM ({GROUP_ACCURACY_SQL}) a
UNION ALL SELECT model, split, 'weightedPrecision', weighted_precision FROM ({GROUP_WEIGHTED_PRECISION_SQL}) p
UNION ALL SELECT model, split, 'weightedRecall', weighted_recall FROM ({GROUP_WEIGHTED_RECALL_SQL}) r
"""
PER_GENRE_PRECISION_RECALL_SQL = f"""
SELECT model, split, genre, support, predicted, tp,
       CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
       CASE WHEN support > 0 THEN tp / support END AS recall
FROM ({_CLASS_STATS_SQL}) c
"""
FIRST_TEST_PREDICTIONS_SQL = f"""
SELECT model, track_id, label, predicted_label FROM ({UNIQUE_PREDICTIONS_SQL}) u WHERE split = 'test'
QUALIFY row_number() OVER (PARTITION BY model ORDER BY track_id) <= 5
"""


# Added reports: how the saved models relate to each other.

def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and pair of models: tracks both scored, and the share with the same prediction.

    Predictions are pivoted to one column per model (the handful of model
    names is collected first), so each track yields one row and no pairs of
    rows are ever formed.
    """
    rows = unique_predictions(spark, tables_dir)
    models = sorted(r.model for r in rows.select("model").distinct().collect())
    wide = rows.groupBy("split", "track_id").pivot("model", models).agg(F.first("predicted_label"))
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], "split string, model_a string, model_b string, tracks bigint, agreement double")
    aggs = []
    for n, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"t{n}"),
                 F.count(F.when(both & (F.col(f"`{a}`") == F.col(f"`{b}`")), 1)).alias(f"s{n}")]
    per_split = wide.groupBy("split").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(f"t{n}").alias("tracks"),
                 (F.col(f"s{n}") / F.col(f"t{n}")).alias("agreement"))
        for n, (a, b) in enumerate(pairs)]))
    out = per_split.select("split", stacked.alias("p")).select("split", "p.*")
    return out.filter(F.col("tracks") > 0)


def confused_genre_pairs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent (true, predicted) mistakes per model and split, ranked."""
    from pyspark.sql import Window
    cells = confusion_counts(spark, tables_dir).filter(F.col("label") != F.col("predicted_label"))
    w = Window.partitionBy("model", "split").orderBy(F.desc("count"), "label", "predicted_label")
    ranked = cells.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("model", "split", "rank", "label", "predicted_label", "count")


MODEL_AGREEMENT_SQL = f"""
WITH u AS ({UNIQUE_PREDICTIONS_SQL})
SELECT a.split, a.model AS model_a, b.model AS model_b, count(*)::BIGINT AS tracks,
       avg(CASE WHEN a.predicted_label = b.predicted_label THEN 1.0 ELSE 0.0 END)::DOUBLE AS agreement
FROM u a JOIN u b ON a.track_id = b.track_id AND a.split = b.split AND a.model < b.model
GROUP BY ALL
"""
CONFUSED_GENRE_PAIRS_SQL = f"""
SELECT model, split, (row_number() OVER (PARTITION BY model, split
                                         ORDER BY count DESC, label, predicted_label))::INT AS rank,
       label, predicted_label, count
FROM ({CONFUSION_CELLS_SQL}) c WHERE label <> predicted_label
QUALIFY rank <= 5
"""
GENRE_DRIFT_SQL = """
WITH b AS (SELECT DISTINCT track_id, model, split, label, predicted_label AS p FROM saved_predictions),
a AS (SELECT DISTINCT track_id, model, split, label, predicted_label AS p FROM retrained_predictions),
g AS (SELECT model, split, label AS genre FROM b UNION SELECT model, split, p FROM b
      UNION SELECT model, split, label FROM a UNION SELECT model, split, p FROM a),
both_runs AS (SELECT model, split, b.p AS old, a.p AS new FROM a JOIN b USING (track_id, model, split))
SELECT model, split, genre,
  (SELECT count(*) FROM b WHERE (b.model, b.split, b.label) = (g.model, g.split, g.genre)) AS tracks_before,
  (SELECT count(*) FROM a WHERE (a.model, a.split, a.label) = (g.model, g.split, g.genre)) AS tracks_after,
  (SELECT avg((b.p = b.label)::INT) FROM b WHERE (b.model, b.split, b.label) = (g.model, g.split, g.genre)) AS recall_before,
  (SELECT avg((a.p = a.label)::INT) FROM a WHERE (a.model, a.split, a.label) = (g.model, g.split, g.genre)) AS recall_after,
  (SELECT avg((b.p = b.label)::INT) FROM b WHERE (b.model, b.split, b.p) = (g.model, g.split, g.genre)) AS precision_before,
  (SELECT avg((a.p = a.label)::INT) FROM a WHERE (a.model, a.split, a.p) = (g.model, g.split, g.genre)) AS precision_after,
  (SELECT count(*) FROM both_runs r WHERE (r.model, r.split, r.new) = (g.model, g.split, g.genre) AND old <> new) AS gained,
  (SELECT count(*) FROM both_runs r WHERE (r.model, r.split, r.old) = (g.model, g.split, g.genre) AND old <> new) AS lost
FROM g
"""
