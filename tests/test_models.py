"""Classifier jobs: learning checks against the majority class, report laws, failure modes."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tessitura.operators.metrics import confusion, group_metrics
from tessitura.plans import genre_models


def _accuracy_and_majority(df, label="label", prediction="predicted_label"):
    test = df.filter(F.col("split") == "test") if "split" in df.columns else df
    n = test.count()
    acc = test.filter(F.col(label) == F.col(prediction)).count() / n
    majority = test.groupBy(label).count().agg(F.max("count")).first()[0] / n
    return acc, majority


@pytest.mark.parametrize("job", ["fit_decision_tree_genres", "fit_random_forest_genres"])
def test_genre_trees_beat_majority(spark, small, job):
    acc, majority = _accuracy_and_majority(getattr(genre_models, job)(spark, small))
    assert acc > majority


def test_logistic_predicts_known_genres(spark, small):
    df = genre_models.fit_logistic_genres(spark, small)
    labels = {r.label for r in df.filter("split = 'train'").select("label").distinct().collect()}
    predicted = {r.predicted_label for r in df.select("predicted_label").distinct().collect()}
    assert predicted <= labels


def test_boosted_electronic_beats_majority(spark, small):
    acc, majority = _accuracy_and_majority(genre_models.fit_boosted_electronic(spark, small),
                                           prediction="predicted")
    assert acc > majority


def test_classify_genres_report(spark, small):
    report = {(r.model, r.split, r.metric): r.value for r in genre_models.classify_genres(spark, small).collect()}
    assert len(report) == 18
    for (model, split, metric), value in report.items():
        assert 0.0 <= value <= 1.0
        if metric == "weightedRecall":
            assert value == pytest.approx(report[(model, split, "accuracy")])


def test_metrics_golden_and_mllib(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 0.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    m = group_metrics(confusion(df, (), "label", "prediction")).first()
    assert (m.accuracy, m.weighted_recall, m.error) == (0.5, 0.5, 0.5)
    assert m.weighted_precision == pytest.approx(5 / 12)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ev.setMetricName("weightedPrecision").evaluate(df) == pytest.approx(m.weighted_precision)
    assert ev.setMetricName("accuracy").evaluate(df) == pytest.approx(m.accuracy)


def test_report_metrics_agree_with_mllib_evaluator(spark, small):
    scored = genre_models.fit_random_forest_genres(spark, small)
    labels = sorted({r.label for r in scored.select("label").distinct().collect()} |
                    {r.predicted_label for r in scored.select("predicted_label").distinct().collect()})
    code = F.array(*[F.lit(x) for x in labels])
    numeric = scored.select("split", (F.array_position(code, F.col("label")) - 1).cast("double").alias("y"),
                            (F.array_position(code, F.col("predicted_label")) - 1).cast("double").alias("p"))
    mine = {r.split: r for r in group_metrics(confusion(scored, ("split",)), ("split",)).collect()}
    ev = MulticlassClassificationEvaluator(labelCol="y", predictionCol="p")
    for split in ("train", "test"):
        part = numeric.filter(F.col("split") == split)
        assert ev.setMetricName("weightedPrecision").evaluate(part) == pytest.approx(mine[split].weighted_precision)
        assert ev.setMetricName("weightedRecall").evaluate(part) == pytest.approx(mine[split].weighted_recall)
        assert ev.setMetricName("accuracy").evaluate(part) == pytest.approx(mine[split].accuracy)


def test_comparison_job_reads_tsv_like_parquet(spark, small):
    import os
    import tempfile
    out = tempfile.mkdtemp(prefix="classify-")
    spark.read.parquet(os.path.join(small, "tracks.parquet")).write.csv(f"{out}/tsv", sep="\t", header=True)
    from_tsv = genre_models.classify_genres_job(spark, f"{out}/tsv", f"{out}/a", fmt="tsv")
    from_parquet = genre_models.classify_genres_job(spark, os.path.join(small, "tracks.parquet"), f"{out}/b")
    assert sorted(map(tuple, from_tsv.collect())) == sorted(map(tuple, from_parquet.collect()))


def test_every_row_of_keyless_song_files_counts(spark, small):
    import os
    import tempfile
    from tessitura.operators.tracks import ANALYSED_COLUMNS, keep_positive
    out = tempfile.mkdtemp(prefix="songs-")
    rows = spark.read.parquet(os.path.join(small, "tracks.parquet")).select(*ANALYSED_COLUMNS)
    rows.write.csv(f"{out}/tsv", sep="\t", header=True)
    report = genre_models.classify_genres_job(spark, f"{out}/tsv", f"{out}/a", fmt="tsv", key=None, order=None)
    counts = spark.read.json(f"{out}/a/data_used/song_counts").collect()
    assert keep_positive(rows).count() in {r["count"] for r in counts}
    assert report.count() == 18 and report.first().songs > 0
    with pytest.raises(ValueError, match="loaded_at"):
        genre_models.classify_genres_job(spark, f"{out}/tsv", f"{out}/b", fmt="tsv", key=None)


def test_models_follow_their_tracks(spark, small):
    """The same folder with other tracks gets a new model."""
    import os
    import tempfile
    import time
    import pyarrow.parquet as pq
    tables = tempfile.mkdtemp(prefix="tables-")
    full = pq.read_table(os.path.join(small, "tracks.parquet"))
    pq.write_table(full, f"{tables}/tracks.parquet")
    first = genre_models.trained_model_path(spark, tables, "fit_decision_tree_genres")
    assert genre_models.trained_model_path(spark, tables, "fit_decision_tree_genres") == first
    time.sleep(1.1)
    pq.write_table(full.slice(0, full.num_rows // 2), f"{tables}/tracks.parquet")
    assert genre_models.trained_model_path(spark, tables, "fit_decision_tree_genres") != first
