"""Genre classifiers: train on the 70% hash split of the 43-feature table, score both splits.

The training table is featurised once and written; the three classifiers of
the comparison job share it and its split. Labels are indexed by genre
frequency over all valid labelled tracks, before any row is dropped for
undefined features, so every model sees the same label order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.operators.counts import count_by
from tessitura.operators.features import SCALAR_SLOTS
from tessitura.operators.features import song_features as build_features
from tessitura.operators.metrics import confusion, metric_report
from tessitura.operators.models import (fit_boosted, fit_forest, fit_logistic, fit_tree, indexed_pipeline,
                                        save_model, scoring_stages, side_by_side)
from tessitura.operators.tracks import (ANALYSED_COLUMNS, VALIDITY_COLUMNS, drop_unlabelled, keep_positive,
                                        with_genre)
from tessitura.plans.common import read_tracks, songs_of, valid_with_genre_of
from tessitura.plans.features import (drop_report, flag_features, label_index, labels_in_order, split_of,
                                      write_training_table)
from tessitura.plans.genres import run_summary
from tessitura.session import job_folder, materialize
from tessitura.sources.sinks import fingerprint, latest_snapshot, replace_output, write_json, write_snapshot
from tessitura.sources.tables import LIST_COLUMNS, read_table, table_path

MODELS = {"DecisionTree": fit_tree, "RandomForest": fit_forest, "Regression": fit_logistic}


def training_data(spark: SparkSession, table: str) -> tuple[DataFrame, list[str]]:
    """Defined rows of a written training table (split, label, vector) and the label order.

    The written table holds every valid labelled track, before the drop for
    undefined features, so the label index counts genres over it.
    """
    _, split = split_of()
    rows = spark.read.parquet(table)
    labels = labels_in_order(label_index(count_by(rows, "genre")))
    data = rows.filter("defined").select(
        "track_id", split.alias("split"), F.col("genre").alias("label"),
        array_to_vector("features").alias("vector"))
    return data, labels


def model_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a fit job keeps its models and predictions for the tables' present tracks."""
    return job_folder(spark, name, tables_dir, fingerprint(spark, table_path(tables_dir, "tracks")))


def _fit_and_score(spark: SparkSession, tables_dir: str, name: str, estimator) -> DataFrame:
    folder = model_folder(spark, tables_dir, name)
    data, labels = training_data(spark, write_training_table(spark, tables_dir))
    model = indexed_pipeline(estimator, labels, label="label", features="vector") \
        .fit(data.filter(F.col("split") == "train"))
    save_model(model, f"{folder}/model")
    scored = model.transform(data).select("track_id", "split", "label",
                                          F.col("predicted_text").alias("predicted_label"))
    path = write_snapshot(scored, f"{folder}/predictions", partition_by=("split",))
    return spark.read.parquet(path).select("track_id", "split", "label", "predicted_label")


def fit_decision_tree_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the genre decision tree on the training split and predict every track of both splits; the model is kept."""
    return _fit_and_score(spark, tables_dir, "fit_decision_tree_genres", fit_tree())


def fit_random_forest_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the genre random forest on the training split and predict every track of both splits; the model is kept."""
    return _fit_and_score(spark, tables_dir, "fit_random_forest_genres", fit_forest())


def fit_logistic_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the elastic-net multinomial logistic regression and predict every track of both splits."""
    return _fit_and_score(spark, tables_dir, "fit_logistic_genres", fit_logistic())


def fit_boosted_electronic(spark: SparkSession, tables_dir: str, genre: str = "Electronic") -> DataFrame:
    """Boosted trees separating one genre from all others (label 1 for that genre)."""
    data = (training_data(spark, write_training_table(spark, tables_dir))[0]
            .withColumn("label", (F.col("label") == genre).cast("double")))
    model = fit_boosted(features="vector", label="label").fit(data.filter(F.col("split") == "train"))
    return model.transform(data).select("track_id", "split", "label", F.col("prediction").alias("predicted"))


def trained_model_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of the newest model that a fit job saved for the tables' present tracks, fitting it first if there is none."""
    folder = f"{model_folder(spark, tables_dir, name)}/model"
    if latest_snapshot(spark, folder) is None:
        {"fit_decision_tree_genres": fit_decision_tree_genres,
         "fit_random_forest_genres": fit_random_forest_genres}[name](spark, tables_dir)
    return latest_snapshot(spark, folder)


def trained_model(spark: SparkSession, tables_dir: str, name: str) -> PipelineModel:
    """The model at ``trained_model_path``."""
    return PipelineModel.load(trained_model_path(spark, tables_dir, name))


def unlabelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track, first term and defined features of the valid tracks whose terms map to no genre."""
    raw = read_table(spark, tables_dir, "tracks")
    targets = valid_with_genre_of(raw, *SCALAR_SLOTS, *LIST_COLUMNS).filter(F.col("genre").isNull())
    return flag_features(build_features(targets, keep=("track_id", "term"))).filter("defined")


def predict_unlabelled_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest a genre for valid tracks whose terms map to none, with the trained forest."""
    feats = unlabelled_features(spark, tables_dir)
    model = scoring_stages(trained_model(spark, tables_dir, "fit_random_forest_genres"))
    scored = model.transform(feats.withColumn("vector", array_to_vector("features")))
    out = scored.select("track_id", "term", F.col("predicted_text").alias("predicted_genre"))
    path = write_snapshot(out, f"{job_folder(spark, 'predict_unlabelled_genres', tables_dir)}/suggestions")
    return spark.read.parquet(path)


def classify_genres_job(spark: SparkSession, tracks: str | list[str], out_dir: str, fmt: str = "parquet",
                        key: str | None = "track_id", order: str | None = "loaded_at") -> DataFrame:
    """The genre comparison job over track files (path, folder or glob).

    ``key`` and ``order`` name the columns that identify a song and tell its
    newest row; files without them take None (see ``songs_of``).

    Writes below ``out_dir``: genre counts and before/after label counts, the
    feature drop report, predicted and true labels per model and split, and
    the metric report. Every output replaces that of an earlier run, also
    after a stop. Returns the 18-row metric report, with the
    number of ``songs`` used.
    """
    raw = read_tracks(spark, tracks, fmt, [*dict.fromkeys([*ANALYSED_COLUMNS, *filter(None, (key, order))])])
    valid = with_genre(keep_positive(songs_of(raw, key, order, "artist_terms", *VALIDITY_COLUMNS)))
    summary = materialize(run_summary(valid))
    write_json(summary.filter(F.col("name").startswith("genre:")).orderBy(F.desc("count"), "name"),
               f"{out_dir}/data_used/genre_counts")
    write_json(summary.filter(~F.col("name").startswith("genre:")), f"{out_dir}/data_used/song_counts")
    labelled = drop_unlabelled(with_genre(keep_positive(songs_of(raw, key, order, *ANALYSED_COLUMNS))))
    table = write_snapshot(flag_features(build_features(labelled)), f"{out_dir}/training_table")
    drops = materialize(drop_report(spark.read.parquet(table)))
    write_json(drops, f"{out_dir}/data_used/feature_drops")
    data, labels = training_data(spark, table)
    train, parts = data.filter(F.col("split") == "train"), []
    pipelines = [indexed_pipeline(make(), labels, label="label", features="vector") for make in MODELS.values()]
    for name, model in zip(MODELS, side_by_side([lambda p=p: p.fit(train) for p in pipelines])):
        save_model(model, f"{out_dir}/{name}/model")
        scored = model.transform(data).select(F.lit(name).alias("model"), "track_id", "split", "label",
                                              F.col("predicted_text").alias("predicted_label"))
        path = replace_output(scored, f"{out_dir}/{name}/predictions", partition_by=("split",))
        parts.append(spark.read.parquet(path).select("model", "track_id", "split", "label", "predicted_label"))
    scored = reduce(DataFrame.unionByName, parts)
    report = materialize(metric_report(confusion(scored, ("model", "split")), ("model", "split")))
    for name in MODELS:
        write_json(report.filter(F.col("model") == name), f"{out_dir}/{name}/results")
    return report.withColumn("songs", F.lit(drops.first().n_kept).cast("long")).orderBy("model", "split", "metric")


def classify_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison job over the tracks table, with outputs below the job folder."""
    return classify_genres_job(spark, table_path(tables_dir, "tracks"),
                               job_folder(spark, "classify_genres", tables_dir)).drop("songs")

