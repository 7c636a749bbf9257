"""Studies of the genre models: choosing the forest's size, probabilities to rely on, and the tree's rules in words."""

from __future__ import annotations

from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.functions.hashing import hash_bucket
from tessitura.operators.features import CHANNELS, DIFF_SLOTS, LENGTH_SLOTS, SCALAR_SLOTS
from tessitura.operators.models import fit_forest, indexed_pipeline, save_model, scoring_stages, side_by_side
from tessitura.plans.features import write_training_table
from tessitura.plans.genre_models import model_folder, trained_model, training_data, unlabelled_features
from tessitura.session import job_folder, saved
from tessitura.sources.sinks import replace_output

CANDIDATES = tuple(product((5, 10), (20, 50)))  # depth and number of trees, the cheaper ones first
FOLDS = 3
FOLD_SEED = 3
CALIBRATION_SEED = 5
CALIBRATION_PERCENT = 25

FEATURE_NAMES = (*SCALAR_SLOTS, *[f"mean difference of {c}" for c in DIFF_SLOTS], *[f"number of {c}" for c in LENGTH_SLOTS],
                 *[f"timbre drift {c}" for c in range(CHANNELS)], *[f"pitch mean {c}" for c in range(CHANNELS)])


def _accuracy(model: PipelineModel, rows: DataFrame) -> float | None:
    """Share of rows whose label the model predicts; None without rows."""
    return model.transform(rows).agg(F.avg((F.col("label") == F.col("predicted_text")).cast("double"))).first()[0]


def choose_forest(data: DataFrame, labels: list[str], candidates=CANDIDATES, folds: int = FOLDS) -> tuple[PipelineModel, list[tuple]]:
    """The forest with the best mean accuracy over the folds of the train rows, trained again on all of them.

    ``data`` has ``track_id``, ``split``, ``label`` and ``vector``. Also returns for each candidate its depth, trees, accuracy over
    the folds, whether it was chosen, and then the accuracy on the test rows. Of equal candidates the first wins.
    """
    train = data.filter(F.col("split") == "train").withColumn("fold", hash_bucket("track_id", FOLD_SEED) % folds)

    def fit(depth: int, trees: int, rows: DataFrame) -> PipelineModel:
        return indexed_pipeline(fit_forest().setMaxDepth(depth).setNumTrees(trees), labels, label="label", features="vector").fit(rows)

    def judge(depth: int, trees: int, fold: int) -> float | None:
        held_out = train.filter(F.col("fold") == fold)
        return None if held_out.isEmpty() else _accuracy(fit(depth, trees, train.filter(F.col("fold") != fold)), held_out)

    runs = [(d, t, f) for d, t in candidates for f in range(folds)]
    found = dict(zip(runs, side_by_side([lambda r=r: judge(*r) for r in runs])))
    means = []
    for depth, trees in candidates:
        known = [a for f in range(folds) if (a := found[depth, trees, f]) is not None]
        means.append(sum(known) / len(known) if known else 0.0)
    best = means.index(max(means))
    model = fit(*candidates[best], train)
    tested = _accuracy(model, data.filter(F.col("split") == "test"))
    return model, [(*c, m, i == best, tested if i == best else None) for i, (c, m) in enumerate(zip(candidates, means))]


def tune_genre_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the forest's depth and number of trees by cross-validation; the chosen model is kept."""
    data, labels = training_data(spark, write_training_table(spark, tables_dir))
    model, report = choose_forest(saved(data, "labelled-vectors"), labels)
    save_model(model, f"{model_folder(spark, tables_dir, 'tune_genre_forest')}/model")
    return spark.createDataFrame(report, "max_depth int, num_trees int, cv_accuracy double, chosen boolean, test_accuracy double")


def calibrated_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre and the chance that it is right, for test tracks and for valid tracks whose terms map to no genre.

    The forest learns from three quarters of the train tracks. How often it is right at each score is learned from
    the others, which it hasn't seen. Both models are kept.
    """
    data, labels = training_data(spark, write_training_table(spark, tables_dir))
    data = saved(data, "labelled-vectors")
    train, held_back = data.filter(F.col("split") == "train"), hash_bucket("track_id", CALIBRATION_SEED) < CALIBRATION_PERCENT
    forest = indexed_pipeline(fit_forest(), labels, label="label", features="vector").fit(train.filter(~held_back))

    def scored(rows: DataFrame) -> DataFrame:
        return scoring_stages(forest).transform(rows).select(
            "track_id", "label", F.col("predicted_text").alias("predicted_genre"), F.array_max(vector_to_array("probability")).alias("score"))

    seen = saved(scored(train.filter(held_back)).withColumn("right", (F.col("label") == F.col("predicted_genre")).cast("double")), "calibration")
    targets = unlabelled_features(spark, tables_dir).select("track_id", F.lit(None).cast("string").alias("label"), array_to_vector("features").alias("vector"))
    found = scored(data.filter(F.col("split") == "test").select("track_id", "label", "vector").unionByName(targets))
    folder = model_folder(spark, tables_dir, "calibrated_genres")
    save_model(forest, f"{folder}/forest")
    if seen.isEmpty():
        return found.withColumnRenamed("score", "probability")
    curve = IsotonicRegression(featuresCol="score", labelCol="right", predictionCol="probability").fit(seen)
    save_model(PipelineModel([curve]), f"{folder}/calibration")
    return curve.transform(found).drop("score")


def tree_leaves(tree: DecisionTreeClassificationModel) -> list[tuple[int, list[tuple[int, bool, float]], int]]:
    """Each leaf of a fitted tree, from left to right: number, conditions (slot, above, limit) and predicted class."""
    leaves, open_nodes = [], [(tree._call_java("rootNode"), [])]
    while open_nodes:
        node, path = open_nodes.pop()
        if node.subtreeDepth() == 0:
            leaves.append((len(leaves), path, int(node.prediction())))
        else:
            slot, limit = node.split().featureIndex(), node.split().threshold()
            open_nodes += [(node.rightChild(), [*path, (slot, True, limit)]), (node.leftChild(), [*path, (slot, False, limit)])]
    return leaves


def rule_text(rules: DataFrame) -> DataFrame:
    """One line of text for each leaf, with the features' names."""
    names = F.array(*map(F.lit, FEATURE_NAMES))
    parts = F.transform("conditions", lambda c: F.concat(F.get(names, c.slot), F.when(c.above, " > ").otherwise(" <= "), c.limit.cast("string")))
    text = F.when(F.size("conditions") > 0, F.concat(F.lit("if "), F.array_join(parts, " and "), F.lit(" then "))).otherwise("always ")
    right = F.format_string("%s (right for %d of %d train and %d of %d test tracks)", "genre", "train_right", "train_tracks", "test_right", "test_tracks")
    return rules.orderBy("leaf").select(F.concat(text, right).alias("value"))


def genre_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conditions that lead to each leaf of the genre tree, its genre and how often that is right; also written as text."""
    model = trained_model(spark, tables_dir, "fit_decision_tree_genres")
    data, _ = training_data(spark, write_training_table(spark, tables_dir))
    tree = next(s for s in model.stages if isinstance(s, DecisionTreeClassificationModel))
    labels = model.stages[-1].getLabels()
    rules = spark.createDataFrame([(leaf, path, labels[c]) for leaf, path, c in tree_leaves(tree)],
                                  "leaf int, conditions array<struct<slot:int,above:boolean,limit:double>>, genre string")
    reached = tree.copy({tree.getParam("leafCol"): "leaf"}).transform(data).select(F.col("leaf").cast("int").alias("leaf"), "split", "label")
    right = reached.join(F.broadcast(rules.select("leaf", "genre")), "leaf")  # one row for each leaf, at most 32
    counts = right.groupBy("leaf").agg(*[F.count_if((F.col("split") == s) & (F.lit(n == "tracks") | (F.col("label") == F.col("genre")))).alias(f"{s}_{n}")
                                         for s in ("train", "test") for n in ("tracks", "right")])
    found = saved(rules.join(counts, "leaf", "left").na.fill(0), "tree-rules")
    replace_output(rule_text(found), f"{job_folder(spark, 'genre_tree_rules', tables_dir)}/rules", fmt="text", single_file=True)
    return found
