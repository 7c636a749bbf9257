"""Estimators, pipelines and scoring, built from MLlib.

MLlib trains in parallel over the partitions of the training table: trees
aggregate split statistics per partition, the solvers aggregate gradients.
Only labels and model parameters come back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorIndexer
from pyspark.sql import DataFrame

MODEL_SEED = 42


def fit_tree(features: str = "features", label: str = "label_index", seed: int = MODEL_SEED):
    """Multiclass decision tree: gini, depth 5, 32 bins."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity="gini",
                                  maxDepth=5, maxBins=32, seed=seed)


def fit_forest(features: str = "features", label: str = "label_index", seed: int = MODEL_SEED):
    """Random forest of 20 bootstrapped trees, depth 5, automatic feature subsets."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=20, maxDepth=5,
                                  maxBins=32, impurity="gini", featureSubsetStrategy="auto",
                                  bootstrap=True, seed=seed)


def fit_logistic(features: str = "features", label: str = "label_index"):
    """Elastic-net multinomial logistic regression, standardised, with intercept."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=200, regParam=0.3,
                              elasticNetParam=0.2, family="multinomial", standardization=True,
                              fitIntercept=True)


def fit_boosted(features: str = "features", label: str = "label_index", seed: int = MODEL_SEED):
    """Gradient-boosted trees for two classes: 10 rounds, logistic loss, step 0.1, depth 5."""
    return GBTClassifier(featuresCol=features, labelCol=label, maxIter=10, lossType="logistic",
                         stepSize=0.1, maxDepth=5, seed=seed)


def fit_mlp(layers=(4, 5, 4, 3), features: str = "features", label: str = "label"):
    """Multilayer perceptron with the given layer sizes, block size 128, seed 1234, 100 iterations."""
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=list(layers),
                                          blockSize=128, seed=1234, maxIter=100)


def fit_naive_bayes(features: str = "features", label: str = "label"):
    """Multinomial naive Bayes with smoothing 1; feature values must be non-negative."""
    return NaiveBayes(featuresCol=features, labelCol=label, smoothing=1.0, modelType="multinomial")


def indexed_pipeline(classifier, labels: list[str], label: str = "label_text",
                     features: str = "features", feature_indexer=None) -> Pipeline:
    """Label indexer, optional categorical-slot indexer, classifier, label decoder.

    ``labels`` fixes the label order (most frequent first), so the index does
    not depend on which rows happen to be in the training split. For the same
    reason categorical slots are indexed by an already fitted ``feature_indexer``.
    """
    stages = [StringIndexerModel.from_labels(labels, inputCol=label, outputCol="label_index")]
    feature_col = features
    if feature_indexer is not None:
        stages.append(feature_indexer)
        feature_col = feature_indexer.getOutputCol()
    classifier = classifier.setFeaturesCol(feature_col).setLabelCol("label_index")
    stages += [classifier, IndexToString(inputCol="prediction", outputCol="predicted_text",
                                         labels=labels)]
    return Pipeline(stages=stages)


def fit_indexed_features(df: DataFrame, features: str = "features", max_categories: int = 4):
    """Fit only the categorical-slot indexer, for example over all rows before a split."""
    return VectorIndexer(inputCol=features, outputCol="indexed_features",
                         maxCategories=max_categories).fit(df)


def side_by_side(jobs: Sequence[Callable], at_once: int = 4) -> list:
    """Results of independent jobs, such as fits, a few of which run at the same time to keep the cluster busy."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda job: job(), jobs))


def save_model(model: PipelineModel, folder: str) -> str:
    """Save a fitted pipeline as a new version below ``folder``; returns its path."""
    from tessitura.sources.sinks import new_stamp, record_version
    path = f"{folder.rstrip('/')}/v={new_stamp()}"
    model.write().save(path)
    record_version(model_spark(), folder, path.rsplit("/", 1)[1])
    return path


def model_spark():
    """The active session (used to record model versions)."""
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


def scoring_stages(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its label indexer, for rows whose label is unknown."""
    return PipelineModel(stages=model.stages[1:])
