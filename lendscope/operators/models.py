"""The four classifier families and a uniform scoring output.

Every family is a `pyspark.ml` estimator. `score_rows` turns a fitted model's
output into the same columns for all of them: prediction, p_denied (probability of
label 1, null for the SVM) and a score (p_denied, or the SVM margin), with the
prediction derived from those numbers so that it is consistent with them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (LinearSVC, LinearSVCModel, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.gaussian_bayes import GaussianBayes, GaussianBayesModel

FOREST_SEED = 42
# Training rows of all fits that run side by side. A forest keeps about 0.4 KB of memory a row;
# beyond what executors hold, each of its passes would read rows back from disk.
ROWS_IN_TRAINING = 16_000_000
MOST_FITS = 4
# A task of a forest of 50 trees holds about 0.5 KB for each of its rows.
ROWS_PER_TASK = 1_000_000
# Deep trees remember each row's node, rather than walk down from the root at every level.
DEEP_FOREST = {"cacheNodeIds": True, "checkpointInterval": -1}
FAMILIES = ["logistic_regression", "naive_bayes", "linear_svm", "random_forest"]


def make_classifier(family: str, max_bins: int = 32, **params):
    """A classifier of the family with the settings used throughout this library."""
    common = {"featuresCol": "features", "labelCol": "label"}
    if family == "logistic_regression":
        clf = LogisticRegression(maxIter=10, family="multinomial", regParam=0.0, **common)
    elif family == "naive_bayes":
        clf = GaussianBayes(**common)
    elif family == "linear_svm":
        clf = LinearSVC(**common)
    elif family == "random_forest":
        clf = RandomForestClassifier(numTrees=50, seed=FOREST_SEED, maxBins=max_bins, **common)
    else:
        raise ValueError(f"unknown family {family}")
    if params:
        clf = clf.copy({clf.getParam(k): v for k, v in params.items()})
    return clf


def fits_at_once(train_rows: int) -> int:
    """How many models may train on so many rows each at the same time.

    Small fits leave executors idle between steps; large ones fill them alone.
    """
    return max(1, min(MOST_FITS, ROWS_IN_TRAINING // max(1, train_rows)))


def in_bounded_parts(train: DataFrame, rows: int, key: list[str], most: int = ROWS_PER_TASK) -> DataFrame:
    """`train`, of so many rows, dealt out by `key` if its partitions would hold more than `most` rows.

    Stored features take little space, so a partition read by size can hold millions of rows.
    """
    parts = -(-rows // most)
    return train.repartition(parts, *key) if parts > train.rdd.getNumPartitions() else train


def in_full_rounds(train: DataFrame, rows: int, key: list[str], most: int = ROWS_PER_TASK) -> DataFrame:
    """`train`, of so many rows, dealt out by `key` so that all cores have equal work, if it has more than `most` rows.

    Partitions read by size differ in rows, and are often a few more than there are cores: each
    pass of a fit then waits for those few while most cores are idle. The rows are dealt out once
    and kept on disk, which leaves the memory to the fits. Unpersist them afterwards.
    """
    if rows <= most:
        return train
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(cores * -(-rows // (cores * most)), *key).persist(StorageLevel.DISK_ONLY)


def family_of(model: Model) -> str:
    name = type(model).__name__
    return {"LogisticRegressionModel": "logistic_regression", "GaussianBayesModel": "naive_bayes",
            "LinearSVCModel": "linear_svm",
            "RandomForestClassificationModel": "random_forest"}[name]


def score_rows(model: Model, rows: DataFrame) -> DataFrame:
    """Apply a fitted classifier; add prediction, p_denied and score.

    * SVM: score is the margin, prediction is 1.0 exactly when margin > 0.
    * Naive Bayes: prediction is the class with the higher log score (tie: 0.0).
    * Others: prediction is 1.0 exactly when p_denied > 0.5.

    A row with a NaN feature gets a NaN probability or margin; Spark orders NaN above
    every number, so the comparisons exclude NaN explicitly and such rows are
    predicted 0.0 by every family.
    """
    out = model.transform(rows)
    raw = vector_to_array("rawPrediction")
    keep = [c for c in rows.columns]
    if isinstance(model, LinearSVCModel):
        margin = raw[1]
        return out.select(*keep, F.when((margin > 0) & ~F.isnan(margin), 1.0).otherwise(0.0)
                          .alias("prediction"),
                          F.lit(None).cast("double").alias("p_denied"), margin.alias("score"))
    p1 = vector_to_array("probability")[1]
    if isinstance(model, GaussianBayesModel):
        pred = F.when((raw[1] > raw[0]) & ~F.isnan(raw[1]) & ~F.isnan(raw[0]), 1.0).otherwise(0.0)
    else:
        pred = F.when((p1 > 0.5) & ~F.isnan(p1), 1.0).otherwise(0.0)
    return out.select(*keep, pred.alias("prediction"), p1.alias("p_denied"), p1.alias("score"))


def score_batch(model: PipelineModel, batch: DataFrame) -> DataFrame:
    """Decisions for validated batch rows with a saved scoring pipeline.

    The pipeline's last stage is the classifier; the earlier stages clean and
    featurise the rows. Returns file_name, line_no, id, prediction and p_denied.
    """
    classifier = model.stages[-1]
    prepared = PipelineModel(stages=model.stages[:-1]).transform(batch)
    scored = score_rows(classifier, prepared)
    return scored.select("file_name", "line_no", "id", "prediction", "p_denied")
