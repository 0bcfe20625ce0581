"""Modelling jobs: split, feature stages, the four classifiers, model search and scoring.

Cleaned rows use exact lower medians learned over all deduplicated applications.
Feature stages (label indexer, category indexes learned on train rows, assembler)
are fitted once per session and input folder; their output is written to the work
folder and read back, so every later fit starts from stored features instead of
recomputing the cleaning plan. Fitted models are saved there too. Rows whose
features hold NaN are scored, but only naive Bayes learns from them: one NaN would turn
a whole linear model into NaN, and forests refuse it. The log says how many are left out.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import evaluation as ev
from lendscope.operators import features as fx
from lendscope.operators.clean import (APPLICATION_ROW_KEY, ApplicationCleanerModel,
                                       clean_applications, column_medians, drop_duplicates, fill_categories)
from lendscope.operators.models import (DEEP_FOREST, FAMILIES, family_of, fits_at_once, in_bounded_parts, in_full_rounds,
                                        make_classifier, score_batch, score_rows)
from lendscope.operators.reasons import denial_reasons as reasons_of_denials
from lendscope.plans.history import store_name
from lendscope.schema import FEATURE_CATEGORY_COLUMNS
from lendscope.session import scratch_path, unique_table_name
from lendscope.sources import csv_lines
from lendscope.sources.sinks import append_table, create_table, publish_version
from lendscope.sources.tables import read_applications, table_state

log = logging.getLogger(__name__)

ROW_KEY = ["id", "received_at"]
CV_FOLDS = 3

# The model search: four families and their grids, in candidate order.
SEARCH_GRID = [
    ("logistic_regression", [("regParam", [0.01, 0.1]), ("elasticNetParam", [0.0, 0.5])]),
    ("naive_bayes", [("smoothing", [0.1, 1.0])]),
    ("linear_svm", [("regParam", [0.01, 0.1]), ("maxIter", [10, 20])]),
    ("random_forest", [("numTrees", [10, 20]), ("maxDepth", [5, 10])]),
]


@dataclass
class Prepared:
    """Featurised rows (read back from storage) and the fitted preparation stages."""
    rows: DataFrame
    cleaner: ApplicationCleanerModel
    stages: PipelineModel
    stages_path: str
    max_bins: int


@dataclass
class Search:
    leaderboard: DataFrame
    best: PipelineModel
    best_path: str
    scored: DataFrame


_prepared: dict[tuple[str, ...], Prepared] = {}
_searches: dict[tuple[str, ...], Search] = {}
_family_models: dict[tuple[str, ...], tuple[object, str]] = {}
_scoring_pipelines: dict[tuple[str, ...], str] = {}


def _key(spark: SparkSession, root: str) -> tuple[str, ...]:
    return spark.sparkContext.applicationId, os.path.abspath(root), table_state(spark, root, "applications")


def cleaned_rows(spark: SparkSession, root: str,
                 added: dict[str, Column] | None = None) -> tuple[DataFrame, ApplicationCleanerModel]:
    """Deduplicated applications with categories filled and exact lower medians imputed.

    The distinct rows are written once to the work folder and read back: medians,
    category counts and the feature table all read them, and the stored copy saves
    repeating the deduplicating shuffle for each (and cuts the lineage). Columns in `added`
    are made from the raw rows and stored with them.
    """
    path = scratch_path(spark, "distinct_applications")
    distinct = drop_duplicates(read_applications(spark, root), APPLICATION_ROW_KEY).withColumns(added or {})
    distinct.write.parquet(path)
    stored = spark.read.schema(distinct.schema).parquet(path)
    return clean_applications(stored, exact=True, key=None)


def split_rows(spark: SparkSession, root: str) -> tuple[DataFrame, ApplicationCleanerModel]:
    """`cleaned_rows` with each row's side of the split and its fold."""
    return cleaned_rows(spark, root, {"split": fx.split_column("id"),
                                      "fold": fx.fold_column("id", fx.FOLD_SEED, CV_FOLDS)})


def feature_table(featured: DataFrame) -> DataFrame:
    """The columns of featurised rows that are stored for training and scoring.

    Vectors are stored as arrays (the parquet writer takes no vector type) and turned back
    into vectors on read. Spark makes one Java method of all that happens to a row here, and
    the JVM only interprets methods above 8,000 bytes, so split and fold are made earlier.
    """
    return featured.select(*ROW_KEY, "split", "fold", "label", fx.features_as_array(), fx.all_finite().alias("finite"))


def prepare(spark: SparkSession, root: str) -> Prepared:
    """Clean, split, fit feature stages on train rows, and store the featurised rows."""
    key = _key(spark, root)
    if key in _prepared:
        return _prepared[key]
    cleaned, cleaner = split_rows(spark, root)
    indexer, table = fx.fit_category_indexer(cleaned.where(F.col("split") == "train"))
    stages = PipelineModel(stages=[fx.label_indexer(), indexer, fx.feature_assembler()])
    stages_path = scratch_path(spark, "feature_stages")
    stages.write().save(stages_path)
    featured = stages.transform(cleaned)
    path = scratch_path(spark, "features")
    feature_table(featured).write.parquet(path)
    stored = spark.read.parquet(path)
    left_out = stored.where((F.col("split") == "train") & ~F.col("finite")).count()
    if left_out:
        log.warning("%d train rows hold NaN features; only naive Bayes learns from them", left_out)
    rows = stored.select(*ROW_KEY, "split", "fold", fx.as_stored("label", featured),
                         fx.as_features("features", featured), "finite")
    max_bins = max(32, fx.max_label_count(indexer) + 1)
    prepared = Prepared(rows, cleaner, stages, stages_path, max_bins)
    _prepared[key] = prepared
    return prepared


def _train_rows(p: Prepared, finite: bool = True) -> DataFrame:
    train = p.rows.where(F.col("split") == "train")
    return train.where("finite") if finite else train


# ---- feature queries --------------------------------------------------------------

def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Train or test side per distinct application id (cleaning keeps every id)."""
    return fx.train_test_split(read_applications(spark, root), "id")


TRAIN_TEST_SPLIT_SQL = """
SELECT id, CASE WHEN CAST(concat('0x', substr(md5(concat('42:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT)
                     % 10000 < 7000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT id FROM applications)
"""


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Numeric label per cleaned row (cleaning leaves status as it is)."""
    rows = drop_duplicates(read_applications(spark, root), APPLICATION_ROW_KEY)
    return fx.label_indexer().transform(rows.select(*ROW_KEY, "status"))


LABEL_INDEX_SQL = """
SELECT id, received_at, status,
       CASE status WHEN 0 THEN 0.0 WHEN 1 THEN 1.0 ELSE error('bad status') END AS label
FROM (SELECT DISTINCT * FROM applications)
"""


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ranked index of every value of the 19 feature categories, plus unseen."""
    rows = fill_categories(drop_duplicates(read_applications(spark, root), APPLICATION_ROW_KEY),
                           FEATURE_CATEGORY_COLUMNS)
    _, table = fx.fit_category_indexer(rows)
    return fx.category_index_table(table)


_FILLED = "(SELECT " + ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in FEATURE_CATEGORY_COLUMNS) \
          + " FROM (SELECT DISTINCT * FROM applications))"

CATEGORY_INDEX_SQL = "WITH f AS " + _FILLED + """,
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM f GROUP BY {c}"
    for c in FEATURE_CATEGORY_COLUMNS) + """),
r AS (SELECT column_name, value, rows::BIGINT AS rows,
             (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1)::DOUBLE AS index
      FROM c)
SELECT * FROM r
UNION ALL
SELECT column_name, NULL, 0::BIGINT, count(*)::DOUBLE FROM r GROUP BY column_name
"""


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """30-slot feature vector per cleaned row, indexes learned over the same rows."""
    cleaned, _ = cleaned_rows(spark, root)
    indexer, _ = fx.fit_category_indexer(cleaned)
    stages = PipelineModel(stages=[fx.label_indexer(), indexer, fx.feature_assembler()])
    return stages.transform(cleaned).select(*ROW_KEY, fx.features_as_array(), "label")


def _features_sql(train_only: bool) -> str:
    """SQL of the 30-slot vectors: exact lower medians over all cleaned rows, category
    indexes by frequency (ties by value) over all rows or over train rows only, with
    unseen values at the index after the last learned one."""
    from lendscope.schema import NUMERIC_COLUMNS
    med = ("(SELECT quantile_disc({c}, 0.5) FROM d "
           "WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))::DOUBLE")
    cols = [f"coalesce({c}::DOUBLE, {med.format(c=c)}) AS {c}" for c in NUMERIC_COLUMNS]
    cols += [f"coalesce({c}, 'Unknown') AS {c}" for c in FEATURE_CATEGORY_COLUMNS]
    bucket = ("CAST(concat('0x', substr(md5(concat('42:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT)"
              " % 10000")
    ctes = ["d AS (SELECT DISTINCT * FROM applications)",
            f"cl AS (SELECT id, received_at, status, year, {', '.join(cols)}, "
            f"CASE WHEN {bucket} < 7000 THEN 'train' ELSE 'test' END AS split FROM d)"]
    source = "cl WHERE split = 'train'" if train_only else "cl"
    joins, slots = [], ["year::DOUBLE"] + list(NUMERIC_COLUMNS)
    for i, c in enumerate(FEATURE_CATEGORY_COLUMNS):
        ctes.append(f"x{i} AS (SELECT value, (row_number() OVER (ORDER BY n DESC, value) - 1)::DOUBLE AS ix "
                    f"FROM (SELECT {c} AS value, count(*) AS n FROM {source} GROUP BY 1))")
        joins.append(f"LEFT JOIN x{i} ON cl.{c} = x{i}.value")
        slots.append(f"coalesce(x{i}.ix, (SELECT count(*) FROM x{i})::DOUBLE)")
    split = "split, " if train_only else ""
    return ("WITH " + ",\n".join(ctes) + f"\nSELECT id, received_at, {split}[{', '.join(slots)}] AS features, "
            "CASE status WHEN 0 THEN 0.0 WHEN 1 THEN 1.0 END AS label FROM cl " + " ".join(joins))


ASSEMBLE_FEATURES_SQL = _features_sql(train_only=False)
FIT_FEATURE_STAGES_SQL = _features_sql(train_only=True)


def fit_feature_stages(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors per cleaned row, with indexes learned on train rows only."""
    p = prepare(spark, root)
    return p.rows.select(*ROW_KEY, "split", fx.features_as_array(), "label")


# ---- classifiers ------------------------------------------------------------------

def fitted_family(spark: SparkSession, root: str, family: str):
    """The family's model fitted on train rows; saved to the work folder."""
    key = (*_key(spark, root), family)
    if key not in _family_models:
        p = prepare(spark, root)
        train = _train_rows(p, finite=family != "naive_bayes")
        if family == "random_forest":
            train = in_bounded_parts(train, train.count(), ROW_KEY)
        model = make_classifier(family, p.max_bins).fit(train)
        path = scratch_path(spark, f"model_{family}")
        model.write().save(path)
        _family_models[key] = (model, path)
    return _family_models[key][0]


def _family_scores(spark: SparkSession, root: str, family: str) -> DataFrame:
    p = prepare(spark, root)
    rows = p.rows.select(*ROW_KEY, "split", "label", "features")
    return score_rows(fitted_family(spark, root, family), rows)


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    return _family_scores(spark, root, "logistic_regression").select(
        *ROW_KEY, "split", "label", "prediction", "p_denied")


def naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    return _family_scores(spark, root, "naive_bayes").select(
        *ROW_KEY, "split", "label", "prediction", "p_denied")


def linear_svm(spark: SparkSession, root: str) -> DataFrame:
    return _family_scores(spark, root, "linear_svm").select(
        *ROW_KEY, "split", "label", "prediction", "p_denied", F.col("score").alias("margin"))


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _family_scores(spark, root, "random_forest").select(
        *ROW_KEY, "split", "label", "prediction", "p_denied")


def holdout_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit each family on train rows and report holdout metrics on test rows."""
    parts = []
    for family in FAMILIES:
        scored = _family_scores(spark, root, family).where(F.col("split") == "test")
        parts.append(scored.select(F.lit(family).alias("family"),
                                   F.col("label").cast("int").alias("label"),
                                   F.col("prediction").cast("int").alias("predicted")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    metrics = ev.holdout_metrics(ev.confusion_counts(rows, ["family"]), ["family"])
    return metrics.select("family", F.col("rows").alias("test_rows"), "accuracy", "precision_0",
                          "recall_0", "weighted_f1")


# ---- model search -----------------------------------------------------------------

def _candidates(pipeline: Pipeline, max_bins: int) -> list[tuple[str, str, dict]]:
    out = []
    for family, grid in SEARCH_GRID:
        clf = make_classifier(family, max_bins, **(DEEP_FOREST if family == "random_forest" else {}))
        for values in product(*[vals for _, vals in grid]):
            settings = dict(zip([name for name, _ in grid], values))
            pmap = {pipeline.stages: [clf]}
            pmap.update({clf.getParam(k): v for k, v in settings.items()})
            params = ", ".join(f"{k}={v}" for k, v in settings.items())
            out.append((family, params, pmap))
    return out


def search(spark: SparkSession, root: str) -> Search:
    """3-fold cross-validation over the 14 candidates by weighted F1, winner refitted.

    Folds come from a salted hash of the id, so they do not depend on partitioning.
    The leaderboard is written as a table and the refitted winner is saved. Its scores of
    all train and test rows become the table that replaces those of the search before.
    """
    key = _key(spark, root)
    if key in _searches:
        return _searches[key]
    p = prepare(spark, root)
    pipeline = Pipeline(stages=[])
    cands = _candidates(pipeline, p.max_bins)
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="f1")
    train = _train_rows(p).select(*ROW_KEY, "label", "features", "fold")
    rows = train.count()
    train = in_full_rounds(train, rows, ROW_KEY)
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=[c[2] for c in cands],
                        evaluator=evaluator, foldCol="fold", numFolds=CV_FOLDS,
                        parallelism=fits_at_once(rows))
    cvm: CrossValidatorModel = cv.fit(train.select("label", "features", "fold"))
    train.unpersist()
    scores = [(i + 1, fam, params, float(m)) for i, ((fam, params, _), m)
              in enumerate(zip(cands, cvm.avgMetrics))]
    ranked = sorted(scores, key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(ranked)}
    board = spark.createDataFrame(
        [(c, fam, params, m, rank[c]) for c, fam, params, m in scores],
        "candidate int, family string, params string, mean_f1 double, rank int")
    board = create_table(board, unique_table_name("model_leaderboard"))
    best = cvm.bestModel
    best_path = scratch_path(spark, "best_model")
    best.write().save(best_path)
    scored = score_rows(best.stages[-1], p.rows.select(*ROW_KEY, "split", "label", "features")).select(
        *ROW_KEY, "split", "label", "prediction", "p_denied", "score",
        F.lit(family_of(best.stages[-1])).alias("family"), F.lit(ranked[0][0]).alias("candidate"))
    scored_path = scratch_path(spark, "selected_model_scores")
    publish_version(scored, store_name("selected_model_scores", root), scored_path)
    result = Search(board, best, best_path, spark.read.parquet(scored_path))
    _searches[key] = result
    return result


def model_selection_job(spark: SparkSession, root: str) -> DataFrame:
    return search(spark, root).leaderboard


def best_model_score(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned row scored by the refitted winner of the search."""
    return search(spark, root).scored


def selected_model_report(spark: SparkSession, root: str) -> DataFrame:
    """The winner's confusion counts, ROC curve and threshold sweep on test rows.

    A linear SVM scores by margin, so its report has no sweep.
    """
    scored = best_model_score(spark, root).where(F.col("split") == "test")
    svm = scored.where(F.col("family") == "linear_svm").limit(1).count() > 0
    return ev.model_report(scored.select("label", F.col("prediction").alias("predicted"), "score"), sweep=not svm)


def train_test_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, label-1 metrics and both curve areas of the winner, train against test."""
    scored = best_model_score(spark, root).select(
        "split", F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("predicted"), "score")
    counts = ev.class_metrics(ev.confusion_counts(scored, ["split"]), ["split"])
    acc = (F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
    areas = ev.curve_areas(ev.score_curve(scored, ["split"]), ["split"])
    joined = counts.withColumn("accuracy", acc).join(areas, "split")
    names = ["accuracy", "precision", "recall", "f0_5", "f1", "f2", "roc_auc", "pr_auc"]
    long = joined.select("split", F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])))
    return (long.groupBy("metric").pivot("split", ["train", "test"]).agg(F.first("value"))
            .select("metric", "train", "test"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of all 30 slots in a 50-tree forest fitted on all cleaned rows.

    Trees can't learn from NaN, so rows that hold one are left out, and the log says how many.
    """
    cleaned, _ = cleaned_rows(spark, root)
    indexer, _ = fx.fit_category_indexer(cleaned)
    stages = PipelineModel(stages=[fx.label_indexer(), indexer, fx.feature_assembler()])
    path = scratch_path(spark, "importance_features")
    featured = stages.transform(cleaned)
    featured.select(*ROW_KEY, "label", fx.features_as_array(), fx.all_finite().alias("finite")).write.parquet(path)
    max_bins = max(32, fx.max_label_count(indexer) + 1)
    stored = spark.read.parquet(path)
    left_out = stored.where("NOT finite").count()
    if left_out:
        log.warning("%d rows hold NaN features and are left out of the importances", left_out)
    stored = stored.where("finite").select(*ROW_KEY, fx.as_stored("label", featured), fx.as_features("features", featured))
    forest = make_classifier("random_forest", max_bins).fit(in_bounded_parts(stored, stored.count(), ROW_KEY))
    imp = forest.featureImportances.toArray().tolist()
    names = fx.slot_names()
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))
    rank = {slot: r + 1 for r, slot in enumerate(order)}
    return spark.createDataFrame([(i, names[i], float(imp[i]), rank[i]) for i in range(len(names))],
                                 "slot int, name string, importance double, rank int")


# ---- scoring new batches ----------------------------------------------------------

def scoring_pipeline(spark: SparkSession, root: str) -> str:
    """Save cleaner, category indexer, assembler and winning classifier as one pipeline.

    Returns its path; scoring jobs load it from there, the same one throughout a session.
    """
    key = _key(spark, root)
    if key in _scoring_pipelines:
        return _scoring_pipelines[key]
    p, s = prepare(spark, root), search(spark, root)
    indexer, assembler = p.stages.stages[1], p.stages.stages[2]
    model = PipelineModel(stages=[p.cleaner, indexer, assembler, s.best.stages[-1]])
    path = scratch_path(spark, "scoring_pipeline")
    model.write().save(path)
    _scoring_pipelines[key] = path
    return path


def score_new_applications(spark: SparkSession, root: str) -> DataFrame:
    """Score the validated CSV batch with the saved winner and append the decisions.

    The decision table keeps every run's decisions under its run name; the result holds
    those of this run.
    """
    from lendscope.plans.ingest import parsed_export_lines
    model = PipelineModel.load(scoring_pipeline(spark, root))
    decisions = score_batch(model, csv_lines.valid_rows(parsed_export_lines(spark, root)))
    run = unique_table_name("run")
    table = append_table(decisions.withColumn("run", F.lit(run)), store_name("decisions", root),
                         scratch_path(spark, "decisions"))
    return table.where(F.col("run") == run).drop("run")


def typical_values(spark: SparkSession, root: str) -> dict[str, object]:
    """The usual value of each feature's source column over all cleaned applications.

    Numbers have their lower median, categories their most frequent value (ties by code point).
    """
    p = prepare(spark, root)
    year = p.rows.select(fx.features_as_array()).select(F.col("features")[0].alias("year"))
    common = category_index(spark, root).where("index = 0 AND value IS NOT NULL").collect()
    return {**column_medians(year, ["year"], exact=True), **p.cleaner.medians, **{r["column_name"]: r["value"] for r in common}}


def denial_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The applicant's values that raised the saved model's score most, per denied line of the new batch."""
    from lendscope.plans.ingest import parsed_export_lines
    model = PipelineModel.load(scoring_pipeline(spark, root))
    return reasons_of_denials(model, csv_lines.valid_rows(parsed_export_lines(spark, root)), typical_values(spark, root))
