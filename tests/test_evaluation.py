"""Evaluation metrics on a ten-row scored table whose answers can be checked by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lendscope.operators import evaluation as ev

LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.95, 0.8, 0.7, 0.7, 0.6, 0.4, 0.3, 0.2, 0.1, 0.05]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", lbl, s) for lbl, s in zip(LABELS, SCORES)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    return ev.with_prediction(df)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_confusion_cells_are_not_transposed(scored):
    counts = one(ev.confusion_counts(scored, ["g"]))
    assert (counts.tn, counts.fp, counts.fn, counts.tp) == (4, 2, 1, 3)
    cells = {(r.actual, r.predicted): r.rows for r in ev.confusion_matrix(
        ev.confusion_counts(scored, ["g"]), ["g"]).collect()}
    assert cells == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3}


def test_holdout_metrics_label_zero_and_weighted_f1(scored):
    m = one(ev.holdout_metrics(ev.confusion_counts(scored, ["g"]), ["g"]))
    assert m.accuracy == pytest.approx(0.7)
    assert m.precision_0 == pytest.approx(0.8)
    assert m.recall_0 == pytest.approx(4 / 6)
    assert m.weighted_f1 == pytest.approx(0.703030, abs=1e-6)


def test_class_metrics_label_one(scored):
    m = one(ev.class_metrics(ev.confusion_counts(scored, ["g"]), ["g"]))
    assert (m.precision, m.recall) == (pytest.approx(0.6), pytest.approx(0.75))
    assert m.f0_5 == pytest.approx(0.625)
    assert m.f1 == pytest.approx(2 / 3)
    assert m.f2 == pytest.approx(0.714286, abs=1e-6)


def test_threshold_sweep_counts_and_monotone_recall(scored):
    rows = sorted(ev.threshold_sweep(scored, ["g"]).collect(), key=lambda r: r.threshold)
    assert [r.threshold for r in rows] == [k / 10 for k in range(1, 10)]
    assert [(r.tp, r.fp) for r in rows] == [(4, 5), (4, 4), (4, 3), (3, 3), (3, 2), (3, 2),
                                            (3, 1), (2, 0), (1, 0)]
    recalls = [r.recall for r in rows]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    assert len({r.tp + r.fn for r in rows}) == 1


def test_flags_meet_exact_decimal_cutoffs(spark):
    df = spark.createDataFrame([(0.7,), (1.0,), (0.3,), (0.69999,)], "score double")
    rows = {r.score: r for r in ev.threshold_flags(df).collect()}
    assert rows[0.7].flag_7 == 1.0 and rows[0.7].flag_8 == 0.0
    assert rows[1.0].flag_10 == 1.0
    assert rows[0.3].flag_3 == 1.0
    assert rows[0.69999].flag_7 == 0.0
    for r in rows.values():
        flags = [r[f"flag_{k}"] for k in range(1, 11)]
        assert all(a >= b for a, b in zip(flags, flags[1:]))


def test_curve_areas_match_hand_values_and_mllib(spark, scored):
    areas = one(ev.curve_areas(ev.score_curve(scored, ["g"]), ["g"]))
    assert areas.roc_auc == pytest.approx(0.854167, abs=1e-6)
    assert areas.pr_auc == pytest.approx(0.852679, abs=1e-6)
    vec = scored.select(F.col("label").cast("double").alias("label"),
                        array_to_vector(F.array(1 - F.col("score"), F.col("score"))).alias("raw"))
    for metric, value in (("areaUnderROC", areas.roc_auc), ("areaUnderPR", areas.pr_auc)):
        mllib = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                              metricName=metric, numBins=0).evaluate(vec)
        assert value == pytest.approx(mllib, abs=1e-9)


def test_curve_buckets_do_not_change_results(scored):
    few = ev.curve_areas(ev.score_curve(scored, ["g"], buckets=2), ["g"]).first()
    many = ev.curve_areas(ev.score_curve(scored, ["g"], buckets=1024), ["g"]).first()
    assert few.roc_auc == pytest.approx(many.roc_auc) and few.pr_auc == pytest.approx(many.pr_auc)
    curve = sorted(ev.roc_curve(ev.score_curve(scored, ["g"], buckets=3), ["g"]).collect(),
                   key=lambda r: -r.score)
    assert [r.tp for r in curve] == [1, 2, 3, 3, 3, 4, 4, 4, 4]
    assert curve[-1].fpr == 1.0 and curve[-1].tpr == 1.0


def test_single_class_gives_null_areas(spark):
    df = spark.createDataFrame([("m", 1, 0.2), ("m", 1, 0.9)], "g string, label int, score double")
    areas = ev.curve_areas(ev.score_curve(df, ["g"]), ["g"]).first()
    assert areas.roc_auc is None and areas.pr_auc is None


def test_weighted_f1_matches_spark_evaluator(scored):
    df = scored.select(F.col("label").cast("double").alias("label"),
                       F.col("predicted").cast("double").alias("prediction"))
    spark_f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    ours = one(ev.holdout_metrics(ev.confusion_counts(scored, ["g"]), ["g"])).weighted_f1
    assert ours == pytest.approx(spark_f1)


def test_latest_per_key_prefers_later_then_larger_id(spark):
    df = spark.createDataFrame(
        [(1, "v", 0.2, 10, 5, 1), (1, "v", 0.9, 10, 6, 0), (1, "v", 0.4, 9, 7, 1),
         (1, "v", None, 11, 8, 1), (2, "v", 0.5, 1, 1, None)],
        "application_id long, model_version string, score double, t long, score_id long, "
        "actual_status int").withColumn("scored_at", F.timestamp_seconds("t"))
    rows = ev.evaluation_rows(df).collect()
    assert len(rows) == 1 and rows[0].score == 0.9 and not math.isnan(rows[0].score)
