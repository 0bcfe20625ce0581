"""Drift, retraining, backtest and ablation jobs, and Gaussian Bayes with gaps."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lendscope.operators.drift import feature_drift
from lendscope.operators.evaluation import model_report
from lendscope.operators.gaussian_bayes import GaussianBayes, GaussianBayesModel
from lendscope.plans import modeling
from lendscope.session import scratch_path


def _index(old: dict, new: dict) -> float:
    """Stability index of two group counts, by hand."""
    total = 0.0
    for g in set(old) | set(new):
        p = max(1e-4, new.get(g, 0) / sum(new.values()))
        q = max(1e-4, old.get(g, 0) / sum(old.values()))
        total += (p - q) * math.log(p / q)
    return total


def test_feature_drift_matches_counts_by_hand(spark):
    nan = float("nan")
    schema = "x double, c string"
    baseline = spark.createDataFrame([(float(i), "a" if i % 2 else "b") for i in range(1, 21)] + [(nan, None)], schema)
    batch = spark.createDataFrame([(1.0, "a"), (2.0, "new"), (2.5, "a "), (99.0, None), (None, "b")], schema)
    rows = {r.feature: r for r in feature_drift(baseline, batch, ["x"], ["c"]).collect()}
    # Deciles of 1..20 are 2, 4 .. 18: two values per group.
    old = {g: 2 for g in range(10)} | {None: 1}
    assert rows["x"].psi == pytest.approx(_index(old, {0: 2, 1: 1, 9: 1, None: 1}))
    assert rows["x"].unseen_rows is None and rows["x"].batch_missing == pytest.approx(0.2)
    assert rows["c"].psi == pytest.approx(_index({"a": 10, "b": 10, None: 1}, {"a": 1, "new": 1, "a ": 1, None: 1, "b": 1}))
    assert rows["c"].unseen_rows == 2 and rows["c"].baseline_missing == pytest.approx(1 / 21)
    same = feature_drift(baseline, baseline, ["x"], ["c"]).collect()
    assert [r.psi for r in same] == [0.0, 0.0]
    assert feature_drift(baseline, batch.limit(0), ["x"], ["c"]).count() == 2


def test_feature_drift_computes_its_baseline_once(spark):
    rows = spark.createDataFrame([(i, float(i), "a" if i % 2 else None) for i in range(40)], "id long, x double, c string")
    computed = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            computed.add(part.num_rows)
            yield part

    baseline = rows.mapInArrow(counted, rows.schema)
    found = {r.feature: r for r in feature_drift(baseline, rows.where("x < 10"), ["x"], ["c"]).collect()}
    assert computed.value == 40
    assert found["x"].psi > 1 and found["c"].psi == 0 and found["c"].baseline_missing == 0.5


def test_feature_names_are_not_shuffled_with_the_counts(spark):
    rows = spark.createDataFrame([(1.0, "a"), (2.0, None)], "x double, c string")
    plan = feature_drift(rows, rows, ["x"], ["c"])._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("feature" in line for line in shuffled)


def test_gaussian_bayes_leaves_nan_out_of_its_slot_only(spark):
    rows = [(0.0, [1.0, 10.0]), (0.0, [3.0, float("nan")]), (0.0, [2.0, 14.0]), (1.0, [8.0, 20.0]), (1.0, [6.0, 26.0])]
    df = spark.createDataFrame(rows, "label double, x array<double>").select("label", array_to_vector("x").alias("features"))
    model = GaussianBayes().fit(df)
    path = scratch_path(spark, "bayes")
    model.write().save(path)
    got = GaussianBayesModel.load(path).transform(df).collect()
    extra = 1e-9 * 38.75  # the largest population variance of a slot, 20 wide

    def density(x, mean, variance):
        return -0.5 * math.log(2 * math.pi * (variance + extra)) - (x - mean) ** 2 / (2 * (variance + extra))

    first = math.log(3 / 5) + density(1.0, 2.0, 2 / 3) + density(10.0, 12.0, 4.0)
    assert got[0].rawPrediction[0] == pytest.approx(first, abs=1e-6)
    assert [r.prediction for r in got] == [0.0, 0.0, 0.0, 1.0, 1.0]
    assert math.isnan(got[1].probability[1])


def test_report_counts_every_row_at_each_cutoff(spark):
    rows = spark.createDataFrame([(1, 1, 0.9), (0, 1, 0.7), (1, 0, 0.3), (0, 0, 0.1), (1, 0, float("nan"))],
                                 "label int, predicted int, score double")
    report = {(r.part, r.cutoff): r for r in model_report(rows).collect()}
    assert len(report) == 1 + 4 + 9
    assert all((r.tp + r.fn, r.fp + r.tn) == (3, 2) for r in report.values())
    assert report["sweep", 0.7].fp == 1 and report["roc", 0.1].tp == 2
    assert model_report(rows, sweep=False).count() == 5


def test_selected_model_report_agrees_with_areas(spark, small):
    report = modeling.selected_model_report(spark, small).where("part = 'roc'").orderBy(F.desc("cutoff")).collect()
    area, x, y = 0.0, 0.0, 0.0
    for r in report:
        area, x, y = area + (r.fpr - x) * (r.recall + y) / 2, r.fpr, r.recall
    summary = {r.metric: r.test for r in modeling.train_test_report(spark, small).collect()}
    assert area == pytest.approx(summary["roc_auc"])


def test_forests_keep_category_slots(spark, small):
    attributes = modeling.prepare(spark, small).rows.schema["features"].metadata["ml_attr"]["attrs"]
    assert len(attributes["nominal"]) == 19
