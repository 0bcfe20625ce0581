"""Model jobs: laws every family must satisfy, and naive Bayes recomputed by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.plans import modeling


@pytest.fixture(scope="module")
def prepared(spark, medium):
    return modeling.prepare(spark, medium)


def _majority(rows):
    labels = [r.label for r in rows]
    return max(labels.count(0.0), labels.count(1.0)) / len(labels)


@pytest.mark.parametrize("family", ["logistic_regression", "naive_bayes", "linear_svm",
                                    "random_forest"])
def test_family_laws(spark, medium, prepared, family):
    rows = getattr(modeling, family)(spark, medium).collect()
    assert len(rows) == prepared.rows.count()
    test = [r for r in rows if r.split == "test"]
    accuracy = sum(r.prediction == r.label for r in test) / len(test)
    assert accuracy >= _majority(test) - 0.01
    assert {r.prediction for r in rows} <= {0.0, 1.0}
    if family == "linear_svm":
        assert all(r.p_denied is None for r in rows)
        assert all((r.margin > 0) == (r.prediction == 1.0) for r in rows)
    elif family != "naive_bayes":
        assert all((r.p_denied > 0.5) == (r.prediction == 1.0) for r in rows)


def test_naive_bayes_matches_direct_computation(spark, medium, prepared):
    train = prepared.rows.where(F.col("split") == "train").select("label", "features").collect()
    x = np.array([r.features.toArray() for r in train])
    y = np.array([r.label for r in train])
    eps = 1e-9 * np.nanvar(x, axis=0).max()
    def log_score(row, c):
        xc = x[y == c]
        mu, var = np.nanmean(xc, axis=0), np.nanvar(xc, axis=0) + eps
        return np.log(len(xc) / len(x)) - 0.5 * np.sum(np.log(2 * np.pi * var) + (row - mu) ** 2 / var)
    scored = modeling.naive_bayes(spark, medium).where("split = 'test'").limit(50).collect()
    feats = {(r.id, r.received_at): r.features for r in
             modeling.fit_feature_stages(spark, medium).collect()}
    for r in scored:
        row = np.array(feats[(r.id, r.received_at)])
        if np.isnan(row).any():
            continue
        s0, s1 = log_score(row, 0.0), log_score(row, 1.0)
        p1 = 1.0 / (1.0 + np.exp(s0 - s1))
        assert r.p_denied == pytest.approx(p1, abs=1e-6)
        assert r.prediction == (1.0 if s1 > s0 else 0.0)


def test_features_have_thirty_slots_and_fixed_labels(spark, small):
    rows = modeling.assemble_features(spark, small).collect()
    assert all(len(r.features) == 30 for r in rows)
    assert {r.label for r in rows} <= {0.0, 1.0}
    imp = modeling.feature_importance(spark, small).collect()
    assert len(imp) == 30 and sum(r.importance for r in imp) == pytest.approx(1.0)
    assert [r.importance for r in imp if r.name == "year"] == [0.0]
    assert sorted(r.rank for r in imp) == list(range(1, 31))


def test_search_leaderboard_and_report(spark, small):
    board = sorted(modeling.model_selection_job(spark, small).collect(), key=lambda r: r.candidate)
    assert [r.candidate for r in board] == list(range(1, 15))
    assert sorted(r.rank for r in board) == list(range(1, 15))
    nb = [r.mean_f1 for r in board if r.family == "naive_bayes"]
    assert abs(nb[0] - nb[1]) <= 1e-9
    assert board[0].params == "regParam=0.01, elasticNetParam=0.0"
    best = [r for r in board if r.rank == 1][0]
    scored = modeling.best_model_score(spark, small).collect()
    assert {(r.family, r.candidate) for r in scored} == {(best.family, best.candidate)}
    report = {r.metric: r for r in modeling.train_test_report(spark, small).collect()}
    assert set(report) == {"accuracy", "precision", "recall", "f0_5", "f1", "f2", "roc_auc", "pr_auc"}
    assert all(0.0 <= v <= 1.0 for r in report.values() for v in (r.train, r.test))
    decisions = modeling.score_new_applications(spark, small).collect()
    again = modeling.score_new_applications(spark, small).collect()
    assert sorted(map(str, decisions)) == sorted(map(str, again))


def test_holdout_job_laws(spark, medium, prepared):
    test = prepared.rows.where("split = 'test'")
    n = test.count()
    denied = test.where("label = 1.0").count()
    majority = max(denied, n - denied) / n
    rows = {r.family: r for r in modeling.holdout_classifier_job(spark, medium).collect()}
    assert set(rows) == {"logistic_regression", "naive_bayes", "linear_svm", "random_forest"}
    for r in rows.values():
        assert r.test_rows == n
        assert r.accuracy >= majority - 0.01
        assert all(0.0 <= v <= 1.0 for v in (r.accuracy, r.precision_0, r.recall_0, r.weighted_f1))
