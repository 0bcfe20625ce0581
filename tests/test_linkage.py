"""Records sent again under another id are found by what they say."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lendscope.operators.linkage import learn_weights, link_records
from lendscope.plans.history import current_applications
from lendscope.session import scratch_path


def test_finds_planted_resubmissions(spark, medium):
    """A tenth of the stored applications comes again, changed; as many others are new."""
    current = current_applications(spark, medium).where("id % 10 < 2")
    # Made up for the test: resubmissions have other ids, spaces around a text and a higher loan amount.
    sent = (current.withColumn("original", F.col("id")).withColumn("id", -F.col("id"))
            .withColumn("region", F.concat(F.lit(" "), F.upper("region"))).withColumn("loan_amount", F.col("loan_amount") + 7000))
    store = current_applications(spark, medium).where("id % 10 <> 1")
    linked = link_records(sent.drop("original"), store, scratch_path(spark, "pairs")).withColumnRenamed("arrival_id", "id")
    rows = sent.select("id", "original").join(linked, "id").collect()
    assert len(rows) == sent.count()
    found = [r for r in rows if r["matched_id"] is not None]
    right = [r for r in found if r["matched_id"] == r["original"]]
    assert len(right) >= 0.95 * len(found)
    assert len(right) >= 0.95 * sum(r["original"] % 10 == 0 for r in rows)
    assert all(0.5 <= r["p_match"] <= 1 for r in found)


def test_two_equal_originals_share_the_probability(spark, small):
    current = current_applications(spark, small)
    first = current.orderBy("id").limit(1)
    twins = current.unionByName(first.withColumn("id", F.lit(10 ** 15)))
    [row] = link_records(first, twins, scratch_path(spark, "pairs"), least=0.1).collect()
    assert row["matched_id"] == row["arrival_id"] and 0.4 < row["p_match"] <= 0.5


def test_no_candidates_means_no_match(spark, small):
    current = current_applications(spark, small)
    rows = link_records(current, current.where("false"), scratch_path(spark, "pairs")).collect()
    assert rows and all(r["matched_id"] is None and r["p_match"] is None for r in rows)
    assert link_records(current.where("false"), current, scratch_path(spark, "pairs")).count() == 0


def test_weights_separate_agreement_from_chance():
    """Nine details agree in 90 % of true pairs and in 20 % of others; the weights learn this without labels."""
    rng = np.random.default_rng(1)
    match = rng.random(20_000) < 0.3
    patterns = np.where(rng.random((20_000, 9)) < np.where(match, 0.9, 0.2)[:, None], 1, 3)
    kinds, counts = np.unique(patterns, axis=0, return_counts=True)
    model = learn_weights(kinds, counts)
    assert np.allclose(model.weights[:, 1], np.log(0.9 / 0.2), atol=0.15)
    assert np.allclose(model.weights[:, 3], np.log(0.1 / 0.8), atol=0.15)
    assert abs(model.start - np.log(0.3 / 0.7)) < 0.1
