"""Toxicity on held-out texts and on few or one-sided labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendscope.llm import toxicity
from lendscope.llm.common import read_table

LABELS = "doc_id long, toxic int"


def scores(spark, texts, model):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.s for r in rows.select("doc_id", toxicity.toxicity("text", model).alias("s")).orderBy("doc_id").collect()]


def test_held_out_texts(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.1", t) for t in ("documents", "labels"))
    seen = F.col("doc_id") % 4 != 2
    model = toxicity.fit_toxicity_model(docs.where(seen), labels.where(seen))
    found = (docs.where(~seen).join(labels, "doc_id")
             .groupBy("toxic").agg(F.avg((toxicity.toxicity("text", model) >= 0.3).cast("int")).alias("caught")).collect())
    caught = {r.toxic: r.caught for r in found}
    assert caught[1] > 0.85 and caught[0] < 0.02


def test_one_insult_in_a_very_long_text(spark):
    # Made-up texts.
    calm = [f"we met {name} at the market and bought bread for {n} coins" for n, name in enumerate(["ann", "bob", "cem", "dua", "eva"] * 12)]
    rude = [text.replace("bread", "bread you nitwit") for text in calm]
    docs = spark.createDataFrame(list(enumerate(calm + rude)), "doc_id long, text string").selectExpr("*", "'x' AS label", "'y' AS weight", "'z' AS features")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)] + [(0, None), (None, 1), (999, 1), (60, 0)], LABELS)
    model = toxicity.fit_toxicity_model(docs, labels.selectExpr("*", "'x' AS text"))
    long = "we met at the market and bought bread " * 20_000
    found = scores(spark, [long, long + "NITWIT you " + long, "", None, "ok"], model)
    assert [s >= 0.3 for s in found[:2]] == [False, True] and found[2] == found[3] and all(0 <= s <= 1 for s in found)


def test_rare_labels_keep_their_weight(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'t' AS text")
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id < 20) AS toxic")
    found = {r.label: (r.n, r.w) for r in toxicity.labelled_sample(docs, labels, 50).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.round(F.sum("weight"), 6).alias("w")).collect()}
    assert found == {0.0: (50, 380.0), 1.0: (20, 20.0)}


def test_labels_that_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "b")], "doc_id long, text string")
    for labels, toxic in (([], False), ([(1, 0), (2, 0)], False), ([(1, 1), (None, 0)], True), ([(5, 1)], False)):
        model = toxicity.fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS))
        assert [s >= 0.3 for s in scores(spark, ["a", "", None], model)] == [toxic] * 3
    # Two labels without any n-gram: every text gets the share of toxic ones.
    empty = docs.where("doc_id = 2").union(spark.createDataFrame([(3, "")], "doc_id long, text string"))
    model = toxicity.fit_toxicity_model(empty, spark.createDataFrame([(2, 1), (3, 0)], LABELS))
    assert all(abs(s - 0.5) < 0.01 for s in scores(spark, ["a", ""], model))
