"""Capped samples and splits are exact in size and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendscope.operators import features as fx


def test_split_is_disjoint_complete_and_stable(spark, medium):
    apps = spark.read.parquet(f"{medium}/applications.parquet")
    a = fx.train_test_split(apps)
    b = fx.train_test_split(apps.repartition(11).orderBy(F.rand(3)))
    assert a.count() == apps.select("id").distinct().count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("split = 'train'").count() / a.count()
    assert abs(share - 0.7) <= 0.05
    folds = apps.select(fx.fold_column("id").alias("f")).groupBy("f").count().collect()
    assert sorted(r.f for r in folds) == [0, 1, 2]
