"""How large training tables are prepared, and dealt out over tasks and over time."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lendscope.operators import models
from lendscope.operators.features import all_finite
from lendscope.plans import modeling


def test_training_rows_are_spread_over_enough_tasks(spark):
    rows = spark.range(1000).coalesce(1)
    assert models.in_bounded_parts(rows, 1000, ["id"], most=100).rdd.getNumPartitions() == 10
    assert models.in_bounded_parts(rows, 1000, ["id"]).rdd.getNumPartitions() == 1
    assert [models.fits_at_once(n) for n in (0, 4_000_000, 6_000_000, 40_000_000)] == [4, 4, 2, 1]


def test_large_tables_keep_all_cores_equally_busy(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(10_000).repartition(cores + 1)
    dealt = models.in_full_rounds(rows, 10_000, ["id"], most=2000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) % cores == 0 and sum(sizes) == 10_000 and max(sizes) < 1.2 * min(sizes)
    assert dealt.is_cached and not dealt.unpersist().is_cached
    assert models.in_full_rounds(rows, 10_000, ["id"]) is rows


def test_gaps_are_found_without_the_assembled_vector(spark):
    rows = spark.createDataFrame([(1, 0.5), (1, float("nan")), (None, 0.5), (2, None)], "a int, b double")
    assert [r[0] for r in rows.select(all_finite(["a", "b"])).collect()] == [True, False, False, False]


def test_the_jvm_compiles_the_making_of_features(spark, small, capsys):
    stages = modeling.prepare(spark, small).stages
    rows, _ = modeling.split_rows(spark, small)
    capsys.readouterr()
    modeling.feature_table(stages.transform(rows)).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
