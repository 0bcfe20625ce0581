"""Population stability: how far a distribution has moved from its baseline.

The index sums (p - q) ln(p / q) over groups, with p the share of the new rows and q the
baseline's. Values above about 0.25 usually mean that a model meets another population.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.expressions import nan_to_null, safe_div
from lendscope.functions.quantiles import values_at_ranks
from lendscope.operators.profile import stack_columns
from lendscope.session import scratch_path

# Smaller shares count as this much, so that a group absent from one side stays finite.
SHARE_FLOOR = 1e-4


def stability_term(p: Column, q: Column) -> Column:
    """One group's part of the index."""
    p, q = (F.greatest(x, F.lit(SHARE_FLOOR)) for x in (p, q))
    return (p - q) * F.log(p / q)


def _decile_rank(k: int):
    return lambda n: F.floor((n * k + 9) / 10).cast("long")


def feature_drift(baseline: DataFrame, batch: DataFrame, numeric: Sequence[str],
                  categories: Sequence[str]) -> DataFrame:
    """Missing shares, unseen categories and stability index per feature.

    Numbers are grouped by the baseline's deciles and categories by their exact text; null
    and NaN form a group of their own. Against an empty side every share counts as 0.

    The baseline is stored first: finding its deciles and counting its groups take several
    passes, and each would otherwise compute and shuffle all of its rows again.
    """
    path = scratch_path(baseline.sparkSession, "drift_baseline")
    baseline = baseline.select(*numeric, *categories)
    baseline.write.parquet(path)
    baseline = baseline.sparkSession.read.schema(baseline.schema).parquet(path)
    deciles = values_at_ranks(stack_columns(baseline, numeric), ["column_name"], "value",
                              [(f"d{k}", k / 10, _decile_rank(k)) for k in range(1, 10)], few_groups=True)
    # Nine numbers per feature reach the driver and become constants of the scan.
    found = {r["column_name"]: [r[f"d{k}"] for k in range(1, 10)] for r in deciles.collect()}

    def numeric_group(c: str) -> Column:
        x = nan_to_null(c)
        below = F.size(F.filter(F.lit(found[c]), lambda d: d < x)) if c in found else F.lit(0)
        return F.when(x.isNotNull(), below).cast("string")

    # Groups are counted by the feature's position; names would make every row and key longer.
    features = [*numeric, *categories]
    groups = F.array(*[numeric_group(c) for c in numeric], *[F.col(c).cast("string") for c in categories])
    sides = [df.select(F.posexplode(groups).alias("at", "value")).groupBy("at", "value").agg(
        F.count(F.lit(1)).alias("rows")).select("at", "value", *[
            (F.col("rows") if side == name else F.lit(0).cast("long")).alias(name) for name in ("old", "new")])
        for side, df in (("old", baseline), ("new", batch))]
    counts = sides[0].unionByName(sides[1]).groupBy("at", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    # The window and the sums below run over groups, not over input rows.
    feature = Window.partitionBy("at")
    old, new = (safe_div(F.col(c), F.sum(c).over(feature)) for c in ("old", "new"))
    shares = counts.withColumns({"p": new, "q": old})
    missing = F.col("value").isNull()
    unseen = F.sum(F.when(~missing & (F.col("old") == 0), F.col("new")).otherwise(0))
    return shares.groupBy("at").agg(
        F.sum(F.when(missing, F.col("q")).otherwise(0.0)).alias("baseline_missing"),
        F.sum(F.when(missing, F.col("p")).otherwise(0.0)).alias("batch_missing"),
        unseen.alias("unseen"), F.sum(stability_term(F.col("p"), F.col("q"))).alias("psi")).select(
            F.array(*[F.lit(c) for c in features])[F.col("at")].alias("feature"), "baseline_missing", "batch_missing",
            F.when(F.col("at") >= len(numeric), F.col("unseen")).alias("unseen_rows"), "psi")
