"""Compare how well two models rank the same applications, with the uncertainty of the difference.

The area under the ROC curve is the mean share of negatives that a positive outranks. The
variance of these shares' differences, over positives and over negatives, gives the standard
error of the gain (DeLong, DeLong and Clarke-Pearson 1988) without resampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.evaluation import score_curve

PAIR = ["version_a", "version_b"]


def version_pairs(rows: DataFrame) -> DataFrame:
    """Each application's scores under every two versions that scored it, versions in code-point order."""
    # An application has one row per version here, so its list is as short as the list of versions.
    scored = rows.groupBy("application_id").agg(F.sort_array(F.collect_list(F.struct("model_version", "label", "score"))).alias("s"))
    pairs = F.flatten(F.transform("s", lambda a, i: F.transform(F.slice("s", i + 2, F.size("s")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return scored.select(F.explode(pairs).alias("p")).select(
        F.col("p.a.model_version").alias("version_a"), F.col("p.b.model_version").alias("version_b"),
        F.col("p.a.label").alias("label"), (F.col("p.a.label") != F.col("p.b.label")).alias("conflicts"),
        F.col("p.a.score").alias("score_a"), F.col("p.b.score").alias("score_b"))


def compare_versions(rows: DataFrame) -> DataFrame:
    """One row per two versions that scored the same applications.

    `rows` has `application_id`, `model_version`, `label` (0 or 1) and `score`, one row per
    application and version. `applications` have the same label under both versions and are
    compared; `conflicting` ones don't. Returns both areas, their difference `auc_gain` and its
    `std_error`; each is null where there are too few positives or negatives for it.
    """
    cells = (version_pairs(rows).groupBy(*PAIR, "conflicts", "label", "score_a", "score_b").agg(F.count(F.lit(1)).alias("n")))
    counts = cells.groupBy(*PAIR).agg(F.sum(F.when(~F.col("conflicts"), F.col("n")).otherwise(0)).alias("applications"),
                                      F.sum(F.when(F.col("conflicts"), F.col("n")).otherwise(0)).alias("conflicting"))
    same = cells.where(~F.col("conflicts"))
    sides = same.select(*PAIR, "label", "n", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"])))
    curve = score_curve(sides, [*PAIR, "side"], weight="n")
    wins = curve.select(*PAIR, "side", "score", ((F.col("N") - F.col("fp") + F.col("neg") / 2) / F.nullif("N", F.lit(0))).alias("over_negatives"),
                        ((F.col("tp") - F.col("pos") / 2) / F.nullif("P", F.lit(0))).alias("under_positives"))
    for side in "ab":
        own = wins.where(F.col("side") == side).select(*PAIR, F.col("score").alias(f"score_{side}"), F.struct("over_negatives", "under_positives").alias(side))
        same = same.join(own, [*PAIR, f"score_{side}"])
    share = lambda side: F.when(F.col("label") == 1, F.col(f"{side}.over_negatives")).otherwise(F.col(f"{side}.under_positives"))
    same = same.select(*PAIR, "label", "n", share("a").alias("a"), (share("b") - share("a")).alias("gain"))
    part = lambda label, value: F.sum(F.when(F.col("label") == label, value))
    n, gain = F.col("n"), F.col("gain")
    sums = same.groupBy(*PAIR).agg(*[part(label, value).alias(f"{name}{label}") for label in (0, 1) for name, value in
                                     (("n", n), ("a", n * F.col("a")), ("g", n * gain), ("q", n * gain * gain))])
    # Sample variance of the gains over their number, per label.
    error = lambda c: F.when(F.col(f"n{c}") > 1, F.greatest(F.lit(0.0), F.col(f"q{c}") - F.col(f"g{c}") ** 2 / F.col(f"n{c}")) / (F.col(f"n{c}") - 1) / F.col(f"n{c}"))
    area, rise = F.col("a1") / F.col("n1"), F.col("g1") / F.col("n1")
    return counts.join(sums, PAIR, "left").select(
        *PAIR, "applications", "conflicting", area.alias("auc_a"), (area + rise).alias("auc_b"), rise.alias("auc_gain"), F.sqrt(error(0) + error(1)).alias("std_error"))
