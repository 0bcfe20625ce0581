"""Classifier evaluation over any table of labels and scores.

Every metric here is an aggregate over (group, label, score or prediction) rows,
so it works the same for a model's holdout predictions and for a production
score log, per model version or per month. Confusion counts, threshold sweeps and
calibration are single-pass aggregates. Curves need running sums in score order;
they use a two-level prefix sum (per score-range bucket, then within a bucket) so
no task ever holds all of a group's distinct scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.expressions import at_least_decimal, f_beta, safe_div, score_bin

CURVE_BUCKETS = 4096


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """The row with the greatest `order` tuple per key, in one aggregate.

    `max(struct(order..., columns...))` picks the latest row, and partial aggregation
    collapses each key before the shuffle, so a key holding a large share of the rows costs
    no more than any other.
    """
    rest = [c for c in columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in list(order) + rest])
    return (df.groupBy(*key).agg(F.max(packed).alias("_last"))
            .select(*key, *[F.col(f"_last.{c}").alias(c) for c in list(order) + rest]))


def evaluation_rows(scores: DataFrame, require_label: bool = True) -> DataFrame:
    """Latest non-null score per (application_id, model_version), by scored_at then score_id.

    With require_label, rows without a known actual_status are dropped first. The
    result has score_id, application_id, model_version, score, scored_at and label.
    """
    rows = scores.where(F.col("score").isNotNull())
    if require_label:
        rows = rows.where(F.col("actual_status").isNotNull())
    latest = latest_per_key(rows, ["application_id", "model_version"], ["scored_at", "score_id"],
                            ["score", "actual_status"])
    return latest.select("score_id", "application_id", "model_version", "score", "scored_at",
                         F.col("actual_status").alias("label"))


def with_prediction(rows: DataFrame, score: str = "score", cutoff: float = 0.5,
                    name: str = "predicted") -> DataFrame:
    return rows.withColumn(name, F.when(F.col(score) >= F.lit(cutoff), 1).otherwise(0))


def _cell_counts(label: Column, predicted: Column) -> list[Column]:
    return [F.count_if((label == 1) & (predicted == 1)).cast("long").alias("tp"),
            F.count_if((label == 0) & (predicted == 1)).cast("long").alias("fp"),
            F.count_if((label == 1) & (predicted == 0)).cast("long").alias("fn"),
            F.count_if((label == 0) & (predicted == 0)).cast("long").alias("tn")]


def confusion_counts(rows: DataFrame, group: Sequence[str], label: str = "label",
                     predicted: str = "predicted") -> DataFrame:
    """tp, fp, fn, tn per group (class 1 positive), in one aggregate."""
    return rows.groupBy(*group).agg(*_cell_counts(F.col(label), F.col(predicted)))


def confusion_matrix(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """All four (actual, predicted) cells per group, empty cells as 0."""
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(c).alias("rows"))
                      for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return counts.select(*group, F.inline(cells))


def confusion_shares(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Cells with their share of the actual class (null if absent) and of all rows."""
    n0 = F.col("tn") + F.col("fp")
    n1 = F.col("tp") + F.col("fn")
    total = n0 + n1
    cells = []
    for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")):
        per_actual = n0 if a == 0 else n1
        cells.append(F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                              F.col(c).alias("rows"),
                              safe_div(F.col(c), per_actual, None).alias("share_of_actual"),
                              safe_div(F.col(c), total, None).alias("share_of_total")))
    return counts.select(*group, F.inline(F.array(*cells)))


def holdout_metrics(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Accuracy, label-0 precision and recall, and F1 weighted by actual class share."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    p1, r1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    f0, f1 = f_beta(p0, r0, 1.0), f_beta(p1, r1, 1.0)
    weighted = safe_div(f0 * (tn + fp) + f1 * (tp + fn), n)
    return counts.select(*group, n.cast("long").alias("rows"),
                         safe_div(tp + tn, n).alias("accuracy"), p0.alias("precision_0"),
                         r0.alias("recall_0"), weighted.alias("weighted_f1"))


def class_metrics(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Label-1 precision, recall, F0.5, F1 and F2 with their counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    p, r = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    return counts.select(*group, "tp", "fp", "fn", "tn", p.alias("precision"), r.alias("recall"),
                         f_beta(p, r, 0.5).alias("f0_5"), f_beta(p, r, 1.0).alias("f1"),
                         f_beta(p, r, 2.0).alias("f2"))


def threshold_flags(rows: DataFrame, score: str = "score", steps: int = 10,
                    keep: Sequence[str] = ()) -> DataFrame:
    """flag_k = 1.0 when score >= k/steps, for k = 1..steps, comparing exact decimals."""
    flags = [F.when(at_least_decimal(F.col(score), k, steps), 1.0).otherwise(0.0).alias(f"flag_{k}")
             for k in range(1, steps + 1)]
    return rows.select(*keep, score, *flags)


def sweep_counts(rows: DataFrame, group: Sequence[str], label: str = "label",
                 score: str = "score", steps: int = 10) -> DataFrame:
    """tp, fp, fn and tn at cut-offs 1/steps .. (steps-1)/steps, in one aggregate."""
    aggs = []
    for k in range(1, steps):
        pred = at_least_decimal(F.col(score), k, steps).cast("int")
        aggs.append(F.struct(F.lit(k / steps).alias("threshold"),
                             *_cell_counts(F.col(label), pred)).alias(f"t{k}"))
    return rows.groupBy(*group).agg(*aggs).select(
        *group, F.inline(F.array(*[F.col(f"t{k}") for k in range(1, steps)])))


def threshold_sweep(rows: DataFrame, group: Sequence[str], label: str = "label",
                    score: str = "score", steps: int = 10) -> DataFrame:
    """Label-1 metrics at each of `sweep_counts`' cut-offs."""
    return class_metrics(sweep_counts(rows, group, label, score, steps), [*group, "threshold"]).drop("tn")


def model_report(rows: DataFrame, sweep: bool = True) -> DataFrame:
    """Confusion counts, ROC curve and threshold sweep of one model's scored rows.

    `rows` hold label, predicted and score. Every output row counts all of them; a NaN
    score stays below every cut-off. Leave out the sweep for scores that aren't probabilities.
    """
    rows = rows.select(F.lit(0).alias("_all"), "label", "predicted", "score")
    cells = ["tp", "fp", "fn", "tn"]
    whole = confusion_counts(rows, ["_all"])
    curve = score_curve(rows.where(~F.isnan("score")), ["_all"]).select("_all", "score", "tp", "fp")
    totals = whole.select("_all", (F.col("tp") + F.col("fn")).alias("_p"), (F.col("fp") + F.col("tn")).alias("_n"))
    parts = [whole.select(F.lit("confusion").alias("part"), F.lit(None).cast("double").alias("cutoff"), *cells),
             curve.join(totals, "_all").select(F.lit("roc"), "score", "tp", "fp", F.col("_p") - F.col("tp"),
                                               F.col("_n") - F.col("fp"))]
    if sweep:
        reached = rows.withColumn("score", F.nanvl("score", F.lit(float("-inf"))))
        parts.append(sweep_counts(reached, ["_all"]).select(F.lit("sweep"), "threshold", *cells))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.union(part)
    fpr = safe_div(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr")
    return class_metrics(counts, ["part", "cutoff"]).select(
        "part", "cutoff", *cells, "precision", "recall", fpr, "f0_5", "f1", "f2")


def holdout_quality(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows, accuracy, weighted F1 and ROC area per group of scored rows (label, predicted, score)."""
    areas = curve_areas(score_curve(rows, group), group).select(*group, "roc_auc")
    return (holdout_metrics(confusion_counts(rows, group), group).join(areas, list(group))
            .select(*group, F.col("rows").alias("test_rows"), "accuracy", "weighted_f1", "roc_auc"))


def score_curve(rows: DataFrame, group: Sequence[str], label: str = "label",
                score: str = "score", buckets: int = CURVE_BUCKETS, weight: str | None = None) -> DataFrame:
    """Cumulative counts at every distinct score, scores descending, per group.

    With `weight`, each row stands for that many.

    Returns group, score, pos and neg (rows at that score), tp and fp (rows with
    score >= it), and the group's totals P and N. Running sums use a two-level
    prefix: suffix sums over at most `buckets` score ranges per group, then a window
    within each range, so a group's distinct scores are spread over many tasks.
    """
    group = list(group)
    count = lambda c: F.sum(F.when(F.col(label) == c, F.col(weight) if weight else F.lit(1)).otherwise(0)).cast("long")
    pts = rows.groupBy(*group, F.col(score).alias("score")).agg(count(1).alias("pos"), count(0).alias("neg"))
    # atan maps any real score monotonically into (-pi/2, pi/2), so fixed buckets keep
    # score order without a per-group range (and without joining one back).
    unit = F.atan(F.col("score")) / F.lit(math.pi) + F.lit(0.5)
    bucket = F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor(unit * buckets).cast("int")))
    tagged = pts.select(*group, "score", "pos", "neg", bucket.alias("_b"))
    totals = tagged.groupBy(*group, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    # These windows run over at most `buckets` rows per group.
    above = Window.partitionBy(*group).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        *group, "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    within = Window.partitionBy(*group, "_b").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (tagged.join(offsets, [*group, "_b"])
            .select(*group, "score", "pos", "neg",
                    (F.col("_op") + F.sum("pos").over(within)).cast("long").alias("tp"),
                    (F.col("_on") + F.sum("neg").over(within)).cast("long").alias("fp"),
                    F.col("P").cast("long").alias("P"), F.col("N").cast("long").alias("N")))


def roc_curve(curve: DataFrame, group: Sequence[str]) -> DataFrame:
    return curve.select(*group, "score", "tp", "fp",
                        safe_div(F.col("fp"), F.col("N"), None).alias("fpr"),
                        safe_div(F.col("tp"), F.col("P"), None).alias("tpr"))


def curve_areas(curve: DataFrame, group: Sequence[str], also: Sequence[Column] = ()) -> DataFrame:
    """Trapezoid areas under the ROC and precision-recall curves, per group.

    Each point's predecessor is its own cumulative counts minus its own rows, so
    the trapezoids need no ordered window: ROC area = sum(neg (2 tp - pos)) / (2 P N);
    the PR curve starts at recall 0 with the first point's precision. Both are null
    when a group lacks either class. `also` holds further aggregates (with aliases) to take
    over the same points.
    """
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")
    prec = tp / (tp + fp)
    prev_tp, prev_fp = tp - pos, fp - neg
    prev_prec = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(prec)
    agg = curve.groupBy(*group).agg(
        F.struct(F.lit(0).alias("_"), *also).alias("_also"), F.first("P").alias("P"), F.first("N").alias("N"), F.count(F.lit(1)).alias("points"),
        F.sum(neg.cast("double") * (2 * tp - pos).cast("double")).alias("_roc"),
        F.sum(pos.cast("double") * (prec + prev_prec)).alias("_pr"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    found = agg.select(
        *group, "_also", F.col("P").alias("positives"), F.col("N").alias("negatives"),
        F.col("points").cast("long").alias("points"),
        F.when(ok, F.col("_roc") / (2.0 * F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(ok, F.col("_pr") / (2.0 * F.col("P").cast("double"))).alias("pr_auc"))
    return found.select("*", "_also.*").drop("_also", "_")


def score_calibration(rows: DataFrame, group: Sequence[str], label: str = "label",
                      score: str = "score", bins: int = 10) -> DataFrame:
    """Per score bin: rows, mean score, observed positive rate and their gap."""
    return (rows.groupBy(*group, score_bin(F.col(score), bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
                 F.avg(F.col(label).cast("double")).alias("observed_rate"))
            .withColumn("gap", F.col("mean_score") - F.col("observed_rate")))


def score_histogram(rows: DataFrame, group: Sequence[str], score: str = "score",
                    bins: int = 10) -> DataFrame:
    """Rows and share per fixed score bin, all bins listed, per group (one aggregate)."""
    b = score_bin(F.col(score), bins)
    aggs = [F.count_if(b == k).cast("long").alias(f"b{k}") for k in range(1, bins + 1)]
    total = sum((F.col(f"b{k}") for k in range(1, bins + 1)), F.lit(0))
    cells = F.array(*[F.struct(F.lit(k).alias("bin"), F.col(f"b{k}").alias("rows"),
                               safe_div(F.col(f"b{k}"), total, None).alias("share"))
                      for k in range(1, bins + 1)])
    return rows.groupBy(*group).agg(*aggs).select(*group, F.inline(cells))
