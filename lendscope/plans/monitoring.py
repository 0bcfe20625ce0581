"""Model-monitoring jobs over the production score log (`model_scores`).

Evaluation rows are the latest non-null score per (application, model version),
by scored_at then score_id, with a known actual decision; the decision at a
cut-off of 0.5 is the prediction and denial (1) is the positive class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.expressions import trimmed, utc_month
from lendscope.operators import evaluation as ev
from lendscope.operators.comparison import compare_versions
from lendscope.operators.drift import SHARE_FLOOR, stability_term
from lendscope.operators.versions import latest_rows
from lendscope.sources.tables import read_applications, read_table

VERSION = ["model_version"]


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def _eval_rows(spark: SparkSession, root: str) -> DataFrame:
    return ev.with_prediction(ev.evaluation_rows(_scores(spark, root)))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_counts(_eval_rows(spark, root), VERSION)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_matrix(_counts(spark, root), VERSION)


def confusion_shares(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_shares(_counts(spark, root), VERSION)


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.holdout_metrics(_counts(spark, root), VERSION)


def class_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.class_metrics(_counts(spark, root), VERSION)


def threshold_flags(spark: SparkSession, root: str) -> DataFrame:
    rows = ev.evaluation_rows(_scores(spark, root))
    return ev.threshold_flags(rows, "score", 10, keep=["score_id", "model_version"])


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return ev.threshold_sweep(ev.evaluation_rows(_scores(spark, root)), VERSION)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    curve = ev.score_curve(ev.evaluation_rows(_scores(spark, root)), VERSION)
    return ev.roc_curve(curve, VERSION)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    curve = ev.score_curve(ev.evaluation_rows(_scores(spark, root)), VERSION)
    return ev.curve_areas(curve, VERSION).select("model_version", "positives", "negatives",
                                                 "roc_auc")


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    curve = ev.score_curve(ev.evaluation_rows(_scores(spark, root)), VERSION)
    return ev.curve_areas(curve, VERSION).select("model_version", "points", "pr_auc")


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    return ev.score_calibration(ev.evaluation_rows(_scores(spark, root)), VERSION)


def score_histogram_by_version(spark: SparkSession, root: str) -> DataFrame:
    rows = ev.evaluation_rows(_scores(spark, root), require_label=False)
    return ev.score_histogram(rows, VERSION)


def monthly_score_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Volume, mean score, denial rate, accuracy and ROC area per version and month."""
    rows = _eval_rows(spark, root).withColumn("month", utc_month("scored_at"))
    # All figures come from the counts per version, month and distinct score.
    here = F.col("pos") + F.col("neg")
    right = F.when(F.col("score") >= 0.5, F.col("pos")).otherwise(F.col("neg"))
    share = lambda part: F.sum(part) / F.sum(here)
    keys = ["model_version", "month"]
    return ev.curve_areas(ev.score_curve(rows, keys), keys, [
        F.sum(here).alias("rows"), share(F.col("score") * here).alias("mean_score"),
        share(F.col("pos")).alias("denial_rate"), share(right).alias("accuracy"),
    ]).select(*keys, "rows", "mean_score", "denial_rate", "accuracy", "roc_auc")


def champion_challenger_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether one deployed model ranks the same applications better than another, and how sure that is."""
    return compare_versions(ev.evaluation_rows(_scores(spark, root)))


# ---- SQL oracles (DuckDB) ---------------------------------------------------------

EVAL_CTE = """
f AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND actual_status IS NOT NULL),
e AS (SELECT score_id, application_id, model_version, score, scored_at, actual_status AS label,
             CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS predicted
      FROM f QUALIFY row_number() OVER (PARTITION BY application_id, model_version
                                        ORDER BY scored_at DESC, score_id DESC) = 1),
c AS (SELECT model_version,
             count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn
      FROM e GROUP BY 1)"""

_CELLS = """
cells AS (SELECT model_version, 0 AS actual, 0 AS predicted, tn AS rows, tn + fp AS na, tp + fp + fn + tn AS nt FROM c
          UNION ALL SELECT model_version, 0, 1, fp, tn + fp, tp + fp + fn + tn FROM c
          UNION ALL SELECT model_version, 1, 0, fn, tp + fn, tp + fp + fn + tn FROM c
          UNION ALL SELECT model_version, 1, 1, tp, tp + fn, tp + fp + fn + tn FROM c)"""

CONFUSION_MATRIX_SQL = f"""
WITH {EVAL_CTE}, {_CELLS}
SELECT model_version, actual, predicted, rows::BIGINT AS rows FROM cells
"""

CONFUSION_SHARES_SQL = f"""
WITH {EVAL_CTE}, {_CELLS}
SELECT model_version, actual, predicted, rows::BIGINT AS rows,
       CASE WHEN na = 0 THEN NULL ELSE rows::DOUBLE / na END AS share_of_actual,
       CASE WHEN nt = 0 THEN NULL ELSE rows::DOUBLE / nt END AS share_of_total
FROM cells
"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a})::DOUBLE / ({b}) END"


def _fb(p: str, r: str, b2: float) -> str:
    return _div(f"{1 + b2!r} * ({p}) * ({r})", f"{b2!r} * ({p}) + ({r})")


HOLDOUT_METRICS_SQL = f"""
WITH {EVAL_CTE},
m AS (SELECT *, tp + fp + fn + tn AS n, {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0,
             {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1 FROM c)
SELECT model_version, n::BIGINT AS rows, {_div('tp + tn', 'n')} AS accuracy,
       p0 AS precision_0, r0 AS recall_0,
       {_div(f"({_fb('p0', 'r0', 1.0)}) * (tn + fp) + ({_fb('p1', 'r1', 1.0)}) * (tp + fn)", 'n')}
         AS weighted_f1
FROM m
"""

_CLASS_SELECT = f"""{_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall,
       {_fb(_div('tp', 'tp + fp'), _div('tp', 'tp + fn'), 0.25)} AS f0_5,
       {_fb(_div('tp', 'tp + fp'), _div('tp', 'tp + fn'), 1.0)} AS f1,
       {_fb(_div('tp', 'tp + fp'), _div('tp', 'tp + fn'), 4.0)} AS f2"""

CLASS_METRICS_SQL = f"""
WITH {EVAL_CTE}
SELECT model_version, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       {_CLASS_SELECT}
FROM c
"""

THRESHOLD_FLAGS_SQL = f"""
WITH {EVAL_CTE}
SELECT score_id, model_version, score,
       {', '.join(f"CASE WHEN score >= {k / 10!r} THEN 1.0 ELSE 0.0 END AS flag_{k}" for k in range(1, 11))}
FROM e
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {EVAL_CTE},
t AS (SELECT unnest([{', '.join(repr(k / 10) + '::DOUBLE' for k in range(1, 10))}]) AS threshold),
s AS (SELECT model_version, threshold,
             count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
             count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
             count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn
      FROM e, t GROUP BY 1, 2)
SELECT model_version, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn,
       {_CLASS_SELECT}
FROM s
"""

_CURVE_CTE = """
pts AS (SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM e GROUP BY 1, 2),
cur AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY model_version) AS P,
               sum(neg) OVER (PARTITION BY model_version) AS N
        FROM pts WINDOW w AS (PARTITION BY model_version ORDER BY score DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
seq AS (SELECT *, tp::DOUBLE / P AS tpr, fp::DOUBLE / N AS fpr, tp::DOUBLE / (tp + fp) AS prec,
               row_number() OVER (PARTITION BY model_version ORDER BY score DESC) AS k
        FROM cur),
lagged AS (SELECT *, coalesce(lag(tpr) OVER o, 0.0) AS tpr0, coalesce(lag(fpr) OVER o, 0.0) AS fpr0,
                  coalesce(lag(prec) OVER o, prec) AS prec0
           FROM seq WINDOW o AS (PARTITION BY model_version ORDER BY score DESC))"""

ROC_CURVE_SQL = f"""
WITH {EVAL_CTE}, {_CURVE_CTE}
SELECT model_version, score, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN N = 0 THEN NULL ELSE fp::DOUBLE / N END AS fpr,
       CASE WHEN P = 0 THEN NULL ELSE tp::DOUBLE / P END AS tpr
FROM cur
"""

ROC_AUC_SQL = f"""
WITH {EVAL_CTE}, {_CURVE_CTE}
SELECT model_version, max(P)::BIGINT AS positives, max(N)::BIGINT AS negatives,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((fpr - fpr0) * (tpr + tpr0) / 2) END AS roc_auc
FROM lagged GROUP BY 1
"""

PR_AUC_SQL = f"""
WITH {EVAL_CTE}, {_CURVE_CTE}
SELECT model_version, count(*)::BIGINT AS points,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((tpr - tpr0) * (prec + prec0) / 2) END AS pr_auc
FROM lagged GROUP BY 1
"""

_BIN = "1 + " + " + ".join(f"(score >= {k / 10!r})::INT" for k in range(1, 10))

SCORE_CALIBRATION_SQL = f"""
WITH {EVAL_CTE}
SELECT model_version, ({_BIN})::INT AS bin, count(*)::BIGINT AS rows, avg(score) AS mean_score,
       avg(label::DOUBLE) AS observed_rate, avg(score) - avg(label::DOUBLE) AS gap
FROM e GROUP BY 1, 2
"""

SCORE_HISTOGRAM_BY_VERSION_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL),
e AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY application_id, model_version
                                                 ORDER BY scored_at DESC, score_id DESC) = 1),
b AS (SELECT model_version, ({_BIN})::INT AS bin FROM e),
g AS (SELECT model_version, unnest(range(1, 11))::INT AS bin FROM (SELECT DISTINCT model_version FROM e)),
c AS (SELECT model_version, bin, count(*) AS rows FROM b GROUP BY 1, 2)
SELECT g.model_version, g.bin, coalesce(c.rows, 0)::BIGINT AS rows,
       coalesce(c.rows, 0)::DOUBLE / sum(coalesce(c.rows, 0)) OVER (PARTITION BY g.model_version) AS share
FROM g LEFT JOIN c ON g.model_version = c.model_version AND g.bin = c.bin
"""

MONTHLY_SCORE_MONITOR_SQL = f"""
WITH {EVAL_CTE},
em AS (SELECT *, date_trunc('month', scored_at)::DATE AS month FROM e),
pts AS (SELECT model_version, month, score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM em GROUP BY 1, 2, 3),
cur AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY model_version, month) AS P,
               sum(neg) OVER (PARTITION BY model_version, month) AS N
        FROM pts WINDOW w AS (PARTITION BY model_version, month ORDER BY score DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
auc AS (SELECT model_version, month,
               CASE WHEN max(P) > 0 AND max(N) > 0
                    THEN sum(neg::DOUBLE * (2 * tp - pos)::DOUBLE) / (2.0 * max(P) * max(N)) END AS roc_auc
        FROM cur GROUP BY 1, 2)
SELECT em.model_version, em.month, count(*)::BIGINT AS rows, avg(score) AS mean_score,
       avg(label::DOUBLE) AS denial_rate, avg((label = predicted)::INT::DOUBLE) AS accuracy,
       any_value(auc.roc_auc) AS roc_auc
FROM em JOIN auc ON em.model_version = auc.model_version AND em.month = auc.month
GROUP BY 1, 2
"""


# ---- score drift ---------------------------------------------------------------------

def score_stability_index(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of each month's scores against the version's first month.

    Scores are the latest non-null score per (application, version), in ten fixed
    bins; PSI = sum over bins of (p - q) ln(p / q), with p the month's share, q the
    first month's share, both floored at 1e-4 so empty bins stay finite. Values
    above about 0.25 usually signal a shifted population.
    """
    rows = ev.evaluation_rows(_scores(spark, root), require_label=False).withColumn(
        "month", utc_month("scored_at"))
    hist = ev.score_histogram(rows, ["model_version", "month"])
    first = hist.groupBy("model_version").agg(F.min("month").alias("month"))
    base = hist.join(first, ["model_version", "month"]).select(
        "model_version", "bin", F.col("share").alias("base_share"))
    return (hist.join(base, ["model_version", "bin"])
            .groupBy("model_version", "month")
            .agg(F.sum("rows").alias("rows"), F.sum(stability_term(F.col("share"), F.col("base_share"))).alias("psi")))


SCORE_STABILITY_INDEX_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL),
e AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY application_id, model_version
                                                 ORDER BY scored_at DESC, score_id DESC) = 1),
b AS (SELECT model_version, date_trunc('month', scored_at)::DATE AS month, ({_BIN})::INT AS bin FROM e),
g AS (SELECT model_version, month, unnest(range(1, 11))::INT AS bin
      FROM (SELECT DISTINCT model_version, month FROM b)),
c AS (SELECT model_version, month, bin, count(*) AS rows FROM b GROUP BY 1, 2, 3),
h AS (SELECT g.model_version, g.month, g.bin, coalesce(c.rows, 0) AS rows,
             coalesce(c.rows, 0)::DOUBLE
               / sum(coalesce(c.rows, 0)) OVER (PARTITION BY g.model_version, g.month) AS share
      FROM g LEFT JOIN c USING (model_version, month, bin)),
base AS (SELECT h.model_version, bin, share AS base_share FROM h
         JOIN (SELECT model_version, min(month) AS month FROM h GROUP BY 1) m
           ON h.model_version = m.model_version AND h.month = m.month)
SELECT h.model_version, month, sum(rows)::BIGINT AS rows,
       sum((greatest(share, {SHARE_FLOOR!r}) - greatest(base_share, {SHARE_FLOOR!r}))
           * ln(greatest(share, {SHARE_FLOOR!r}) / greatest(base_share, {SHARE_FLOOR!r}))) AS psi
FROM h JOIN base ON h.model_version = base.model_version AND h.bin = base.bin
GROUP BY 1, 2
"""


# ---- where models err -------------------------------------------------------------

def _applied_scores(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Evaluation rows with columns of their application's current version, null where it is absent."""
    apps = latest_rows(read_applications(spark, root).select("id", "received_at", *columns), "id", ["received_at"],
                       count_versions=False)
    rows = ev.with_prediction(ev.evaluation_rows(_scores(spark, root)))
    return rows.join(apps.select(F.col("id").alias("application_id"), *columns), "application_id", "left")


def branch_score_gap(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted against observed denials per branch and model version.

    A positive gap marks a branch where the model predicts too many denials. Scores
    without a known branch form one row per version.
    """
    branches = read_table(spark, root, "branches").select("branch_id", "branch_name")
    # Summed per id first: the join then has one row per branch, however large the branch.
    sums = _applied_scores(spark, root, ["branch_id"]).groupBy("model_version", "branch_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.sum("label").alias("d"))
    known = sums.withColumnRenamed("branch_id", "applied_at_branch").join(
        branches, F.col("applied_at_branch") == F.col("branch_id"), "left")
    rows, mean, rate = F.sum("n"), F.sum("s") / F.sum("n"), F.sum("d") / F.sum("n")
    return known.groupBy("branch_id", "branch_name", "model_version").agg(
        rows.alias("rows"), mean.alias("mean_score"), rate.alias("denial_rate"), (mean - rate).alias("gap"))


BRANCH_SCORE_GAP_SQL = """
WITH scored AS (SELECT * FROM model_scores WHERE score IS NOT NULL AND actual_status IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY application_id, model_version
                                           ORDER BY scored_at DESC, score_id DESC) = 1),
app AS (SELECT id, branch_id FROM applications
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)
SELECT b.branch_id, b.branch_name, s.model_version, count(*)::BIGINT AS rows, avg(s.score) AS mean_score,
       avg(s.actual_status) AS denial_rate, avg(s.score) - avg(s.actual_status) AS gap
FROM scored s LEFT JOIN app a ON a.id = s.application_id LEFT JOIN branches b ON b.branch_id = a.branch_id
GROUP BY ALL
"""

FAIRNESS_ATTRIBUTES = ["gender", "age", "senior_age"]


def group_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Observed, predicted and wrong denials per gender and age group, to check models for fairness.

    Group values are compared without outer spaces and case; missing and empty ones are
    one group, null.
    """
    tidy = lambda c: F.nullif(F.lower(trimmed(c)), F.lit(""))
    groups = F.array(*[F.struct(F.lit(c).alias("attribute"), tidy(F.col(c)).alias("group_value")) for c in FAIRNESS_ATTRIBUTES])
    rows = _applied_scores(spark, root, FAIRNESS_ATTRIBUTES).select("model_version", "label", "predicted", F.inline(groups))
    share = lambda of, among: F.try_divide(F.sum((of & among).cast("int")), F.sum(among.cast("int")))
    denied, predicted, every = F.col("label") == 1, F.col("predicted") == 1, F.lit(True)
    return rows.groupBy("model_version", "attribute", "group_value").agg(
        F.count(F.lit(1)).alias("rows"), share(denied, every).alias("denial_rate"), share(predicted, every).alias("predicted_rate"),
        share(predicted, ~denied).alias("wrong_denial_rate"), share(~predicted, denied).alias("missed_denial_rate"))


GROUP_ERROR_RATES_SQL = """
WITH scored AS (SELECT *, (score >= 0.5)::INT AS predicted FROM model_scores WHERE score IS NOT NULL AND actual_status IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY application_id, model_version
                                           ORDER BY scored_at DESC, score_id DESC) = 1),
app AS (SELECT id, gender, age, senior_age FROM applications
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
both_ AS (SELECT * FROM scored s LEFT JOIN app a ON a.id = s.application_id),
long AS (SELECT *, 'gender' AS attribute, gender AS v FROM both_ UNION ALL SELECT *, 'age', age FROM both_
         UNION ALL SELECT *, 'senior_age', senior_age FROM both_)
SELECT model_version, attribute, nullif(lower(trim(v)), '') AS group_value, count(*)::BIGINT AS rows,
       avg(actual_status) AS denial_rate, avg(predicted) AS predicted_rate,
       avg(predicted) FILTER (WHERE actual_status = 0) AS wrong_denial_rate,
       avg(1 - predicted) FILTER (WHERE actual_status = 1) AS missed_denial_rate
FROM long GROUP BY ALL
"""

CHAMPION_CHALLENGER_TEST_SQL = f"""
WITH {EVAL_CTE},
p AS (SELECT a.model_version AS version_a, b.model_version AS version_b, a.application_id AS app, a.label, a.label <> b.label AS conflicts,
             a.score AS sa, b.score AS sb
      FROM e a JOIN e b ON a.application_id = b.application_id AND a.model_version < b.model_version),
s AS (SELECT version_a, version_b, app, label, side, CASE side WHEN 'a' THEN sa ELSE sb END AS score
      FROM p, (VALUES ('a'), ('b')) v(side) WHERE NOT conflicts),
r AS (SELECT *, count(*) FILTER (WHERE label = 0) OVER below AS neg_upto, count(*) FILTER (WHERE label = 1) OVER below AS pos_upto,
             count(*) FILTER (WHERE label = 0) OVER here AS neg_here, count(*) FILTER (WHERE label = 1) OVER here AS pos_here,
             count(*) FILTER (WHERE label = 0) OVER every AS n, count(*) FILTER (WHERE label = 1) OVER every AS p
      FROM s WINDOW below AS (PARTITION BY version_a, version_b, side ORDER BY score RANGE UNBOUNDED PRECEDING),
                    here AS (PARTITION BY version_a, version_b, side, score), every AS (PARTITION BY version_a, version_b, side)),
w AS (SELECT version_a, version_b, app, label, side,
             CASE WHEN label = 1 THEN (neg_upto - neg_here / 2) / nullif(n, 0) ELSE (p - pos_upto + pos_here / 2) / nullif(p, 0) END AS win FROM r),
g AS (SELECT x.version_a, x.version_b, x.label, x.win AS a, y.win AS b FROM w x JOIN w y USING (version_a, version_b, app)
      WHERE x.side = 'a' AND y.side = 'b'),
v AS (SELECT version_a, version_b, avg(a) FILTER (WHERE label = 1) AS auc_a, avg(b) FILTER (WHERE label = 1) AS auc_b,
             sqrt(var_samp(b - a) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 1)
                  + var_samp(b - a) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 0)) AS std_error
      FROM g GROUP BY 1, 2),
n AS (SELECT version_a, version_b, count(*) FILTER (WHERE NOT conflicts)::BIGINT AS applications, count(*) FILTER (WHERE conflicts)::BIGINT AS conflicting
      FROM p GROUP BY 1, 2)
SELECT version_a, version_b, applications, conflicting, auc_a, auc_b, auc_b - auc_a AS auc_gain, std_error FROM n LEFT JOIN v USING (version_a, version_b)
"""
