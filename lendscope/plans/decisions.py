"""Jobs over the history of decisions: what held when, for how long, and after what wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.expressions import safe_div, trimmed
from lendscope.operators.asof import as_of_join
from lendscope.operators.versions import decision_periods
from lendscope.plans.history import current_applications
from lendscope.session import scratch_path
from lendscope.sources.tables import read_table

DAY_SECONDS = 86_400


def decision_at_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Each score with the decision that was in force when the model made it.

    A score given after the decision is no forecast, so this tells which scores may count
    when a model is judged. A withdrawn decision is in force as null.
    """
    scores = (read_table(spark, root, "model_scores").drop("actual_status").dropDuplicates(["score_id"]))
    updates = read_table(spark, root, "status_updates").select(
        "application_id", "update_id", F.col("status").alias("decided_status"), "decided_at")
    return as_of_join(scores, updates, ["application_id"], "scored_at", "decided_at",
                      ["update_id", "decided_status", "decided_at"], tie="update_id")


DECISION_AT_SCORING_SQL = """
WITH u AS (SELECT application_id, decided_at, max(update_id) AS update_id, arg_max({'s': status}, update_id).s AS decided_status
           FROM status_updates GROUP BY 1, 2),
s AS (SELECT DISTINCT score_id, application_id, model_version, score, scored_at FROM model_scores)
SELECT s.*, u.update_id, u.decided_status, u.decided_at
FROM s ASOF LEFT JOIN u ON s.application_id = u.application_id AND s.scored_at >= u.decided_at
"""


def decision_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per application and unbroken period in which the same decision held."""
    return decision_periods(read_table(spark, root, "status_updates"), scratch_path(spark, "decision_starts"))


DECISION_HISTORY_SQL = """
WITH u AS (SELECT application_id, decided_at, arg_max({'s': status}, update_id).s AS status FROM status_updates GROUP BY 1, 2),
f AS (SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
      FROM u WINDOW w AS (PARTITION BY application_id ORDER BY decided_at)),
p AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY application_id ORDER BY decided_at) AS period FROM f),
g AS (SELECT application_id, period, min(decided_at) AS valid_from, any_value(status) AS status, count(*)::BIGINT AS updates FROM p GROUP BY 1, 2)
SELECT application_id, valid_from, lead(valid_from) OVER (PARTITION BY application_id ORDER BY valid_from) AS valid_to, status, updates
FROM g
"""


def time_to_decision(spark: SparkSession, root: str) -> DataFrame:
    """Share of applications still undecided after each day, per loan type (Kaplan-Meier estimate).

    An application without a decision counts as waiting until the last message arrived, then
    leaves the estimate: it neither shortens the wait nor drops out from the start.
    """
    updates = read_table(spark, root, "status_updates")
    last = updates.agg(F.max("received_at")).first()[0]
    waits = current_applications(spark, root, columns=["applied_at", "loan_type"]).select(
        F.col("id").alias("application_id"), "applied_at", F.nullif(F.lower(trimmed("loan_type")), F.lit("")).alias("loan_type"))
    decisions = updates.where(F.col("status").isNotNull()).select("application_id", "decided_at")
    waits = as_of_join(waits, decisions, ["application_id"], "applied_at", "decided_at", ["decided_at"], following=True)
    until = F.coalesce("decided_at", F.lit(last).cast("timestamp"))
    day = F.floor((F.unix_micros(until) - F.unix_micros("applied_at")) / (DAY_SECONDS * 1_000_000)).cast("int")
    days = (waits.where(until >= F.col("applied_at")).groupBy("loan_type", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("ended"), F.count("decided_at").alias("decided")))
    # From here on there is a row per loan type and day.
    later = Window.partitionBy("loan_type").orderBy(F.desc("day"))
    so_far = Window.partitionBy("loan_type").orderBy("day")
    return (days.withColumn("at_risk", F.sum("ended").over(later)).where(F.col("decided") > 0)
            .select("loan_type", "day", "at_risk", "decided",
                    F.product(1 - F.col("decided") / F.col("at_risk")).over(so_far).alias("undecided_share")))


TIME_TO_DECISION_SQL = """
WITH cur AS (SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
w AS (SELECT id, any_value(nullif(lower(trim(loan_type)), '')) AS loan_type, any_value(applied_at) AS applied_at,
             min(decided_at) FILTER (WHERE u.status IS NOT NULL AND decided_at >= applied_at) AS decided_at
      FROM cur LEFT JOIN status_updates u ON u.application_id = cur.id GROUP BY id),
t AS (SELECT loan_type, decided_at IS NOT NULL AS decided,
             ((epoch_us(coalesce(decided_at, (SELECT max(received_at) FROM status_updates))) - epoch_us(applied_at)) // 86400000000)::INT AS day
      FROM w WHERE decided_at IS NOT NULL OR applied_at <= (SELECT max(received_at) FROM status_updates)),
d AS (SELECT loan_type, day, count(*) AS ended, count(*) FILTER (WHERE decided) AS decided FROM t GROUP BY 1, 2),
r AS (SELECT *, sum(ended) OVER (PARTITION BY loan_type ORDER BY day DESC) AS at_risk FROM d)
SELECT loan_type, day, at_risk::BIGINT AS at_risk, decided::BIGINT AS decided,
       product(1 - decided / at_risk) OVER (PARTITION BY loan_type ORDER BY day) AS undecided_share
FROM r WHERE decided > 0
"""


def denial_rate_cube(spark: SparkSession, root: str) -> DataFrame:
    """Denial rates by property region, loan purpose and loan type, with every subtotal.

    `by_region`, `by_purpose` and `by_type` tell what a row is split by, so a missing value
    (null, and split by) differs from a total (null, and not split by).
    """
    levels = {"by_region": "region", "by_purpose": "loan_purpose", "by_type": "loan_type"}
    current = current_applications(spark, root, columns=[*levels.values(), "status"])
    # One row per combination first, so that the eight levels are built from few rows.
    cells = (current.groupBy(*[F.nullif(F.lower(trimmed(c)), F.lit("")).alias(c) for c in levels.values()])
             .agg(F.count(F.lit(1)).alias("applications"), F.count_if(F.col("status") == 1).alias("denied")))
    cube = cells.cube(*levels.values()).agg(
        *[(F.grouping(c) == 0).alias(flag) for flag, c in levels.items()],
        F.sum("applications").alias("applications"), F.sum("denied").alias("denied"))
    return cube.where(F.col("applications") > 0).withColumn("denial_rate", safe_div(F.col("denied"), F.col("applications")))


DENIAL_RATE_CUBE_SQL = """
WITH cur AS (SELECT nullif(lower(trim(region)), '') AS region, nullif(lower(trim(loan_purpose)), '') AS loan_purpose,
                    nullif(lower(trim(loan_type)), '') AS loan_type, status
             FROM applications QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)
SELECT region, loan_purpose, loan_type, grouping(region) = 0 AS by_region, grouping(loan_purpose) = 0 AS by_purpose,
       grouping(loan_type) = 0 AS by_type, count(*)::BIGINT AS applications, count(*) FILTER (WHERE status = 1)::BIGINT AS denied,
       (count(*) FILTER (WHERE status = 1))::DOUBLE / count(*) AS denial_rate
FROM cur GROUP BY CUBE (region, loan_purpose, loan_type) HAVING count(*) > 0
"""
