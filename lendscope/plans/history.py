"""Jobs over record versions: current rows, decisions, branches, arrival timing."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.expressions import safe_div, utc_date, utc_month
from lendscope.functions.quantiles import approx_quantiles
from lendscope.operators import versions
from lendscope.operators.summaries import daily_summaries, summarise_spans
from lendscope.session import scratch_path
from lendscope.sources.sinks import publish_version
from lendscope.sources.tables import read_applications, read_table

LATE_SECONDS = 86_400


def current_applications(spark: SparkSession, root: str, count_versions: bool = False,
                         columns: list[str] | None = None) -> DataFrame:
    """One row per application id: the most recently received record.

    With `columns`, only those (plus id and received_at) are read and carried, so
    the scan prunes every other column of the wide table.
    """
    raw = read_applications(spark, root)
    if columns is not None:
        raw = raw.select("id", "received_at", *[c for c in columns if c not in ("id", "received_at")])
    return versions.latest_rows(raw, "id", ["received_at"], count_versions=count_versions)


def latest_application_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every application, published as the table that replaces the
    previous current-version table of the same input folder, and read back."""
    current = current_applications(spark, root, count_versions=True)
    return publish_version(current, store_name("current_applications", root),
                           scratch_path(spark, "current_applications"))


def store_name(kind: str, root: str) -> str:
    """Catalog name of a published table derived from the input folder."""
    return f"{kind}_{hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:10]}"


LATEST_APPLICATION_ROWS_SQL = """
SELECT a.*, v.versions::BIGINT AS versions
FROM (SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1) a
JOIN (SELECT id, count(DISTINCT received_at) AS versions FROM applications GROUP BY id) v USING (id)
"""

_CURRENT_CTE = """cur AS (SELECT * FROM applications
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)"""


def apply_status_updates(spark: SparkSession, root: str) -> DataFrame:
    """Relabel current applications with their latest known decision.

    The relabelled table (status replaced by the final decision) is written as a
    table; the returned report lists each id's original and final decision.
    """
    current = current_applications(spark, root)
    updates = read_table(spark, root, "status_updates")
    relabelled = versions.relabel(current, updates, "id")
    stored = publish_version(
        relabelled.drop("status").withColumnRenamed("final_status", "status")
        .select(*current.columns, "original_status", "update_id", "changed"),
        store_name("relabelled_applications", root), scratch_path(spark, "relabelled"))
    return stored.select("id", "original_status", F.col("status").alias("final_status"),
                         "update_id", "changed")


APPLY_STATUS_UPDATES_SQL = f"""
WITH {_CURRENT_CTE},
u AS (SELECT * FROM status_updates WHERE status IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY application_id
                                 ORDER BY decided_at DESC, update_id DESC) = 1)
SELECT cur.id, cur.status AS original_status, coalesce(u.status, cur.status) AS final_status,
       u.update_id, coalesce(u.status, cur.status) <> cur.status AS changed
FROM cur LEFT JOIN u ON cur.id = u.application_id
"""


def denial_rate_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return versions.denial_rate_by_branch(
        current_applications(spark, root, columns=["branch_id", "status"]),
        read_table(spark, root, "branches"))


DENIAL_RATE_BY_BRANCH_SQL = f"""
WITH {_CURRENT_CTE},
j AS (SELECT b.branch_id AS bid, b.branch_name, b.channel, cur.status
      FROM cur LEFT JOIN branches b ON cur.branch_id = b.branch_id)
SELECT bid AS branch_id, branch_name, channel, count(*)::BIGINT AS applications,
       count(*) FILTER (WHERE status = 1)::BIGINT AS denied,
       (count(*) FILTER (WHERE status = 1))::DOUBLE / count(*) AS denial_rate
FROM j GROUP BY 1, 2, 3
"""


def applications_at_closed_branches(spark: SparkSession, root: str) -> DataFrame:
    return versions.applications_at_closed_branches(
        current_applications(spark, root, columns=["branch_id", "applied_at"]),
        read_table(spark, root, "branches"))


APPLICATIONS_AT_CLOSED_BRANCHES_SQL = f"""
WITH {_CURRENT_CTE}
SELECT cur.id, cur.branch_id, cur.applied_at, b.closed_on,
       (cur.applied_at::DATE - b.closed_on)::INT AS days_after
FROM cur JOIN branches b ON cur.branch_id = b.branch_id
WHERE b.closed_on IS NOT NULL AND cur.applied_at::DATE >= b.closed_on
"""


def monthly_denial_trend(spark: SparkSession, root: str) -> DataFrame:
    current = current_applications(spark, root,
                                   columns=["applied_at", "loan_type", "status", "loan_amount"])
    return (current.groupBy(utc_month("applied_at").alias("month"), "loan_type")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(F.col("status") == 1).cast("long").alias("denied"),
                 F.avg("loan_amount").alias("mean_loan_amount"))
            .select("month", "loan_type", "applications", "denied",
                    safe_div(F.col("denied"), F.col("applications")).alias("denial_rate"),
                    "mean_loan_amount"))


MONTHLY_DENIAL_TREND_SQL = f"""
WITH {_CURRENT_CTE}
SELECT date_trunc('month', applied_at)::DATE AS month, loan_type,
       count(*)::BIGINT AS applications, count(*) FILTER (WHERE status = 1)::BIGINT AS denied,
       (count(*) FILTER (WHERE status = 1))::DOUBLE / count(*) AS denial_rate,
       avg(loan_amount) AS mean_loan_amount
FROM cur GROUP BY 1, 2
"""


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay per application month: volume, late rows, maximum and p99 lag."""
    raw = read_applications(spark, root)
    lag = ((F.unix_micros("received_at") - F.unix_micros("applied_at")).cast("double")
           / F.lit(1e6))
    rows = raw.select(utc_month("applied_at").alias("month"), lag.alias("lag"))
    stats = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > LATE_SECONDS).cast("long").alias("late_rows"),
        F.max("lag").alias("max_lag_s"))
    p99 = approx_quantiles(rows, ["month"], "lag", {"p99_lag_s": 0.99}, 1e-3).drop("n")
    return stats.join(p99, "month", "left").select("month", "rows", "late_rows", "max_lag_s",
                                                   "p99_lag_s")


def status_update_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Messages per normalised source and UTC arrival day, with late and withdrawn counts.

    Repeated deliveries are identical rows, so grouping by update_id first gives the
    distinct counts with two plain aggregations instead of several distinct counts.
    """
    up = read_table(spark, root, "status_updates")
    late = (F.unix_micros("received_at") - F.unix_micros("decided_at")) > LATE_SECONDS * 1_000_000
    per_update = (up.select(F.lower(F.trim("source")).alias("source"),
                            utc_date("received_at").alias("day"), "update_id",
                            late.alias("_late"), F.col("status").isNull().alias("_wd"))
                  .groupBy("source", "day", "update_id", "_late", "_wd")
                  .agg(F.count(F.lit(1)).alias("_m")))
    return per_update.groupBy("source", "day").agg(
        F.sum("_m").cast("long").alias("messages"),
        F.count(F.lit(1)).cast("long").alias("distinct_updates"),
        F.count_if("_late").cast("long").alias("late"),
        F.count_if("_wd").cast("long").alias("withdrawn"))


STATUS_UPDATE_BACKLOG_SQL = """
WITH s AS (SELECT lower(trim(source)) AS source, received_at::DATE AS day, update_id,
                  epoch_us(received_at) - epoch_us(decided_at) > 86400000000 AS late,
                  status IS NULL AS wd
           FROM status_updates)
SELECT source, day, count(*)::BIGINT AS messages, count(DISTINCT update_id)::BIGINT AS distinct_updates,
       count(DISTINCT update_id) FILTER (WHERE late)::BIGINT AS late,
       count(DISTINCT update_id) FILTER (WHERE wd)::BIGINT AS withdrawn
FROM s GROUP BY 1, 2
"""


def income_median_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Approximate income quartiles per (region, status) over current rows."""
    current = current_applications(spark, root, columns=["region", "status", "income"])
    return approx_quantiles(current, ["region", "status"], "income",
                            {"q25": 0.25, "q50": 0.5, "q75": 0.75}, 0.01)


# ---- risk bands ------------------------------------------------------------------------

# Credit-score bands as commonly published for consumer scores (lower bounds), and
# loan-to-value bands (upper bounds, percent) used in mortgage pricing.
CREDIT_SCORE_BANDS = [(300, "poor"), (580, "fair"), (670, "good"), (740, "very_good"),
                      (800, "exceptional")]
LTV_BANDS = [(80.0, "<=80"), (90.0, "80-90"), (95.0, "90-95")]


def _credit_band(c):
    band = F.lit(None).cast("string")
    for lower, name in CREDIT_SCORE_BANDS:
        band = F.when(c >= lower, F.lit(name)).otherwise(band)
    return F.when(c.isNull(), "unknown").otherwise(F.coalesce(band, F.lit("below_300")))


def _ltv_band(x):
    band = F.lit(">95")
    for upper, name in reversed(LTV_BANDS):
        band = F.when(x <= upper, F.lit(name)).otherwise(band)
    return F.when(x.isNull() | F.isnan(x), "unknown").otherwise(band)


def denial_rate_by_risk_band(spark: SparkSession, root: str) -> DataFrame:
    """Applications, denials and denial rate per credit-score band and loan-to-value band.

    Reads the current version of each application; a missing score or ratio forms
    an 'unknown' band rather than being dropped.
    """
    current = current_applications(spark, root, columns=["credit_score", "ltv", "status"])
    return (current.groupBy(_credit_band(F.col("credit_score")).alias("credit_band"),
                            _ltv_band(F.col("ltv")).alias("ltv_band"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(F.col("status") == 1).cast("long").alias("denied"))
            .withColumn("denial_rate", safe_div(F.col("denied"), F.col("applications"))))


def _band_sql(column: str, bands, upper: bool) -> str:
    if upper:
        parts = " ".join(f"WHEN {column} <= {b!r} THEN '{n}'" for b, n in bands)
        return (f"CASE WHEN {column} IS NULL OR isnan({column}) THEN 'unknown' {parts} "
                f"ELSE '>95' END")
    parts = " ".join(f"WHEN {column} >= {b} THEN '{n}'" for b, n in reversed(bands))
    return f"CASE WHEN {column} IS NULL THEN 'unknown' {parts} ELSE 'below_300' END"


DENIAL_RATE_BY_RISK_BAND_SQL = f"""
WITH {_CURRENT_CTE}
SELECT {_band_sql('credit_score', CREDIT_SCORE_BANDS, False)} AS credit_band,
       {_band_sql('ltv', LTV_BANDS, True)} AS ltv_band,
       count(*)::BIGINT AS applications, count(*) FILTER (WHERE status = 1)::BIGINT AS denied,
       (count(*) FILTER (WHERE status = 1))::DOUBLE / count(*) AS denial_rate
FROM cur GROUP BY 1, 2
"""


def rolling_arrival_summary(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Volume, distinct applications, median income and high loan amounts of the `days` days ending with each day.

    The applications are read once, to save a summary per day. Every span is answered from these.
    """
    arrived = read_applications(spark, root).select("id", "received_at", "income", "loan_amount").dropDuplicates(["id", "received_at"])
    path = scratch_path(spark, "daily_arrivals")
    daily_summaries(arrived, "received_at", "id", ["income", "loan_amount"]).write.partitionBy("day").parquet(path)
    summaries = spark.read.parquet(path)
    spans = summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))
    answers = summarise_spans(summaries, spans, {"median_income": ("income", 0.5), "p90_loan_amount": ("loan_amount", 0.9)})
    return answers.withColumnRenamed("last_day", "day").drop("first_day")
