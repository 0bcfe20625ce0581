"""Record versions: current rows per id, decision updates, merges and branch joins.

Applications arrive more than once (exact repeats and later corrections), and
decisions change through an update feed. These operators reduce each id to its
current version with a single hash aggregate (`max` of a struct ordered by the
version columns), which needs no sort and stays cheap for ids with many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.expressions import safe_div, utc_date
from lendscope.operators.asof import as_of_join
from lendscope.operators.evaluation import latest_per_key


def latest_rows(df: DataFrame, key: str = "id", order: Sequence[str] = ("received_at",),
                count_versions: bool = True) -> DataFrame:
    """One row per key: the row with the greatest `order`, all columns kept and typed.

    With count_versions, `versions` counts distinct values of the order columns.
    """
    columns = df.columns
    packed = F.struct(*[F.col(c) for c in list(order) + [c for c in columns if c not in order]])
    aggs = [F.max(packed).alias("_last")]
    if count_versions:
        aggs.append(F.count_distinct(*[F.col(c) for c in order]).alias("versions"))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(f"_last.{c}").alias(c) if c != key else F.col(key) for c in columns]
    return out.select(*cols, *(["versions"] if count_versions else []))


def latest_decisions(updates: DataFrame) -> DataFrame:
    """Per application, the update with the latest decided_at (ties: larger update_id)
    among those with a known status."""
    known = updates.where(F.col("status").isNotNull())
    return latest_per_key(known, ["application_id"], ["decided_at", "update_id"], ["status"])


def relabel(current: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Current applications with original_status, final_status, update_id and changed.

    Updates for ids absent from `current` are dropped by the join; repeated
    messages are identical rows, so they cannot change the latest decision.
    """
    dec = latest_decisions(updates).select(
        F.col("application_id").alias(key), F.col("status").alias("_new"),
        F.col("update_id"))
    out = current.join(dec, key, "left")
    final = F.coalesce(F.col("_new"), F.col("status"))
    return out.select(*[c for c in current.columns], F.col("status").alias("original_status"),
                      final.alias("final_status"), "update_id",
                      (final != F.col("status")).alias("changed"))


def decision_periods(updates: DataFrame, path: str) -> DataFrame:
    """Merge each application's updates into periods with the same status, null being one too.

    Of updates decided at the same moment, the one with the largest update_id counts. A period
    lasts until the next one starts (`valid_to`, null for the last). The starts are written to
    `path`, as three steps use them. All of them are as-of joins, so an application with very
    many updates is spread over tasks.
    """
    key = ["application_id"]
    counted = latest_per_key(updates, ["application_id", "decided_at"], ["update_id"], ["status"])
    counted = counted.select("application_id", "decided_at", "status", F.lit(True).alias("_there"))
    before = counted.select("application_id", F.col("decided_at").alias("_since"), F.col("status").alias("_status"), F.col("_there").alias("_follows"))
    seen = as_of_join(counted, before, key, "decided_at", "_since", ["_status", "_follows"], strict=True)
    seen = seen.withColumn("_starts", F.col("_follows").isNull() | ~F.col("status").eqNullSafe(F.col("_status")))
    seen.select("application_id", "decided_at", "status", "_starts").write.parquet(path)
    seen = updates.sparkSession.read.parquet(path)
    starts = seen.where("_starts").select("application_id", F.col("decided_at").alias("valid_from"), "status")
    sizes = as_of_join(seen.select("application_id", "decided_at"), starts.select("application_id", "valid_from"), key, "decided_at",
                       "valid_from", ["valid_from"]).groupBy("application_id", "valid_from").agg(F.count(F.lit(1)).alias("updates"))
    ends = starts.select("application_id", F.col("valid_from").alias("valid_to"))
    periods = as_of_join(starts, ends, key, "valid_from", "valid_to", ["valid_to"], following=True, strict=True)
    return periods.join(sizes, ["application_id", "valid_from"]).select("application_id", "valid_from", "valid_to", "status", "updates")


def upsert_by_key(store: DataFrame, batch: DataFrame, key: str = "id",
                  batch_order: Sequence[str] = ("file_name", "line_no"),
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Merge a batch into a store: batch rows replace stored rows of the same key.

    The batch keeps its last row per key (greatest `batch_order`); the store keeps
    ids absent from the batch. Applying the same batch again gives the same rows,
    because batch rows always win and the store side only contributes other ids.
    """
    columns = list(columns or [c for c in batch.columns if c not in batch_order])
    last = latest_per_key(batch, [key], list(batch_order), columns)
    incoming = last.select(*columns, F.lit("batch").alias("origin"))
    kept = store.join(last.select(key), key, "left_anti").select(*columns,
                                                                 F.lit("store").alias("origin"))
    return incoming.unionByName(kept)


def with_branch(rows: DataFrame, branches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left-join branch attributes. The branch table has a fixed, small row count (one
    row per branch), so it is broadcast and the large side is never shuffled for it."""
    b = branches.select("branch_id", *columns)
    return rows.join(F.broadcast(b), "branch_id", "left")


def denial_rate_by_branch(current: DataFrame, branches: DataFrame) -> DataFrame:
    """Applications, denials and rate per branch; unknown or missing branches as null.

    Rows are aggregated per branch_id first (partial aggregation absorbs a branch
    holding a large share of rows), so only one row per branch meets the join.
    """
    per = current.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("status") == 1).alias("denied"))
    b = branches.select("branch_id", "branch_name", "channel", F.lit(True).alias("_known"))
    joined = per.join(F.broadcast(b), "branch_id", "left")
    known = F.col("_known").isNotNull()
    keyed = joined.select(F.when(known, F.col("branch_id")).alias("branch_id"),
                          F.when(known, F.col("branch_name")).alias("branch_name"),
                          F.when(known, F.col("channel")).alias("channel"),
                          "applications", "denied")
    return (keyed.groupBy("branch_id", "branch_name", "channel")
            .agg(F.sum("applications").cast("long").alias("applications"),
                 F.sum("denied").cast("long").alias("denied"))
            .withColumn("denial_rate", safe_div(F.col("denied"), F.col("applications"))))


def applications_at_closed_branches(current: DataFrame, branches: DataFrame) -> DataFrame:
    """Applications dated (UTC) on or after their branch's closing date."""
    b = branches.where(F.col("closed_on").isNotNull()).select("branch_id", "closed_on")
    day = utc_date("applied_at")
    return (current.join(F.broadcast(b), "branch_id")
            .where(day >= F.col("closed_on"))
            .select("id", "branch_id", "applied_at", "closed_on",
                    F.datediff(day, F.col("closed_on")).alias("days_after")))
