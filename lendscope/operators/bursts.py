"""Bursts: events of one key in quick succession, merged as further events come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_spans(events: DataFrame, key: str, at: str, gap: int) -> DataFrame:
    """Events as spans (`key`, `started_at`, `ended_at`, `updates`), few per key however many events it has.

    Time is cut into cells as long as the gap of `gap` seconds. Events of one cell lie less than
    a gap apart, so they belong to one burst whatever else there is. Events without a time are
    left out.
    """
    cell = F.floor(F.unix_micros(at) / F.lit(gap * 1_000_000)).alias("_cell")
    return events.where(F.col(at).isNotNull()).groupBy(key, cell).agg(
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("updates")).drop("_cell")


def merge_spans(spans: DataFrame, key: str, gap: int) -> DataFrame:
    """Join spans of a key that lie less than `gap` seconds apart."""
    in_order = Window.partitionBy(key).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("started_at") - F.unix_micros(reached) >= gap * 1_000_000, F.lit(True))
    burst = F.sum(F.col("_starts").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spans.withColumn("_starts", starts).withColumn("_burst", burst).groupBy(key, "_burst")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("updates").alias("updates")).drop("_burst"))
