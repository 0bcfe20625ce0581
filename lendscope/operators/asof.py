"""As-of join: give each event the record that was in force at its moment.

A plain join on the key would pair every event with every record of its key. Here both
tables are laid in one line per key, ordered by time, and a running maximum carries the
latest record along. So that no key is too long for a task, time is cut into spans that hold
a bounded number of rows of all keys together; each span starts with the record that the
spans before it left behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of both tables that a span of time may hold on average.
SPAN_ROWS = 20_000_000


def _spans(tables: Sequence[tuple[DataFrame, Column]], span_rows: int):
    """Number of spans, and a function from a time to its span."""
    found = [rows.agg(F.min(time), F.max(time), F.count(time)).first() for rows, time in tables]
    first, last = (pick((r[i] for r in found if r[i] is not None), default=0) for i, pick in ((0, min), (1, max)))
    spans = sum(r[2] for r in found) // span_rows + 1
    return spans, lambda time: F.floor((time - F.lit(first)) * F.lit(spans / (last - first + 1))).cast("int")


def as_of_join(events: DataFrame, records: DataFrame, key: Sequence[str], at: str, since: str, columns: Sequence[str],
               tie: str | None = None, following: bool = False, strict: bool = False, span_rows: int = SPAN_ROWS) -> DataFrame:
    """`events` with `columns` of the latest record of the same key whose `since` is at or before `at`.

    `at` and `since` are timestamps. Of records with equal `since`, the one with the largest
    `tie` counts. With `following`, the earliest record at or after `at` is taken instead; with
    `strict`, a record of exactly that moment is not. An event without such a record, without a
    key or without a time stays, with nulls. Every event row is returned once.
    """
    micros = lambda c: F.unix_micros(c) * (-1 if following else 1)
    keyed = [F.col(k).isNotNull() for k in key]
    known = records.where(F.col(since).isNotNull())
    for present in keyed:
        known = known.where(present)
    spans, span = _spans([(events, micros(at)), (known, micros(since))], span_rows)
    version = F.struct(micros(since).alias("_time"), F.col(tie or since).alias("_tie"), *columns)
    known = known.select(*key, micros(since).alias("_at"), F.lit(int(strict)).alias("_turn"), version.alias("_version"))
    known = known.withColumn("_span", span(F.col("_at")))
    asked = events.select(*key, micros(at).alias("_at"), F.lit(int(not strict)).alias("_turn"), F.struct(*events.columns).alias("_event"))
    asked = asked.withColumn("_span", span(F.col("_at")))
    line = asked.unionByName(known, allowMissingColumns=True)
    if spans > 1:
        place = [*key, "_span"]
        ends = known.select(*place, "_version").unionByName(asked.select(*place), allowMissingColumns=True).groupBy(*place).agg(
            F.max("_version").alias("_version"))
        before = Window.partitionBy(*key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
        carried = ends.select(*place, F.max("_version").over(before).alias("_version")).where(F.col("_version").isNotNull())
        line = line.unionByName(carried, allowMissingColumns=True)  # without a time, so first in its span
    so_far = Window.partitionBy(*key, "_span").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("_found", F.max("_version").over(so_far)).where(F.col("_event").isNotNull())
    usable = F.col(f"_event.{at}").isNotNull()
    for k in key:
        usable &= F.col(f"_event.{k}").isNotNull()
    return found.select("_event.*", *[F.when(usable, F.col(f"_found.{c}")).alias(c) for c in columns])
