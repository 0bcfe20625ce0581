"""Daily summaries that can be merged, so that any span of days is answered without its rows.

A summary holds a day's row count, a HyperLogLog sketch of its ids and a KLL sketch of each
number. A sketch's size depends on its accuracy, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.expressions import utc_date

#: Logarithm of the HyperLogLog registers (error about 0.8 %), and the KLL size (rank error about 0.7 %).
REGISTERS, KLL_SIZE = 14, 400


def daily_summaries(rows: DataFrame, at: str, key: str, numbers: Sequence[str]) -> DataFrame:
    """One row per UTC day of `at`: `day`, `records`, the sketch `ids` and a sketch per whole number."""
    return rows.where(F.col(at).isNotNull()).groupBy(utc_date(at).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg(key, REGISTERS).alias("ids"),
        *[F.kll_sketch_agg_bigint(F.col(c).cast("bigint"), KLL_SIZE).alias(c) for c in numbers])


def summarise_spans(summaries: DataFrame, spans: DataFrame, quantiles: dict[str, tuple[str, float]]) -> DataFrame:
    """Answer each span of days (`first_day` to `last_day`) from daily summaries alone.

    `quantiles` maps a result's name to a number and its share, such as the median: ("income",
    0.5). Returns the spans' columns, `records`, `distinct_ids` and the quantiles, null where
    there is no value. Spans without a day in the summaries are absent.
    """
    numbers = sorted({column for column, _ in quantiles.values()})
    merged = (spans.join(F.broadcast(summaries), F.col("day").between(F.col("first_day"), F.col("last_day")))
              .groupBy(*spans.columns)
              .agg(F.sum("records").alias("records"), F.hll_union_agg("ids").alias("ids"), *[F.kll_merge_agg_bigint(c).alias(c) for c in numbers]))
    value = lambda c, share: F.when(F.kll_sketch_get_n_bigint(c) > 0, F.kll_sketch_get_quantile_bigint(c, F.lit(share))).cast("double")
    return merged.select(*spans.columns, "records", F.hll_sketch_estimate("ids").alias("distinct_ids"),
                         *[value(c, share).alias(name) for name, (c, share) in quantiles.items()])
