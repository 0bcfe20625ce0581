"""Exact and approximate quantiles that never hold a whole column in one task.

Spark's exact `percentile` / `percentile_disc` aggregates buffer every value of a
group in one task, which fails for a global median over a very large table. The
exact statistics here use a band method instead:

1. One mergeable pass computes, per group, the count and two approximate quantiles
   (`percentile_approx`) that bracket the wanted rank with a small safety margin.
2. A second pass counts the values below the band in one partial aggregate (they
   all collapse into a single null bucket before the shuffle) and keeps counts of
   the distinct values inside the band.
3. A running sum over the band's few distinct values finds the value at the rank.

Only the band's distinct values are ever sorted, so a hot group or a huge column
costs one scan and a tiny shuffle. Groups with fewer than `SMALL_GROUP` values use
their full range as the band, which keeps the method exact for small inputs too.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the bracketing sketch and the band's margin around p.
SKETCH_ACCURACY = 10_000
BAND_MARGIN = 3.0 / SKETCH_ACCURACY
# Below this many values a group's band is its whole range.
SMALL_GROUP = 20_000

RankFn = Callable[[Column], Column]


def lower_rank(p: float) -> RankFn:
    """1-based rank ceil(p n): the smallest value with at least p of all values at or below it."""
    return lambda n: F.greatest(F.lit(1), F.ceil(F.lit(p) * n)).cast("long")


def _band_bounds(values: DataFrame, keys: list[str], value: str,
                 probs: Sequence[float]) -> DataFrame:
    # One list of edges, so that a group keeps and shuffles a single sketch.
    edges = [max(0.0, p - BAND_MARGIN) for p in probs] + [min(1.0, p + BAND_MARGIN) for p in probs]
    stats = values.groupBy(*keys).agg(
        F.count(value).alias("_n"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.percentile_approx(value, edges, SKETCH_ACCURACY).alias("_edges"),
    )
    small = F.col("_n") < SMALL_GROUP
    return stats.select(
        *keys, "_n",
        *[F.when(small, F.col("_min")).otherwise(F.col("_edges")[i]).alias(f"_lo{i}")
          for i in range(len(probs))],
        *[F.when(small, F.col("_max")).otherwise(F.col("_edges")[len(probs) + i]).alias(f"_hi{i}")
          for i in range(len(probs))],
    )


def values_at_ranks(df: DataFrame, keys: Sequence[str], value: str,
                    targets: Sequence[tuple[str, float, RankFn]],
                    few_groups: bool = False) -> DataFrame:
    """Exact value at a 1-based rank per group, for several ranks at once.

    `df` holds the group columns `keys` and a numeric `value` column; nulls are
    ignored (turn NaN into null first). Each target is (name, p, rank_fn): p locates
    the band and rank_fn(n) gives the exact 1-based rank wanted for a group of n
    values, which must lie within a few ranks of p*n. Returns one row per group
    with at least one value: the keys, `n`, and one double column per target name.

    With few_groups (the groups are, say, the stacked column names, so their number
    is fixed by the schema), the per-group band bounds are broadcast to the scan;
    otherwise adaptive execution decides from their measured size.
    """
    keys = list(keys)
    if not keys:
        # A constant group key keeps the band join an equi-join.
        out = values_at_ranks(df.withColumn("_all", F.lit(0)), ["_all"], value, targets, True)
        return out.drop("_all")
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bounds = _band_bounds(values, keys, "_v", [p for _, p, _ in targets])
    spec = F.array(*[
        F.struct(F.lit(name).alias("name"), rank_fn(F.col("_n")).alias("rank"),
                 F.col(f"_lo{i}").alias("lo"), F.col(f"_hi{i}").alias("hi"))
        for i, (name, _, rank_fn) in enumerate(targets)
    ])
    wk = [f"_wk{i}" for i in range(len(keys))]
    wanted = bounds.select(*[F.col(k).alias(w) for k, w in zip(keys, wk)], "_n",
                           F.explode(spec).alias("_t")).select(
        *wk, "_n", "_t.name", "_t.rank", "_t.lo", "_t.hi")
    cond = [F.col(k).eqNullSafe(F.col(w)) for k, w in zip(keys, wk)]
    joined = values.join(F.broadcast(wanted) if few_groups else wanted, cond).select(*keys, "_n", "name", "rank", "lo", "hi", "_v")
    band = (joined.where(F.col("_v") <= F.col("hi"))
            .select(*keys, "_n", "name", "rank",
                    F.when(F.col("_v") >= F.col("lo"), F.col("_v")).alias("_b"))
            .groupBy(*keys, "_n", "name", "rank", "_b").agg(F.count(F.lit(1)).alias("_c")))
    w = (Window.partitionBy(*keys, "name").orderBy(F.col("_b").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (band.withColumn("_cum", F.sum("_c").over(w))
              .groupBy(*keys, "_n", "name")
              .agg(F.min(F.when(F.col("_cum") >= F.col("rank"), F.col("_b"))).alias("_x")))
    names = [name for name, _, _ in targets]
    # Every group has a value inside each band, so its count comes along and needs no pass of its own.
    wide = picked.groupBy(*keys, "_n").pivot("name", names).agg(F.first("_x"))
    return wide.select(*keys, F.col("_n").alias("n"), *[F.col(nm).cast("double").alias(nm) for nm in names])


def exact_lower_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                          probs: dict[str, float], few_groups: bool = False) -> DataFrame:
    """Per group, the observed value at rank ceil(p n) for each named p (exact)."""
    return values_at_ranks(df, keys, value, [(nm, p, lower_rank(p)) for nm, p in probs.items()],
                           few_groups)


def column_lower_quantiles(df: DataFrame, p: float) -> dict[str, float | None]:
    """The observed value at rank ceil(p n) of each column of doubles (exact); None without values.

    The band method for whole columns: they are aggregated side by side, and only values
    inside a band become rows. One band and one count per column reach the driver.
    """
    names = df.columns
    values = df.toDF(*[f"_{i}" for i in range(len(names))])
    sketch = [max(0.0, p - BAND_MARGIN), min(1.0, p + BAND_MARGIN)]
    stats = values.agg(*[
        F.struct(F.count(c).alias("n"), F.min(c).alias("min"), F.max(c).alias("max"),
                 F.percentile_approx(c, sketch, SKETCH_ACCURACY).alias("band")).alias(c) for c in values.columns]).first()
    bands = {c: (s["min"], s["max"]) if s["n"] < SMALL_GROUP else tuple(s["band"])
             for c, s in stats.asDict().items() if s["n"]}
    found = {c: lo for c, (lo, hi) in bands.items() if lo == hi}
    wide = {c: band for c, band in bands.items() if c not in found}
    if wide:
        below = values.agg(*[F.count_if(F.col(c) < lo).alias(c) for c, (lo, _) in wide.items()]).first()
        cells = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(max(1, math.ceil(p * stats[c]["n"])) - below[c]).alias("rank"),
                                   F.when(F.col(c).between(lo, hi), F.col(c)).alias("value"))
                          for c, (lo, hi) in wide.items()])
        counts = (values.select(F.inline(F.filter(cells, lambda x: x["value"].isNotNull())))
                  .groupBy("name", "rank", "value").agg(F.count(F.lit(1)).alias("rows")))
        upto = Window.partitionBy("name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        picked = (counts.withColumn("upto", F.sum("rows").over(upto)).where(F.col("upto") >= F.col("rank"))
                  .groupBy("name").agg(F.min("value").alias("value")))
        found |= {r["name"]: r["value"] for r in picked.collect()}
    return {name: found.get(c) for name, c in zip(names, values.columns)}


def interpolated_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                           probs: dict[str, float], few_groups: bool = False) -> DataFrame:
    """Per group, quantiles interpolated linearly at position (n - 1) p counted from 0.

    This is the usual "linear" definition (numpy's default, DuckDB's quantile_cont).
    """
    targets = []
    for nm, p in probs.items():
        below = (lambda q: lambda n: (F.floor((n - 1) * F.lit(q)) + 1).cast("long"))(p)
        above = (lambda q: lambda n: F.least(n, F.floor((n - 1) * F.lit(q)) + 2).cast("long"))(p)
        targets += [(f"{nm}__lo", p, below), (f"{nm}__hi", p, above)]
    exact = values_at_ranks(df, keys, value, targets, few_groups)
    out = [F.col(k) for k in keys] + [F.col("n")]
    for nm, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(p)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{nm}__lo"), F.col(f"{nm}__hi")
        out.append((lo + (hi - lo) * frac).alias(nm))
    return exact.select(*out)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: dict[str, float], relative_error: float) -> DataFrame:
    """Per group, observed values within about relative_error * n ranks of p n.

    One mergeable sketch per group (`percentile_approx`); NaN is treated as missing.
    The sketch is sized at a quarter of the allowed error so the bound holds with room.
    """
    accuracy = max(1, int(round(4.0 / relative_error)))
    x = F.col(value).cast("double")
    clean = df.select(*keys, F.when(~F.isnan(x), x).alias("_v"))
    names = list(probs)
    agg = clean.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", [probs[nm] for nm in names], accuracy).alias("_q"))
    return agg.select(*keys, "n", *[
        F.when(F.col("n") > 0, F.col("_q")[i]).cast("double").alias(nm)
        for i, nm in enumerate(names)])
