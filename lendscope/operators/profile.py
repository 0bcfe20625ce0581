"""Profiling operators: shape, distinct values, counts, describe, nulls, quantiles.

Each statistic over many columns runs as one aggregation: the columns are either
aggregated side by side in a single `agg`, or stacked into (column_name, value)
rows and grouped once. No operator runs one action per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.expressions import safe_div, trimmed
from lendscope.functions.quantiles import approx_quantiles, exact_lower_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; an unknown name raises."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def columns_of_kind(df: DataFrame, kind: str) -> list[tuple[int, str, str]]:
    """(1-based position, name, Spark type name) of the string or numeric columns."""
    if kind not in ("string", "numeric"):
        raise ValueError("kind must be 'string' or 'numeric'")
    wanted = (T.StringType,) if kind == "string" else NUMERIC_TYPES
    return [(i + 1, f.name, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, wanted)]


def select_by_type(df: DataFrame, kind: str = "string") -> DataFrame:
    """One row per column of the given kind: position, column_name, data_type.

    Works from the schema alone; no data is read.
    """
    spark = df.sparkSession
    rows = columns_of_kind(df, kind)
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and each column's position, name, type and nullability."""
    fields = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
              for i, f in enumerate(df.schema.fields)]
    structs = F.array(*[
        F.struct(F.lit(p).cast("int").alias("position"), F.lit(n).alias("column_name"),
                 F.lit(t).alias("data_type"), F.lit(nl).alias("nullable"))
        for p, n, t, nl in fields])
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(structs), "row_count",
                          F.lit(len(fields)).cast("int").alias("column_count"))


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The first n rows by a key order (a top-n sort, no full sort of the table)."""
    out = df.orderBy(*order_by).limit(n)
    return out.select(*columns) if columns else out


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of `column` (null included) with its row count."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def class_counts(df: DataFrame, column: str = "status") -> DataFrame:
    """Rows per class and their share of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    # The window runs over the handful of class rows, never over input rows.
    return counts.select(column, "rows", safe_div(F.col("rows"), total).alias("share"))


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max per numeric or string column, typed.

    Numeric statistics are doubles (NaN propagates into mean, stddev and max as in
    Spark's ordering, where NaN is the largest value); string columns get min_text
    and max_text in code-point order instead. One aggregation computes everything, after
    a small one for the smallest value of each long column: deviations are taken from there,
    since those of large ids would otherwise lose digits to rounding.
    """
    fields = [f for f in df.schema.fields
              if (columns is None or f.name in columns)
              and (_is_numeric(f.dataType) or isinstance(f.dataType, T.StringType))]
    longs = [f.name for f in fields if isinstance(f.dataType, T.LongType)]
    lowest = df.agg(*[F.min(F.col(f"`{c}`")).alias(c) for c in longs]).first().asDict() if longs else {}
    aggs, rows = [], []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        if _is_numeric(f.dataType):
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x - F.lit(float(lowest.get(f.name) or 0))).alias(f"sd{i}"),
                     F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
            rows.append(F.struct(
                F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("non_null"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                F.col(f"min{i}").alias("min_value"), F.col(f"max{i}").alias("max_value"),
                F.lit(None).cast("string").alias("min_text"),
                F.lit(None).cast("string").alias("max_text")))
        else:
            aggs += [F.min(c).alias(f"mint{i}"), F.max(c).alias(f"maxt{i}")]
            rows.append(F.struct(
                F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("non_null"),
                *[F.lit(None).cast("double").alias(a)
                  for a in ("mean", "stddev", "min_value", "max_value")],
                F.col(f"mint{i}").alias("min_text"), F.col(f"maxt{i}").alias("max_text")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def stack_columns(df: DataFrame, columns: Sequence[str], as_double: bool = True,
                  keep: Sequence[str] = ()) -> DataFrame:
    """(column_name, value) rows, one per input row and column (plus `keep` columns).

    With as_double, NaN becomes null so that statistics skip it.
    """
    def val(c: str) -> Column:
        if not as_double:
            return F.col(f"`{c}`").cast("string")
        x = F.col(f"`{c}`").cast("double")
        return F.when(~F.isnan(x), x)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), val(c).alias("value")) for c in columns])
    return df.select(*keep, F.inline(arr))


def numeric_summary(df: DataFrame, columns: Sequence[str], relative_error: float = 1e-4) -> DataFrame:
    """describe's numeric statistics plus approximate quartiles per column.

    Quartiles are observed values within relative_error * n ranks of ceil(q n),
    over non-null, non-NaN values; they come from one mergeable sketch per column.
    """
    desc = describe(df, columns).select("column_name", "non_null", "mean", "stddev",
                                        "min_value", "max_value")
    q = approx_quantiles(stack_columns(df, columns), ["column_name"], "value",
                         {"p25": 0.25, "p50": 0.5, "p75": 0.75}, relative_error)
    out = desc.join(q.drop("n"), "column_name", "left")
    return out.select("column_name", "non_null", "mean", "stddev", "min_value",
                      "p25", "p50", "p75", "max_value")


def duplicate_count(df: DataFrame, id_col: str = "id",
                    row_key: Sequence[str] | None = None) -> DataFrame:
    """Total rows, distinct rows, surplus copies and ids held by several distinct rows.

    Rows are compared on every column unless the table promises that `row_key`
    identifies a row's content. The aggregation is grouped by id, so partial
    aggregation collapses repeats before the shuffle.
    """
    key = list(row_key) if row_key else [c for c in df.columns]
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in key]).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy(id_col).agg(F.count(F.lit(1)).alias("_versions"),
                                         F.sum("_copies").alias("_rows"))
    totals = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("_versions") > 1).cast("long").alias("ids_repeated"))
    return totals.select("total_rows", "distinct_rows",
                         (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                         "ids_repeated")


def null_counts(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Nulls per column (NaN, empty strings and fill values are not null)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                    for i, c in enumerate(cols)])
    out = df.agg(*aggs).select(F.col("_rows").alias("rows"), F.inline(arr))
    out = out.select(*([F.lit(stage).alias("stage")] if stage is not None else []),
                     "column_name", "rows", F.col("nulls").cast("long").alias("nulls"),
                     safe_div(F.col("nulls"), F.col("rows"), None).alias("null_share"))
    return out


def category_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per (string column, exact value), null being a value of its own."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    long = stack_columns(df, columns, as_double=False)
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def normal_form(c: Column) -> Column:
    """Value with surrounding white space removed and lower-cased (accents kept)."""
    return F.lower(trimmed(c))


def category_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored values whose normal form is shared with another stored value of the column."""
    counts = (stack_columns(df, columns, as_double=False).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    # The window below runs over distinct stored values, not over input rows.
    w = Window.partitionBy("column_name", "normal_form")
    return (counts.withColumn("normal_form", normal_form(F.col("value")))
            .withColumn("_k", F.count(F.lit(1)).over(w))
            .where(F.col("_k") >= 2)
            .select("column_name", "normal_form", "value", "rows"))


def column_quantiles(df: DataFrame, columns: Sequence[str], probability: float = 0.5,
                     relative_error: float = 0.1) -> DataFrame:
    """Approximate quantile (within relative_error n ranks) and the exact lower quantile."""
    long = stack_columns(df, columns)
    approx = approx_quantiles(long, ["column_name"], "value", {"quantile": probability},
                              relative_error)
    exact = exact_lower_quantiles(long, ["column_name"], "value",
                                  {"exact_lower_median": probability}, few_groups=True)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(approx, "column_name", "left").join(exact.drop("n"), "column_name", "left")
            .select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    "quantile", "exact_lower_median"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Approximate distinct non-null values per column, exact for small cardinalities.

    Columns are stacked into (column_name, value) rows with the value as text (the
    text of a value is unique to it, NaN included), so one HyperLogLog++ sketch per
    column is grouped by column name instead of one wide aggregation buffer per
    column. At rsd = 1% the estimate lies within 5% of the truth with overwhelming
    probability. Columns estimated at most `exact_below` are recounted exactly with
    `collect_set`, whose buffers that estimate bounds.
    """
    cols = df.columns
    long = stack_columns(df, cols, as_double=False).where(F.col("value").isNotNull())
    est = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("non_null"),
                                          F.approx_count_distinct("value", rsd).alias("approx"))
    found = {r["column_name"]: (r["non_null"], r["approx"]) for r in est.collect()}
    small = [c for c in cols if c in found and found[c][1] <= exact_below]
    exact = {}
    if small:
        rows = (long.where(F.col("column_name").isin(small)).groupBy("column_name")
                .agg(F.size(F.collect_set("value")).alias("n")).collect())
        exact = {r["column_name"]: r["n"] for r in rows}
    out = [(c, int(found.get(c, (0, 0))[0]), int(exact.get(c, found.get(c, (0, 0))[1])))
           for c in cols]
    return df.sparkSession.createDataFrame(
        out, "column_name string, non_null bigint, approx_distinct bigint")
