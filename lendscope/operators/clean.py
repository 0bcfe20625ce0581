"""Cleaning: drop exact repeats, fill missing categories, impute numeric medians.

`ApplicationCleaner` is a `pyspark.ml` Estimator, so a pipeline (or each fold of a
cross-validation) learns medians from its own training rows and applies them to
other rows, instead of learning them before the split.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.expressions import trimmed
from lendscope.functions.quantiles import approx_quantiles, column_lower_quantiles
from lendscope.schema import CATEGORY_COLUMNS, FILL_VALUE, NUMERIC_COLUMNS

# Key columns of the applications table: rows equal in these are full copies.
APPLICATION_ROW_KEY = ["id", "received_at"]


def drop_duplicates(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of each fully identical row (null equals null, NaN equals NaN).

    When the table promises that rows equal in `key` are identical copies, pass
    it: the shuffle then hashes a few columns instead of every column, with the
    same result. Rows are dealt out by key first. Few rows repeat, so looking for copies
    before the shuffle would sort (and spill) whole rows once more for little. Copies are
    numbered rather than aggregated, which would take each row apart column by column.
    """
    if not key:
        return df.dropDuplicates()
    copies = Window.partitionBy(*key).orderBy(*key)
    return df.repartition(*key).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def fill_categories(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS,
                    value: str = FILL_VALUE, blanks: bool = False) -> DataFrame:
    """Replace null in each category column with `value` (as text).

    Columns are cast to string first, so a boolean or integer column gets
    'true'/'false'/`value` instead of a cast error. With `blanks=True`, empty or
    all-space strings are filled too; by default they stay as they are.
    """
    out = {}
    for c in columns:
        s = F.col(c).cast("string")
        if blanks:
            s = F.when(F.trim(s) == "", None).otherwise(s)
        out[c] = F.coalesce(s, F.lit(value))
    return df.withColumns(out)


def _not_nan(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def column_medians(df: DataFrame, columns: Sequence[str], exact: bool = False,
                   relative_error: float = 1e-4) -> dict[str, float | None]:
    """Median of each column over its non-null, non-NaN values, in one distributed job.

    Exact mode returns the lower median (the value at rank ceil(n/2)); otherwise an
    observed value within `relative_error * n` ranks of it. An all-null column maps
    to None.
    """
    columns = list(columns)
    if not columns:
        return {}
    if exact:
        return column_lower_quantiles(df.select(*[_not_nan(c).alias(c) for c in columns]), 0.5)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _not_nan(c).alias("value")) for c in columns]))
    long = df.select(stack.alias("_s")).select("_s.column_name", "_s.value")
    stats = approx_quantiles(long, ["column_name"], "value", {"median": 0.5}, relative_error)
    found = {r["column_name"]: r["median"] for r in stats.collect()}
    return {c: found.get(c) for c in columns}


def unify_spellings(df: DataFrame, columns: Sequence[str], path: str, value: str = FILL_VALUE) -> DataFrame:
    """One spelling for values that differ only by case or outer white space.

    Each such family of values takes its most frequent trimmed spelling, ties going to the
    smallest by code point. Null, empty and all-space values become `value`. The table of
    replaced spellings is stored at `path`, so that Spark joins it by its measured size.
    """
    tidy = {c: trimmed(F.col(c).cast("string")) for c in columns}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), t.alias("spelling")) for c, t in tidy.items()])
    counts = (df.select(F.inline(cells)).where(F.col("spelling") != "")
              .groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("rows")))
    # The window runs over distinct spellings, not over input rows.
    family = Window.partitionBy("column_name", F.lower("spelling")).orderBy(F.col("rows").desc(), "spelling")
    (counts.withColumn("chosen", F.first("spelling").over(family)).where(F.col("chosen") != F.col("spelling"))
     .select("column_name", "spelling", "chosen").write.parquet(path))
    replaced = df.sparkSession.read.parquet(path)
    out = df.withColumns(tidy)
    for c in columns:
        part = replaced.where(F.col("column_name") == c).select(F.col("spelling").alias(c), F.col("chosen").alias("_chosen"))
        text = F.coalesce(F.col("_chosen"), F.when(F.col(c) != "", F.col(c)), F.lit(value))
        out = out.join(part, c, "left").withColumn(c, text).drop("_chosen")
    return out.select(*df.columns)


class _CleanerParams(Params):
    categoryCols = Param(Params._dummy(), "categoryCols", "columns whose nulls become fillValue",
                         typeConverter=TypeConverters.toListString)
    numericCols = Param(Params._dummy(), "numericCols", "columns whose nulls become the median",
                        typeConverter=TypeConverters.toListString)
    fillValue = Param(Params._dummy(), "fillValue", "text for missing categories",
                      typeConverter=TypeConverters.toString)
    exact = Param(Params._dummy(), "exact", "exact lower median instead of a sketch",
                  typeConverter=TypeConverters.toBoolean)
    relativeError = Param(Params._dummy(), "relativeError", "rank error of the median sketch",
                          typeConverter=TypeConverters.toFloat)
    nanMissing = Param(Params._dummy(), "nanMissing", "also replace NaN by the median",
                       typeConverter=TypeConverters.toBoolean)
    fillBlanks = Param(Params._dummy(), "fillBlanks", "also fill empty category strings",
                       typeConverter=TypeConverters.toBoolean)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(categoryCols=list(CATEGORY_COLUMNS), numericCols=list(NUMERIC_COLUMNS),
                         fillValue=FILL_VALUE, exact=False, relativeError=1e-4, fillBlanks=False,
                         nanMissing=False)


class ApplicationCleaner(Estimator, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns per-column medians; its model fills categories and imputes numbers."""

    @keyword_only
    def __init__(self, *, categoryCols=None, numericCols=None, fillValue=None, exact=None,
                 relativeError=None, fillBlanks=None, nanMissing=None) -> None:
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "ApplicationCleanerModel":
        medians = column_medians(dataset, self.getOrDefault(self.numericCols),
                                 exact=self.getOrDefault(self.exact),
                                 relative_error=self.getOrDefault(self.relativeError))
        model = ApplicationCleanerModel(medians=medians)
        for p in ("categoryCols", "numericCols", "fillValue", "fillBlanks", "nanMissing"):
            model._set(**{p: self.getOrDefault(getattr(self, p))})
        return model


class ApplicationCleanerModel(Model, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies learned medians: numeric columns become doubles, NaN stays NaN unless nanMissing is set."""

    mediansJson = Param(Params._dummy(), "mediansJson", "learned medians as JSON",
                        typeConverter=TypeConverters.toString)

    def __init__(self, medians: dict[str, float | None] | None = None) -> None:
        super().__init__()
        if medians is not None:
            self._set(mediansJson=json.dumps(medians))

    @property
    def medians(self) -> dict[str, float | None]:
        return json.loads(self.getOrDefault(self.mediansJson))

    def all_null_columns(self) -> list[str]:
        """Numeric columns that had no value to learn a median from; they stay null."""
        return [c for c, m in self.medians.items() if m is None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        filled = fill_categories(dataset, self.getOrDefault(self.categoryCols),
                                 self.getOrDefault(self.fillValue),
                                 self.getOrDefault(self.fillBlanks))
        return impute(filled, self.medians, self.getOrDefault(self.nanMissing))


def impute(df: DataFrame, medians: dict[str, float | None], nan_missing: bool = False) -> DataFrame:
    """Replace null (with nan_missing, NaN too) by the given median; imputed columns become doubles."""
    return df.withColumns({
        c: F.coalesce(_not_nan(c) if nan_missing else F.col(c).cast("double"), F.lit(m).cast("double"))
        for c, m in medians.items()
    })


def clean_applications(raw: DataFrame, exact: bool = False,
                       category_cols: Sequence[str] = CATEGORY_COLUMNS,
                       numeric_cols: Sequence[str] = NUMERIC_COLUMNS,
                       key: Sequence[str] | None = APPLICATION_ROW_KEY,
                       relative_error: float = 1e-4,
                       ) -> tuple[DataFrame, ApplicationCleanerModel]:
    """Deduplicate raw applications and clean them with medians learned from the result.

    Returns the cleaned rows (lazy) and the fitted model. Fitting runs one job that
    returns only the medians (one number per column) to the driver. Pass key=None
    for rows that are already distinct.
    """
    distinct = drop_duplicates(raw, key) if key is not None else raw
    model = ApplicationCleaner(categoryCols=list(category_cols), numericCols=list(numeric_cols),
                               exact=exact, relativeError=relative_error).fit(distinct)
    return model.transform(distinct), model
