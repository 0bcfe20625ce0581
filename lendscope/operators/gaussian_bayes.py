"""Gaussian naive Bayes that tolerates NaN in training rows.

Spark's own Gaussian estimate turns NaN for a whole slot once a single row holds NaN
there. This estimator leaves such a value out of its slot's mean and variance only; the
row still counts for the class priors and for every other slot.
"""

from __future__ import annotations

import json
import math
import sys

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of the largest slot variance that is added to every variance.
VARIANCE_FLOOR = 1e-9


class GaussianBayes(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits priors, means and population variances of labels 0.0 and 1.0 in one aggregate."""

    smoothing = Param(Params._dummy(), "smoothing", "count smoothing; has no effect on Gaussian estimates",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label") -> None:
        super().__init__()
        self._setDefault(smoothing=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "GaussianBayesModel":
        label = F.col(self.getLabelCol()).alias("label")
        values = dataset.select(label, F.posexplode(vector_to_array(self.getFeaturesCol())).alias("slot", "value"))
        number = F.when(~F.isnan("value"), F.col("value"))
        # One row per class and slot reaches the driver.
        stats = values.groupBy("label", "slot").agg(
            F.count(F.lit(1)).alias("rows"), F.count(number).alias("n"), F.avg(number).alias("mean"),
            F.var_pop(number).alias("variance")).collect()
        slots: dict[int, list] = {}
        for s in stats:
            slots.setdefault(s["slot"], []).append(s)
        extra = max(VARIANCE_FLOOR * max((_pooled_variance(parts) for parts in slots.values()), default=0.0),
                    sys.float_info.min)
        rows = {s["label"]: s["rows"] for s in stats}
        classes = []
        for c in (0.0, 1.0):
            found = {s["slot"]: s for s in stats if s["label"] == c and s["n"]}
            classes.append({
                "prior": rows.get(c, 0) / max(1, sum(rows.values())),
                "means": [found[i]["mean"] if i in found else None for i in range(len(slots))],
                "variances": [found[i]["variance"] + extra if i in found else None for i in range(len(slots))]})
        return GaussianBayesModel(classes)._set(featuresCol=self.getFeaturesCol())


def _pooled_variance(parts: list) -> float:
    """Population variance of a slot over all classes, from its per-class figures."""
    parts = [p for p in parts if p["n"]]
    n = sum(p["n"] for p in parts)
    if not n:
        return 0.0
    mean = sum(p["n"] * p["mean"] for p in parts) / n
    return sum(p["n"] * (p["variance"] + (p["mean"] - mean) ** 2) for p in parts) / n


class GaussianBayesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds rawPrediction (log scores), probability and prediction with built-in functions."""

    classesJson = Param(Params._dummy(), "classesJson", "prior, means and variances per class as JSON",
                        typeConverter=TypeConverters.toString)

    def __init__(self, classes: list[dict] | None = None) -> None:
        super().__init__()
        if classes is not None:
            self._set(classesJson=json.dumps(classes))

    def _log_score(self, values: Column, fitted: dict) -> Column:
        """Log prior plus log densities; a slot without training values in the class adds nothing."""
        known = [(i, m, v) for i, (m, v) in enumerate(zip(fitted["means"], fitted["variances"])) if m is not None]
        start = math.log(fitted["prior"]) if fitted["prior"] else -math.inf
        start -= 0.5 * sum(math.log(2.0 * math.pi * v) for _, _, v in known)
        score = F.lit(start)
        for i, mean, variance in known:
            score = score - F.pow(values[i] - F.lit(mean), 2.0) / F.lit(2.0 * variance)
        return score

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s0, s1 = (self._log_score(F.col("_values"), c) for c in json.loads(self.getOrDefault(self.classesJson)))
        scored = (dataset.withColumn("_values", vector_to_array(self.getFeaturesCol()))
                  .withColumns({"_s0": s0, "_s1": s1}))
        p1 = 1.0 / (1.0 + F.exp(F.col("_s0") - F.col("_s1")))
        higher = (F.col("_s1") > F.col("_s0")) & ~F.isnan("_s1")
        return scored.select(*dataset.columns, array_to_vector(F.array("_s0", "_s1")).alias("rawPrediction"),
                             array_to_vector(F.array(1.0 - p1, p1)).alias("probability"),
                             F.when(higher, 1.0).otherwise(0.0).alias("prediction"))
