"""Feature preparation: repeatable splits, label and category indexes, feature vectors.

Indexes are `pyspark.ml` StringIndexer models, so they slot into pipelines and are
saved with them. Their labels are learned with a distributed count per
(column, value) rather than the indexer's own driver-side count maps, then handed
to `StringIndexerModel.from_arrays_of_labels`; the frequency order (ties by
code-point order of the value) is the same one StringIndexer uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.profile import stack_columns
from lendscope.schema import FEATURE_CATEGORY_COLUMNS, FEATURE_SLOT_COLUMNS, NUMERIC_COLUMNS

SPLIT_SEED = 42
FOLD_SEED = 7
HASH_BUCKETS = 10_000


def hash_bucket(key: Column, seed: int, buckets: int = HASH_BUCKETS) -> Column:
    """Bucket in [0, buckets) from the first 32 bits of md5('<seed>:<key>').

    It depends only on the key and the seed, never on partitioning or row order,
    and is easy to reproduce in other engines.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(buckets))


def split_column(key: str = "id", seed: int = SPLIT_SEED, train_share: float = 0.7) -> Column:
    """'train' or 'test' for a key, so all rows of an id fall on the same side."""
    cut = int(round(train_share * HASH_BUCKETS))
    return F.when(hash_bucket(F.col(key), seed) < cut, "train").otherwise("test")


def fold_column(key: str = "id", seed: int = FOLD_SEED, folds: int = 3) -> Column:
    """Cross-validation fold 0..folds-1 from a differently salted hash of the key."""
    return F.pmod(hash_bucket(F.col(key), seed, 1 << 30), F.lit(folds)).cast("int")


def train_test_split(df: DataFrame, key: str = "id", seed: int = SPLIT_SEED,
                     train_share: float = 0.7) -> DataFrame:
    """One row per distinct key with its side of the split."""
    return df.select(key).distinct().select(key, split_column(key, seed, train_share).alias("split"))


def label_indexer(input_col: str = "status", output_col: str = "label",
                  labels: Sequence[str] = ("0", "1")) -> StringIndexerModel:
    """Maps the decision to a fixed label order (0 approved -> 0.0, 1 denied -> 1.0).

    A fixed order keeps 'denied' as label 1 whatever the class balance; any other
    value, or null, fails the job rather than becoming a silent label.
    """
    return StringIndexerModel.from_labels(list(labels), inputCol=input_col, outputCol=output_col,
                                          handleInvalid="error")


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, rows, index): frequency rank per column, ties by value."""
    counts = (stack_columns(df, columns, as_double=False)
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    # The window runs over each column's distinct values, not over input rows.
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.where(F.col("value").isNotNull()).withColumn(
        "index", (F.row_number().over(w) - 1).cast("double"))


def fit_category_indexer(df: DataFrame, columns: Sequence[str] = FEATURE_CATEGORY_COLUMNS,
                         suffix: str = "_index") -> tuple[PipelineModel, DataFrame]:
    """Learn frequency-ranked indexes for the columns; unseen values get the next index.

    Returns a pipeline of one StringIndexerModel per column (each keeps its own
    label count, so a column's unseen index is its number of learned values) and
    the learned (column_name, value, rows, index) table. Only each column's
    distinct values (a few per category) reach the driver.
    """
    table = category_counts(df, columns)
    rows = table.select("column_name", "value", "index").collect()
    by_col: dict[str, list[tuple[float, str]]] = {c: [] for c in columns}
    for r in rows:
        by_col[r["column_name"]].append((r["index"], r["value"]))
    stages = [StringIndexerModel.from_labels([v for _, v in sorted(by_col[c])], inputCol=c,
                                             outputCol=c + suffix, handleInvalid="keep")
              for c in columns]
    return PipelineModel(stages=stages), table


def max_label_count(indexer: PipelineModel) -> int:
    """Largest number of learned values of any indexed column."""
    return max((len(stage.labels) for stage in indexer.stages), default=0)


def category_index_table(table: DataFrame) -> DataFrame:
    """The learned index table plus one unseen-value row (value null) per column."""
    unseen = table.groupBy("column_name").agg(F.count(F.lit(1)).cast("double").alias("index"))
    return table.select("column_name", "value", "rows", "index").unionByName(
        unseen.select("column_name", F.lit(None).cast("string").alias("value"),
                      F.lit(0).cast("long").alias("rows"), "index"))


def feature_assembler(numeric: Sequence[str] = ("year", *NUMERIC_COLUMNS),
                      categories: Sequence[str] = FEATURE_CATEGORY_COLUMNS,
                      suffix: str = "_index", output_col: str = "features") -> VectorAssembler:
    """Packs numeric columns and category indexes into one vector; NaN is kept as NaN."""
    return VectorAssembler(inputCols=list(numeric) + [c + suffix for c in categories],
                           outputCol=output_col, handleInvalid="keep")


def slot_names(suffix: str = "_index") -> list[str]:
    """Names of the feature slots, category slots carrying the index suffix."""
    return [c if c in ("year", *NUMERIC_COLUMNS) else c + suffix for c in FEATURE_SLOT_COLUMNS]


def fit_feature_stages(train: DataFrame) -> PipelineModel:
    """Label indexer, category indexer learned on `train`, and the assembler, as one model."""
    indexer, _ = fit_category_indexer(train)
    return PipelineModel(stages=[label_indexer(), indexer, feature_assembler()])


def features_as_array(column: str = "features") -> Column:
    """The vector column as array<double>, under the same name."""
    return vector_to_array(F.col(column)).alias(column)


def as_features(column: str, like: DataFrame) -> Column:
    """Stored arrays as the vector column `features`, with the slot types of `like`'s features.

    Storage keeps no slot types. With them, forests split category slots by sets of values
    rather than by the order of their indexes.
    """
    return array_to_vector(F.col(column)).alias("features", metadata=like.schema["features"].metadata)


def as_stored(column: str, like: DataFrame) -> Column:
    """A stored column with the metadata that `like` has for it.

    Classifiers take the number of classes from the label's; without it each fit counts them.
    """
    return F.col(column).alias(column, metadata=like.schema[column].metadata)


def all_finite(numeric: Sequence[str] = ("year", *NUMERIC_COLUMNS)) -> Column:
    """True when no slot of the row's feature vector is NaN (such rows cannot train a model).

    Read from the assembler's numeric inputs, of which null and NaN become NaN; category
    indexes are always numbers. Asking the vector itself would assemble it a second time.
    """
    gaps = [F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in numeric]
    return ~reduce(or_, gaps)
