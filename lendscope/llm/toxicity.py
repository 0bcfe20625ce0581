"""Toxicity of texts: a linear classifier over character n-grams, scaled by naive Bayes.

A feature is the presence of a character n-gram anywhere in the whole text. Its value is the
logarithm of how much larger a part of the toxic texts than of the clean ones holds it, so
n-grams that tell the classes apart weigh more from the start, and logistic regression needs
few labelled texts to set the rest. Presence instead of frequency keeps one insult in a long
text as visible as in a short one.

N-grams are hashed to `2 ** bits` slots. Only the slots whose presence depends most clearly on
the label become features, so the model stays small however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import stored

#: Characters handled at a time.
SLICE = 1 << 18


def gram_slots(text: str, orders: range, bits: int) -> Iterator[np.ndarray]:
    """Slots of the n-grams of the whole lower-cased text, order by order and slice by slice."""
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at:at + SLICE + orders[-1] - 1].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        rolled = np.zeros(len(codes) + 1, np.uint32)
        for order in range(1, min(orders[-1], len(codes)) + 1):
            rolled = rolled[:-1] * np.uint32(0x01000193) + codes[order - 1:] + np.uint32(order)
            if order in orders:
                yield (rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


@dataclass
class ToxicityModel:
    """Slots of the features, ascending, what each adds to the log odds of being toxic, and the rest of them."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float
    orders: range
    bits: int


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Rows (text, label, weight) of at most `per_class` documents of each label, picked by a hash of their id.

    The weights make up for what was left out of a class.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id")
             .agg(F.max(F.col("toxic").cast("double")).alias("label")))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    picked = None
    for label, n in sorted(counts.items()):
        own = (known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
               .withColumn("weight", F.lit(max(n / per_class, 1.0))))
        picked = own if picked is None else picked.unionAll(own)
    if picked is None:
        return docs.select("text", F.lit(0.0).alias("label"), F.lit(1.0).alias("weight")).limit(0)
    # At most 2 * per_class ids, so this side is always small enough to broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").drop("doc_id")


def telling_slots(sample: DataFrame, orders: range, bits: int, features: int, seen_in: int) -> list:
    """The `features` slots whose presence differs most clearly between the labels, with their log-count ratios.

    Clearness is the chi-square statistic of presence against label. A slot counts only if at
    least `seen_in` of the texts hold it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << bits), np.int32)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                found = [np.zeros(0, np.uint32), *gram_slots(text.as_py() or "", orders, bits)]
                total[int(label), np.unique(np.concatenate(found))] += 1
        used = np.flatnonzero(total.sum(0))
        for at in range(0, len(used), 1 << 16):
            part = used[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[0, part]), pa.array(total[1, part])],
                                             names=["slot", "clean", "toxic"])

    clean, toxic = sample.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    held = (F.col("clean") + F.col("toxic")).cast("double")
    gap = F.col("toxic") / F.lit(float(toxic)) - F.col("clean") / F.lit(float(clean))
    clearness = gap * gap / (held * (float(clean + toxic) - held) + 1)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2.0)) - F.log((F.col("clean") + 1) / (clean + 2.0))
    return (sample.select("text", "label").mapInArrow(count, "slot long, clean int, toxic int")
            .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(held >= seen_in)
            .orderBy(clearness.desc(), "slot").limit(features).select("slot", ratio.alias("ratio")).collect())


def presence(model_slots: np.ndarray, orders: range, bits: int):
    """Function from a text to the places in `model_slots` of the features that it holds."""
    place = np.full(1 << bits, -1, np.int32)
    place[model_slots] = np.arange(len(model_slots))

    def find(text: str | None) -> np.ndarray:
        hits = [np.zeros(0, np.int32)]
        for slots in gram_slots(text or "", orders, bits):
            found = place[slots]
            hits.append(found[found >= 0])
        return np.unique(np.concatenate(hits))

    return find


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, features: int = 4096, seen_in: int = 3,
                       orders: range = range(3, 7), bits: int = 22, penalty: float = 1e-3) -> ToxicityModel:
    """Fit on the documents (`doc_id`, `text`) that `labels` (`doc_id`, `toxic`) marks with 0 or 1.

    At most `per_class` documents of each label are used. Other columns, null labels and null
    ids are ignored. A document with several labels is toxic if one of them says so. If only
    one label occurs, every text gets it; without any, every text is clean.
    """
    sample = stored(labelled_sample(docs, labels, per_class), "labelled")
    classes = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 20.0 if classes == [1.0] else -20.0, orders, bits)
    found = sorted((r["slot"], r["ratio"]) for r in telling_slots(sample, orders, bits, features, seen_in))
    slots, ratios = np.array([s for s, _ in found], np.int64), np.array([r for _, r in found])

    @F.udf(VectorUDT())
    def scaled(text):
        held = find_in(text)
        return Vectors.sparse(max(len(slots), 1), held, ratios[held])

    find_in = LazyPresence(slots, orders, bits)
    rows = stored(sample.select("label", "weight", scaled("text").alias("features")), "scaled")
    fitted = LogisticRegression(weightCol="weight", regParam=penalty, standardization=False, maxIter=50).fit(rows)
    return ToxicityModel(slots, fitted.coefficients.toArray()[:len(slots)] * ratios, fitted.intercept, orders, bits)


class LazyPresence:
    """`presence` with its table built once per Python worker rather than sent with the task."""

    def __init__(self, *args):
        self.args, self.find = args, None

    def __getstate__(self):
        return {"args": self.args, "find": None}

    def __call__(self, text: str | None) -> np.ndarray:
        self.find = self.find or presence(*self.args)
        return self.find(text)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that each whole text is toxic; null and empty texts get that of a text without features."""
    find = LazyPresence(model.slots, model.orders, model.bits)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = np.array([model.intercept + model.weights[find(text.as_py())].sum() for text in texts])
        return pa.array(1 / (1 + np.exp(-odds)), pa.float64())

    return score(text)
