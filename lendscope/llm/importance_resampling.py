"""Choose documents that read like good ones, by importance resampling.

Two generative models over hashed words and word pairs are counted: one from documents known
to be good (the target), one from all documents (the raw text). A document's importance
weight is the ratio of its probabilities under the two. Adding Gumbel noise to the logarithm
of the weight and keeping the highest values draws a sample without replacement in which
documents appear in proportion to their weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.quantiles import values_at_ranks
from lendscope.llm.common import stored
from lendscope.llm.hashing import scramble, slices, text_bytes, word_hashes

PAIR = np.uint64(0xD6E8FEB86659FD93)


def feature_slots(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words and adjacent word pairs of each text, and how many of them each text has."""
    words, counts = word_hashes(*text_bytes(texts))
    owner = np.repeat(np.arange(len(counts)), counts)
    joined = owner[1:] == owner[:-1]
    pairs = scramble(words[:-1][joined] * PAIR + words[1:][joined]) if len(words) else words
    slots = np.concatenate([words, pairs]) >> np.uint64(64 - bits)
    return slots.astype(np.int64), np.concatenate([owner, owner[1:][joined]])


def feature_counts(docs: DataFrame, bits: int) -> np.ndarray:
    """Occurrences of each slot in all documents and in those marked `good`: an array of two rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << bits), np.int64)
        for batch in batches:
            good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            at = 0
            for part in slices(batch.column(0)):
                slots, owner = feature_slots(part, bits)
                total[0] += np.bincount(slots, minlength=1 << bits)
                total[1] += np.bincount(slots[good[at + owner]], minlength=1 << bits)
                at += len(part)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[0][used], total[1][used])], names=["slot", "n", "good"])

    rows = (docs.select("text", "good").mapInArrow(count, "slot long, n long, good long")
            .groupBy("slot").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).collect())
    total = np.zeros((2, 1 << bits))
    for row in rows:
        total[:, row["slot"]] = row["n"], row["good"]
    return total


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, most_labelled: int = 20_000,
             bits: int = 14, seed: int = 0) -> DataFrame:
    """Importance weight of each document and whether it is drawn.

    `docs` has `doc_id` and `text`, `labels` has `doc_id`, `quality` and `toxic`; other columns
    are ignored. Documents labelled good and not toxic are the target; at most
    `most_labelled` of them, picked by a hash, are used. `share` is the part of all documents
    to draw, by default the part of the labelled ones that is good. Returns one row per input
    row: `doc_id`, `log_weight`, `sample_key` (with the noise) and `kept`. Null and empty
    texts have weight 1. Rows with the same key at the edge of the sample are kept together.
    Without any label all documents are drawn. If none of the labelled ones is good, none is.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    if share is None:
        share = known.agg(F.avg(good.cast("double"))).first()[0]
        share = 1.0 if share is None else share
    target = (known.where(good).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled).withColumnRenamed("doc_id", "good_id"))
    marked = docs.join(F.broadcast(target), docs["doc_id"] == F.col("good_id"), "left").select(
        "text", F.col("good_id").isNotNull().alias("good"))
    raw, wanted = feature_counts(marked, bits)
    smooth = lambda counts: np.log((counts + 1) / (counts.sum() + len(counts)))
    ratio = smooth(wanted) - smooth(raw) if wanted.any() else np.zeros(1 << bits)

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in slices(texts):
            slots, owner = feature_slots(part, bits)
            found.append(np.bincount(owner, ratio[slots], len(part)))
        return pa.array(np.concatenate(found))

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    rows = stored(docs.select("doc_id", log_weight("text").alias("log_weight"), (-F.log(-F.log(uniform))).alias("noise"))
                  .withColumn("sample_key", F.col("log_weight") + F.col("noise")).drop("noise"), "weights")
    cut = values_at_ranks(rows, [], "sample_key", [("cut", 1 - share, lambda n: F.greatest(
        F.lit(1), n - F.round(n * F.lit(share)) + 1).cast("long"))])
    edge = cut.first()
    # No value has the rank after the last: then nothing is drawn.
    return rows.withColumn("kept", F.coalesce(F.col("sample_key") >= F.lit(edge["cut"] if edge else None).cast("double"), F.lit(False)))
