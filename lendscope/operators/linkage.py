"""Record linkage: find the stored record that an arriving one repeats under another id.

Comparing every arrival with every stored record is out of the question, so pairs come from
blocking: several keys, each built from other details, such that a record with one changed
detail still shares a key with its original. Each pair is then described by how well each
detail agrees. How much an agreement tells is learned from the pairs themselves, by
expectation-maximisation over the agreement patterns (Fellegi and Sunter 1969, Winkler 1988):
it needs no known matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.expressions import trimmed

#: Details of an applicant and loan that rarely change all at once.
NUMBERS = ["loan_amount", "income", "credit_score", "property_value", "term"]
TEXTS = ["age", "gender", "region"]
OTHER_TEXTS = ["loan_limit", "approv_in_adv", "loan_type", "loan_purpose", "credit_worthiness", "business_or_commercial",
               "neg_ammortization", "interest_only", "lump_sum_payment", "occupancy_type", "credit_type",
               "co_applicant_credit_type", "submission_of_application"]
#: Each key leaves out details that may have changed: income, loan amount, credit score, and all texts.
KEYS = [["loan_amount", "credit_score", "property_value", "age", "region", "loan_purpose"],
        ["income", "credit_score", "property_value", "age", "region", "loan_purpose"],
        ["income", "loan_amount", "property_value", "age", "region", "loan_purpose"],
        ["income", "loan_amount", "credit_score"]]

#: Levels of agreement: one of the two is missing, equal, near (numbers within a tenth; one or two other texts), different.
MISSING, SAME, NEAR, DIFFERENT = range(4)
#: Chance of each level among matches and among other pairs that the learning starts from.
FIRST_GUESS = np.array([[0.10, 0.80, 0.06, 0.04], [0.10, 0.20, 0.20, 0.50]])


def agreement(a: str, b: str) -> Column:
    """Columns that give the level of agreement of each detail, for pairs of structs `a` and `b`."""
    pair = lambda c: (F.col(f"{a}.{c}"), F.col(f"{b}.{c}"))

    def number(c: str) -> Column:
        x, y = pair(c)
        near = F.abs(x - y) <= 0.1 * F.greatest(F.abs(x), F.abs(y))
        return F.when(x.isNull() | y.isNull(), MISSING).when(x == y, SAME).when(near, NEAR).otherwise(DIFFERENT)

    def text(c: str) -> Column:
        x, y = pair(c)
        return F.when(x.isNull() | y.isNull(), MISSING).when(x == y, SAME).otherwise(DIFFERENT)

    unlike = sum((F.coalesce((pair(c)[0] != pair(c)[1]).cast("int"), F.lit(0)) for c in OTHER_TEXTS), F.lit(0))
    others = F.when(unlike == 0, SAME).when(unlike <= 2, NEAR).otherwise(DIFFERENT)
    return F.array(*map(number, NUMBERS), *map(text, TEXTS), others).cast("array<int>")


@dataclass
class LinkageModel:
    """Log odds of a match that each level of each detail adds, and those that any candidate pair starts with."""

    weights: np.ndarray
    start: float


def learn_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> LinkageModel:
    """Expectation-maximisation over agreement patterns (one row each) and how many pairs show them."""
    levels = np.eye(4)[patterns]
    chances = np.repeat(FIRST_GUESS[:, None], patterns.shape[1], axis=1)
    share, before = 0.5, None
    for _ in range(rounds):
        logs = np.einsum("pdl,cdl->cp", levels, np.log(chances)) + np.log([[share], [1 - share]])
        match = 1 / (1 + np.exp(logs[1] - logs[0]))
        if before is not None and np.abs(match - before).max() < 1e-6:
            break
        before = match
        weight = np.stack([match, 1 - match]) * counts
        # A pair's worth of the first guess keeps chances of unseen levels above zero.
        seen = np.einsum("cp,pdl->cdl", weight, levels) + FIRST_GUESS[:, None]
        chances = seen / seen.sum(2, keepdims=True)
        share = (weight[0].sum() + 0.5) / (counts.sum() + 1)
    return LinkageModel(np.log(chances[0] / chances[1]), float(np.log(share / (1 - share))))


def candidate_pairs(arrivals: DataFrame, store: DataFrame, key: str, keys: Sequence[Sequence[str]] = KEYS) -> DataFrame:
    """Rows (arrival_id, stored_id, copies, levels) for pairs that share one of the blocking `keys`.

    Stored records with equal details count as one with several `copies`, so a form sent in very
    often adds one pair per arrival. A pair that shares several keys comes once.
    """
    columns = sorted({*NUMBERS, *TEXTS, *OTHER_TEXTS})
    details = F.struct(*[F.col(c).cast("double").alias(c) if c in NUMBERS else F.nullif(F.lower(trimmed(c)), F.lit("")).alias(c)
                         for c in columns])
    # Missing details are part of a key: what was missing in the original is missing again.
    blocks = F.array(*[F.xxhash64(F.lit(i), *[F.coalesce(F.col(f"details.{c}").cast("string"), F.lit("")) for c in parts])
                       for i, parts in enumerate(keys)])
    known = store.select(key, details.alias("details")).groupBy("details").agg(F.min(key).alias("stored_id"), F.count(F.lit(1)).alias("copies"))
    known = known.select("stored_id", "copies", F.col("details").alias("known"), blocks.alias("known_keys"))
    known = known.select("*", F.posexplode("known_keys").alias("shared", "block"))
    sent = arrivals.select(F.col(key).alias("arrival_id"), details.alias("details"))
    sent = sent.select("arrival_id", F.col("details").alias("sent"), blocks.alias("sent_keys"))
    sent = sent.select("*", F.posexplode("sent_keys").alias("shared", "block"))
    first_shared = F.array_position(F.zip_with("sent_keys", "known_keys", lambda x, y: x == y), True) - 1
    return sent.join(known, ["shared", "block"]).where(first_shared == F.col("shared")).select(
        "arrival_id", "stored_id", "copies", agreement("sent", "known").alias("levels"))


def link_records(arrivals: DataFrame, store: DataFrame, path: str, key: str = "id", least: float = 0.5,
                 keys: Sequence[Sequence[str]] = KEYS) -> DataFrame:
    """The stored record that each arrival most probably repeats: `arrival_id`, `matched_id`, `p_match`.

    Both tables have `key`, with one row per value, and the application's details. An arrival has
    one original at most, so probabilities of its candidates add up to 1 at most; two stored
    records with the same details get half each. Both columns are null if none reaches `least`.
    Of equally probable records the one with the smallest id is taken. The candidate pairs are
    written to `path`. The `keys` decide which changes can be found and how many pairs are compared:
    give a larger store keys of more details, so that few records share one by chance.
    """
    candidate_pairs(arrivals, store, key, keys).write.parquet(path)
    pairs = arrivals.sparkSession.read.parquet(path)
    # At most 4 ** 9 patterns, however many pairs there are.
    found = pairs.groupBy("levels").agg(F.count(F.lit(1)).alias("n")).collect()
    ids = arrivals.select(F.col(key).alias("arrival_id"))
    if not found:
        return ids.select("arrival_id", F.lit(None).cast("long").alias("matched_id"), F.lit(None).cast("double").alias("p_match"))
    model = learn_weights(np.array([r["levels"] for r in found]), np.array([r["n"] for r in found]))
    weights = F.array(*[F.array(*map(F.lit, row)) for row in model.weights.tolist()])
    odds = F.exp(F.aggregate(F.zip_with("levels", weights, lambda level, own: F.get(own, level)), F.lit(model.start), lambda x, y: x + y))
    best = (pairs.select("arrival_id", "copies", odds.alias("odds"), "stored_id").groupBy("arrival_id")
            .agg(F.max(F.struct("odds", -F.col("stored_id"))).alias("best"), F.sum(F.col("odds") * F.col("copies")).alias("all")))
    best = best.select("arrival_id", (-F.col("best.col2")).alias("matched_id"), (F.col("best.odds") / (1 + F.col("all"))).alias("p_match"))
    return ids.join(best.where(F.col("p_match") >= least), "arrival_id", "left")
