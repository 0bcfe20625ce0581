"""Language identification with a string kernel.

Two texts are as similar as the character n-grams of one to `orders` characters that both
contain (presence, not counts), divided by the root of the product of their numbers. Kernel
ridge regression, one language against the rest, is fitted in the Nyström space of a few
landmark texts. A text's scores are then its similarities to the landmarks times a weight
matrix, computed for many texts at once as matrix products.

A language's score of a text that shares nothing with the landmarks is the language's share of
the fit. How far a text rises above that tells whether it is in the language at all. The least
rise to ask for comes from the labelled texts, each scored as if it had not been learned from.
With few labels these rise less, so the language then asks for less of other texts too.

N-grams are hashed to `2 ** bits` slots, so a text of any length is a bit set of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNDETERMINED = "und"
#: Characters handled at a time, and texts per matrix product.
SLICE, TEXTS = 1 << 18, 128
#: Distinct n-grams from which a text is judged in full (shorter ones can share less), the part of
#: the labelled texts that may be mislabelled, and the part of the others' least rise to ask for.
FULL, STRAY, LENIENCE = 350, 0.01, 1 / 3


def gram_slots(text: str, orders: int, bits: int) -> np.ndarray:
    """Presence of each hashed n-gram of the whole text, as booleans."""
    seen = np.zeros(1 << bits, np.bool_)
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at:at + SLICE + orders - 1].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        rolled = np.zeros(len(codes) + 1, np.uint32)
        for order in range(1, orders + 1):
            if len(codes) < order:
                break
            rolled = rolled[:-1] * np.uint32(0x01000193) + codes[order - 1:] + np.uint32(order)
            seen[(rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)] = True
    return seen


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Landmark texts as packed bit sets, the weight of each landmark for each language, and the least rise of each."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    shares: np.ndarray
    least: np.ndarray
    orders: int
    bits: int


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams over the root of the product of both counts."""
    norm = np.sqrt(np.maximum(a.sum(1), 1))[:, None] * np.sqrt(np.maximum(b.sum(1), 1))[None, :]
    return a @ b.T / norm


def rise(scores: np.ndarray, shares: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How far scores are above the shares of their languages, 1 being a typical text of `grams` n-grams."""
    return (scores - shares) / (1 - shares) / np.minimum(np.maximum(grams, 1) / FULL, 1)


def fit_language_model(docs: DataFrame, per_language: int = 300, landmarks: int = 128, orders: int = 3,
                       bits: int = 15, ridge: float = 1e-3) -> LanguageModel:
    """Fit on `docs` (`doc_id`, `text`, `lang`), of which rows with a null lang or no letter teach nothing.

    About `per_language` texts of each language are used, picked by a hash of their id; only
    their bit sets reach the driver. The counts that set the picking rate cover all rows.
    With no usable row the model knows no language and leaves every text undetermined.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 1 << bits >> 3), np.uint8), np.zeros((0, 0)), np.zeros(0), np.zeros(0), orders, bits)
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 1.2 * per_language / n)])

    @pandas_udf("binary")
    def bit_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.packbits(gram_slots(text, orders, bits)).tobytes())

    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    rows = (docs.where(draw < rate[F.col("lang")])
            .select("lang", draw.alias("draw"), bit_set("text").alias("grams")).collect())
    picked = []
    for lang in sorted({r["lang"] for r in rows}):
        own = sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["draw"], bytes(r["grams"])))
        picked.append(own[:per_language])
    texts = np.unpackbits(np.array([np.frombuffer(r["grams"], np.uint8) for own in picked for r in own]), axis=1)
    target = np.repeat(np.eye(len(picked)), [len(own) for own in picked], axis=0)
    by_turns = sorted((i, k) for k, own in enumerate(picked) for i in range(len(own)))[:landmarks]
    starts = np.cumsum([0, *map(len, picked)])
    marks = texts[[starts[k] + i for i, k in by_turns]]

    marks_f = marks.astype(np.float32)
    values, vectors = np.linalg.eigh(kernel(marks_f, marks_f).astype(np.float64))
    kept = values > 1e-8 * values[-1]
    to_space = vectors[:, kept] / np.sqrt(values[kept])
    space = kernel(texts.astype(np.float32), marks_f) @ to_space
    # A single language has no rest to stand out from; its scores start from 0.
    shares = target.mean(0) if len(picked) > 1 else np.zeros(1)
    spread = space.T @ space + ridge * len(space) * np.eye(space.shape[1])
    solved = np.linalg.solve(spread, space.T @ (target - shares))
    # What each text would score for its own language if the weights were fitted without it.
    own_lang = target.argmax(1)
    pull = (space * np.linalg.solve(spread, space.T).T).sum(1)
    unseen = ((space @ solved + shares)[np.arange(len(space)), own_lang] - pull) / (1 - pull)
    rises = rise(unseen, shares[own_lang], texts.sum(1))
    lowest = np.array([np.quantile(rises[own_lang == k], STRAY) for k in range(len(picked))])
    least = np.minimum(LENIENCE * lowest, lowest)
    return LanguageModel([own[0]["lang"] for own in picked], np.packbits(marks, axis=1), to_space @ solved, shares, least, orders, bits)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Struct column of `lang`, `score` (0 to 1) and `known` for each whole text.

    `known` is false for a text that scores too low to be in any language of the model. Null texts and texts without a letter get `und`, score 0 and false, as does every
    text when the model knows no language. Of equal scores the alphabetically first language wins.
    """

    @pandas_udf("lang string, score double, known boolean")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        marks = np.unpackbits(model.landmarks, axis=1).astype(np.float32)
        for part in parts:
            langs = np.full(len(part), UNDETERMINED, object)
            scores, fits = np.zeros(len(part)), np.zeros(len(part), np.bool_)
            known = [i for i, t in enumerate(part) if has_letter(t)] if model.languages else []
            for at in range(0, len(known), TEXTS):
                rows = known[at:at + TEXTS]
                grams = np.empty((len(rows), 1 << model.bits), np.float32)
                for k, i in enumerate(rows):
                    grams[k] = gram_slots(part.iat[i], model.orders, model.bits)
                values = kernel(grams, marks) @ model.weights + model.shares
                best = values.argmax(1)
                langs[rows] = np.array(model.languages, object)[best]
                scores[rows] = values.max(1).clip(0, 1)
                fits[rows] = rise(values.max(1), model.shares[best], grams.sum(1)) >= model.least[best]
            yield pd.DataFrame({"lang": langs, "score": scores, "known": fits})

    return predict(text)
