"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word after another is a mix of three estimates: how often the pair
follows the first word, how often the word occurs at all, and an even share for every word.
The mixture weights depend on how often the first word was seen, in buckets of one doubling
each. Expectation-maximisation finds them on held-out counts: each training token in turn is
taken out of the counts it is judged by.

Everything the corpus knows is counted over all training documents; see `key_counts` for how
counts reach the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.hashing import scramble, slices, text_bytes, word_hashes
from lendscope.llm.key_counts import count_keys, dense_places, sharded, totals_of, unpack_counts

#: Tokens that end and precede every text, and the multiplier that joins two tokens to a pair.
#: The even START is its own key, so it isn't counted among the words.
END, START, PAIR = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814E), np.uint64(0xD6E8FEB86659FD93)
#: Steps per doubling in which estimates are counted for the fit, and rounds of the fit.
STEPS, ROUNDS = 4, 40
SCORES = {"doc_id": pa.int64(), "learned": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
          "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}


def tokens_of(data: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, the hash before each, and the number of tokens per text."""
    words, counts = [], []
    for part in slices(data):
        found = word_hashes(*text_bytes(part))
        words.append(found[0])
        counts.append(found[1])
    counts = np.concatenate([np.zeros(0, np.int64), *counts]) + 1
    tokens = np.full(counts.sum(), END)
    inside = np.ones(len(tokens), np.bool_)
    inside[np.cumsum(counts) - 1] = False
    tokens[inside] = np.concatenate([np.zeros(0, np.uint64), *words])
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[np.cumsum(counts)[:-1]] = START
    return tokens, before, counts


def word_keys(tokens: np.ndarray) -> np.ndarray:
    """Keys of single words are odd, those of pairs even."""
    return tokens | np.uint64(1)


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return scramble(before * PAIR + tokens) & ~np.uint64(1)


def training_counts(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All distinct keys of a shard and how often its training documents have them."""
    tokens, before, counts = tokens_of(joined(shard["data"]))
    learned = np.repeat(shard["learn"].to_numpy(), counts)
    starts = np.full(len(counts), START)
    keys, place = dense_places(np.concatenate([word_keys(tokens), pair_keys(before, tokens), starts]))
    weight = np.concatenate([learned, learned, shard["learn"].to_numpy()])
    return keys, np.bincount(place, weight, len(keys)).astype(np.int64)


def joined(column: pa.ChunkedArray) -> pa.Array:
    chunks = column.combine_chunks()
    return chunks if isinstance(chunks, pa.Array) else pa.concat_arrays(chunks.chunks)


def token_counts(shard: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token the counts of its pair, of the word before and of itself; and the tokens per text."""
    tokens, before, counts = tokens_of(joined(shard["data"]))
    starts = np.full(len(counts), START)
    _, place = dense_places(np.concatenate([word_keys(tokens), pair_keys(before, tokens), starts]))
    totals = totals_of(answers)[place]
    single, pair = totals[:len(tokens)], totals[len(tokens):2 * len(tokens)]
    context = np.concatenate([[0], single[:-1]])
    first = np.cumsum(counts) - counts
    context[first] = totals[2 * len(tokens):]
    return pair, context, single, counts


def doubling(count: np.ndarray) -> np.ndarray:
    """0 for 0, then one more for each doubling of the count."""
    return np.where(count > 0, 1 + np.log2(np.maximum(count, 1)).astype(np.int64), 0)


def held_out_cells(shard: pa.Table, answers: pa.Table) -> pa.Table:
    """How many training tokens there are per context bucket and pair of estimates, the token itself taken out.

    The answers to shard -1 become the cells -1 (distinct training words) and -2 (all).
    """
    if not shard.num_rows:
        return pa.table({"cell": [-1, -2], "n": sum(unpack_counts(x.as_py()) for x in answers["totals"])})
    pair, context, single, counts = token_counts(shard, answers)
    kept = np.repeat(shard["learn"].to_numpy(), counts)
    pair, context, single = pair[kept] - 1, context[kept] - 1, single[kept] - 1
    step = lambda x: np.round(np.log2(np.maximum(x, 1e-300)) * STEPS).astype(np.int64)
    after = np.where(pair > 0, step(pair / np.maximum(context, 1)), 1)
    alone = np.where(single > 0, step(single), -1)
    cells = (doubling(context) << 24) + ((after + (1 << 11)) << 12) + alone + 1
    cells, n = np.unique(cells, return_counts=True)
    return pa.table({"cell": cells, "n": n})


def fit_mixture(cells: np.ndarray, n: np.ndarray, tokens: int, words: int) -> np.ndarray:
    """Weights of the three estimates per context bucket, by expectation-maximisation."""
    bucket, after, alone = cells >> 24, (cells >> 12 & 0xFFF) - (1 << 11), (cells & 0xFFF) - 1
    estimates = np.stack([np.where(after <= 0, 2.0 ** (after / STEPS), 0),
                          np.where(alone >= 0, 2.0 ** (alone / STEPS) / max(tokens - 1, 1), 0),
                          np.full(len(cells), 1 / (words + 1))])
    weights = np.full((3, 65), 1 / 3)
    for _ in range(ROUNDS):
        parts = weights[:, bucket] * estimates
        parts *= n / parts.sum(0)
        # One more token for each estimate keeps every weight, and so every probability, above zero.
        seen = np.stack([np.bincount(bucket, part, 65) for part in parts]) + 1
        weights = seen / seen.sum(0)
    return weights


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text under a model learned from the documents where `learn` holds.

    `docs` has `doc_id` and `text` (null: empty); other columns are only used by `learn`.
    Words are lower-cased (A-Z) runs without white space, and the end of a text is a token.
    Returns one row per input row: `doc_id`, `learned`, `n_tokens`, `n_known` (tokens that
    training has), `train_tokens`, `base_score` (single words with one added to each count)
    and `score`. With nothing to learn from, each token is as likely as any.
    """
    shards, n = sharded(docs.withColumn("learn", F.coalesce(learn, F.lit(False))), "learn")
    answers = count_keys(shards, n, training_counts)
    cells = (shards.groupBy("shard").cogroup(answers.groupBy("to_shard")).applyInArrow(held_out_cells, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")))
    # One row; it rides along with the answers of range 0, of which each shard has one.
    model = cells.groupBy().applyInPandas(fit_model, "at int, words long, tokens long, weights array<double>")
    informed = answers.join(F.broadcast(model), F.col("range") == F.col("at"), "left")
    return shards.groupBy("shard").cogroup(informed.groupBy("to_shard")).applyInArrow(
        score_shard, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def fit_model(cells: pd.DataFrame) -> pd.DataFrame:
    facts = cells["cell"] < 0
    words, tokens = cells[facts].sort_values("cell", ascending=False)["n"]
    weights = fit_mixture(cells["cell"][~facts].to_numpy(), cells["n"][~facts].to_numpy(), tokens, words)
    return pd.DataFrame({"at": [0], "words": [words], "tokens": [tokens], "weights": [weights.ravel()]})


def score_shard(shard: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of the documents of a shard; the model comes with the answer of range 0."""
    if not shard.num_rows:
        return pa.table({name: pa.array([], kind) for name, kind in SCORES.items()})
    model = answers.filter(pc.equal(answers["range"], 0)).to_pylist()[0]
    words, total, weights = model["words"], model["tokens"], np.array(model["weights"]).reshape(3, -1)
    pair, context, single, counts = token_counts(shard, answers)
    first = np.cumsum(counts) - counts
    mixed = weights[:, doubling(context)]
    chance = mixed[0] * pair / np.maximum(context, 1) + mixed[1] * single / max(total, 1) + mixed[2] / (words + 1)
    values = [shard["doc_id"], shard["learn"], counts, np.add.reduceat((single > 0).astype(np.int64), first), np.full(len(counts), total),
              np.add.reduceat(np.log10((single + 1) / (total + words + 1)), first), np.add.reduceat(np.log10(chance), first)]
    return pa.table({name: pa.chunked_array([pa.array(x, kind)]) if isinstance(x, np.ndarray) else x
                     for (name, kind), x in zip(SCORES.items(), values)})
