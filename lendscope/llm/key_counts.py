"""Corpus-wide counts of 64-bit keys, brought back to the documents that hold them.

Text statistics need, for every word pair or byte string of a document, how often the whole
corpus has it. Joining single occurrences would shuffle many times the text. Instead the
documents are dealt into shards of bounded size. Each shard sends its distinct keys, sorted
and cut into one range per bucket, as arrays. A bucket adds up what all shards sent and
answers each with the totals in the order it asked. A key that every document holds arrives
once per shard, so no key is hot.

Were every shard to write to every range, messages would grow with the square of the corpus.
So a shard writes to `FAN` ranges at most. In a larger corpus these are coarse, and the messages
of `FAN` shards for one coarse range first meet in a relay. It merges them, passes them on to the
finer ranges and hands the answers back. Twice the text then takes twice the messages.

The shards are one shuffle of the text. Every operator step that reads them again within
the same query reuses that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text per shard.
SHARD_BYTES = 12 << 20
#: Ranges that a shard or relay writes to at most. With one step of relays, this does for FAN * FAN shards.
FAN = 4096


def sharded(docs: DataFrame, *extra: str) -> tuple[DataFrame, int]:
    """Rows (shard, doc_id, hash, data, extra columns) dealt into shards, and the number of shards.

    `data` is the text in UTF-8, empty for null. Rows equal in id and text get the same shard.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = math.ceil(size / SHARD_BYTES) + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"), data.alias("data"), *extra)
    return rows.select(F.pmod(F.xxhash64("doc_id", "hash"), F.lit(shards)).cast("int").alias("shard"), *rows.columns
                       ).repartition(shards, "shard"), shards


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of `ranges` equal ranges of the 64-bit numbers each key falls in."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in the fewest bytes that hold the largest: its width comes first."""
    width = next(w for w in (1, 2, 4, 8) if not len(counts) or int(counts.max()) < 1 << (8 * w))
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def unpack_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def messages(sender: int, keys: np.ndarray, counts: np.ndarray, ranges: int, first: int, last: int) -> pa.Table:
    """Ascending keys and their counts by range, for the ranges from `first` to before `last`; the first is never left out."""
    cuts = np.searchsorted(range_of(keys, ranges), np.arange(first, last + 1))
    parts = [(first + i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b or not i]
    return pa.table({"from_shard": pa.array([sender] * len(parts), pa.int32()),
                     "range": pa.array([i for i, _, _ in parts], pa.int32()),
                     "keys": pa.array([pack_keys(keys[a:b]) for _, a, b in parts], pa.binary()),
                     "counts": pa.array([pack_counts(counts[a:b]) for _, a, b in parts], pa.binary())})


def read_messages(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of some messages, their total counts, each sent key's place, and where each message ends."""
    keys = [unpack_keys(k.as_py()) for k in asked["keys"]]
    distinct, place = dense_places(np.concatenate(keys))
    counts = np.concatenate([unpack_counts(c.as_py()) for c in asked["counts"]])
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64), place, np.cumsum([0, *map(len, keys)])


MESSAGES, ANSWERS = "from_shard int, range int, keys binary, counts binary", "to_shard int, range int, totals binary"


def count_keys(shards: DataFrame, n: int, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], fan: int | None = None) -> DataFrame:
    """Total count of each shard's keys: rows (to_shard, range, totals).

    `keys_of` turns a shard into its distinct keys, ascending, and their counts there. The
    totals of a shard's ranges, in order, match those keys one by one. Every shard gets a row
    of range 0, be it empty. Each range also sends to shard -1 how many odd keys it counted
    and how often.
    """
    fan = fan or FAN
    wide = min(n, fan)
    finer = -(-n // wide)  # ranges in each that a shard writes to, and groups of shards

    def ask(shard: pa.Table) -> pa.Table:
        return messages(shard["shard"][0].as_py(), *keys_of(shard), wide, 0, wide)

    def relay(asked: pa.Table) -> pa.Table:
        keys, counts, _, _ = read_messages(asked)
        first = asked["range"][0].as_py() * finer
        return messages(asked["from_shard"][0].as_py() // fan, keys, counts, wide * finer, first, first + finer)

    def answer(asked: pa.Table) -> pa.Table:
        keys, counts, place, ends = read_messages(asked)
        totals, odd = counts[place], counts[keys & np.uint64(1) == 1]
        packed = [pack_counts(totals[a:b]) for a, b in zip(ends, ends[1:])]
        return pa.table({"to_shard": pa.array([*asked["from_shard"].to_pylist(), -1], pa.int32()),
                         "range": pa.array([asked["range"][0].as_py()] * (len(packed) + 1), pa.int32()),
                         "totals": pa.array([*packed, pack_counts(np.array([(odd > 0).sum(), odd.sum()]))], pa.binary())})

    def hand_back(asked: pa.Table, answers: pa.Table) -> pa.Table:
        if not asked.num_rows:  # what goes to shard -1
            return answers.select(["to_shard", "range", "totals"])
        _, _, place, ends = read_messages(asked)
        totals = totals_of(answers)[place]
        return pa.table({"to_shard": asked["from_shard"], "range": asked["range"],
                         "totals": pa.array([pack_counts(totals[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())})

    asked = shards.groupBy("shard").applyInArrow(ask, MESSAGES)
    if finer == 1:
        return asked.groupBy("range").applyInArrow(answer, ANSWERS).repartition(n, "to_shard")
    asked = asked.withColumn("group", F.floor(F.col("from_shard") / fan).cast("int"))
    answers = asked.groupBy("group", "range").applyInArrow(relay, MESSAGES).groupBy("range").applyInArrow(answer, ANSWERS)
    answers = answers.withColumn("coarse", F.floor(F.col("range") / finer).cast("int"))
    return (asked.groupBy("group", "range").cogroup(answers.groupBy("to_shard", "coarse")).applyInArrow(hand_back, ANSWERS)
            .repartition(n, "to_shard"))


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as steps, all first bytes before all second ones: the high ones are mostly zero and compress."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def totals_of(answers: pa.Table) -> np.ndarray:
    """A shard's totals in the order of its keys."""
    order = np.argsort(answers["range"].to_numpy())
    return np.concatenate([np.zeros(0, np.int64), *(unpack_counts(answers["totals"][int(i)].as_py()) for i in order)])


def dense_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and each key's place among them."""
    order = np.argsort(keys)
    sorted_ = keys[order]
    new = np.ones(len(keys), np.bool_)
    new[1:] = sorted_[1:] != sorted_[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return sorted_[new], place
