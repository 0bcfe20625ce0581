"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

A document's fingerprint holds, for each of 64 bits, whether most of its word shingles have
that bit set in their hash. Documents whose fingerprints differ in few bits are linked, and
linked documents form components.

Fingerprints are compared through a table of their distances to reference fingerprints, the
pivots. By the triangle inequality two fingerprints are at least as far apart as any of
their table columns differ, so a pair is discarded as soon as one column differs by more
than the allowed distance; only survivors are compared bit by bit.

Distances to pivots alone can't place the pairs on different machines: nearly all lie near
32. So fingerprints first meet in groups that agree on half of their bits. With the bits in
`radius + 3` parts, two close fingerprints agree on at least three parts, and each choice of
three parts is one way of grouping. A large group is grouped again in the same way by its
remaining bits, which keeps the work in proportion to the group's size however dense it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import document_key, stored
from lendscope.llm.components import connected_components

SEED = 42
#: Bytes of text whose shingles are hashed at a time.
BLOCK = 1 << 20
#: Size from which a group is split further, and number of pivots.
LARGE, PIVOTS = 2048, 12
SPACE = b" \t\n\r\x0b\f"


def word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of about BLOCK bytes."""
    at = 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and data[end] not in SPACE:
            end += 1
        yield data[at:end].split()
        at = end


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of all shingles of the lower-cased text, as a signed 64-bit number."""
    ones, total, last = np.zeros(64, np.int64), 0, []
    for words in word_blocks((text or b"").lower()):
        words = last + words
        runs = zip(*(islice(words, k, None) for k in range(shingle)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
        ones += bit_sums(hashes)
        total += len(hashes)
        last = words[-(shingle - 1):] if shingle > 1 else []
    if not total and last:
        ones, total = bit_sums(np.array([xxhash.xxh64_intdigest(b" ".join(last), SEED)], np.uint64)), 1
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.int64)
    return total


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Rows (doc_id, key, fingerprint) for `docs` (`doc_id`, `text`)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.select("doc_id", document_key().alias("key"), simhash(F.col("text").cast("binary")).alias("fingerprint"))


def bit_choices(free: np.ndarray, radius: int) -> list[int]:
    """Masks of which two fingerprints that differ in at most `radius` of the free bits agree on one at least."""
    parts = np.array_split(free, radius + 3)
    return [sum(1 << int(b) for part in chosen for b in part) for chosen in combinations(parts, 3)]


def close_pairs(group: np.ndarray, points: np.ndarray, free: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of close `points` (distinct within a group) of the same `group`, as two arrays each."""
    sizes = np.bincount(group)[group]
    if len(free) > 2 * radius + 6:
        large = np.flatnonzero(sizes > LARGE)
        for mask in bit_choices(free, radius) if len(large) else []:
            key = np.stack([group[large].astype(np.uint64), points[large] & np.uint64(mask)], axis=1)
            _, finer = np.unique(key, axis=0, return_inverse=True)
            rest = np.array([b for b in free if not mask >> int(b) & 1])
            yield from close_pairs(finer.ravel(), points[large], rest, radius)
        group, points = group[sizes <= LARGE], points[sizes <= LARGE]
    pivots = np.random.default_rng(SEED).integers(0, 1 << 64, PIVOTS, np.uint64)
    table = np.stack([np.bitwise_count(points ^ pivot) for pivot in pivots]).astype(np.int8)
    order = np.lexsort((table[0], group))
    group, points, table = group[order], points[order], table[:, order]
    left, step = np.arange(len(points)), 0
    while len(left):
        step += 1
        left = left[left < len(points) - step]
        # Sorted by the first pivot's distance: once that differs too much, it does for all that follow.
        left = left[(group[left] == group[left + step]) & (table[0, left + step] - table[0, left] <= radius)]
        kept = left
        for column in table[1:]:
            kept = kept[np.abs(column[kept] - column[kept + step]) <= radius]
        kept = kept[np.bitwise_count(points[kept] ^ points[kept + step]) <= radius]
        if len(kept):
            yield points[kept], points[kept + step]


def spanning_links(points: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per point that connects what the pairs connect."""
    names = np.unique(points)
    root = np.arange(len(names))
    for a, b in pairs:
        a, b = np.searchsorted(names, a), np.searchsorted(names, b)
        while True:
            low = np.minimum(root[a], root[b])
            apart = root[a] != root[b]
            if not apart.any():
                break
            np.minimum.at(root, root[a][apart], low[apart])
            np.minimum.at(root, root[b][apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(names)))
    return names[moved], names[root[moved]]


def fingerprint_links(points: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of `points` within `radius` bits of each other."""
    masks = bit_choices(np.arange(64), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(signed)])
    keyed = (points.select("fingerprint", F.explode(choices).alias("c"))
             .select("c.choice", F.col("fingerprint").bitwiseAND(F.col("c.mask")).alias("part"), "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [tuple(b.column(i).to_numpy() for i in range(3)) for b in batches if b.num_rows]
        if not found:
            return
        choice, part, point = (np.concatenate(x) for x in zip(*found))
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        for i in np.unique(choice):
            own = choice == i
            _, group, size = np.unique(part[own], return_inverse=True, return_counts=True)
            several = size[group] > 1
            free = np.array([b for b in range(64) if not masks[i] >> b & 1])
            members = point[own][several].view(np.uint64)
            ends.append(spanning_links(members, close_pairs(group[several], members, free, radius)))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*ends))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return keyed.repartition("choice", "part").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Component of near-duplicates of each document.

    `docs` has `doc_id` and `text`; other columns are ignored. Returns one row per input row:
    `doc_id`, `key`, `fingerprint` (long), `root` and `component_id`, the least id that can be
    reached over links. Texts shorter than a shingle count as one shingle; null texts and
    texts without words have fingerprint 0 and are linked like any other. A component whose
    ids are all null has a null component_id, and components that share a repeated id can have
    the same one. `root`, the least fingerprint of a component, tells all components apart.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    points = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "points")
    roots = connected_components(fingerprint_links(points, radius)).withColumnRenamed("node", "fingerprint")
    rooted = points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = rooted.join(least, "root").select("fingerprint", "root", "component_id")
    return rows.join(components, "fingerprint").select("doc_id", "key", "fingerprint", "root", "component_id")
