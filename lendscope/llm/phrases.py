"""Phrases whose words occur together more often than their parts suggest.

Words get numbers by falling frequency, so the pairs of neighbours that fill most of a corpus
lie in a small corner of the table of all pairs. The table is cut into tiles. Where many pairs
fall into one tile they are counted by direct address, in a dense array with a cell for each
pair. The rest are sorted as coordinates and counted in runs. Frequent pairs then get numbers
by frequency themselves, and pairs of neighbouring phrases that overlap in all but one word
are counted the same way. So a phrase of n words comes from two of n - 1.

The corpus is held in blocks of bounded size. A block counts its own words or pairs and deals
them out over ranges, in one packed message for each. A range adds up what all blocks sent,
numbers what is frequent and tells each block the numbers of its own. No table of all words or
pairs is ever sent to a machine, and a pair that is everywhere comes once per block. Messages
never outnumber the pairs in them, however many blocks and ranges there are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.common import stored
from lendscope.llm.hashing import LOWER, slices

#: Bytes of text per block and per range, and bits of the numbers that share a side of a tile.
BLOCK_BYTES, RANGE_BYTES, SIDE = 12 << 20, 32 << 20, 10
#: Tiles along each side of the corner that may be counted by direct address, and the pairs that pay for a dense array.
CORNER, DENSE = 16, 1 << 2 * SIDE - 5
#: What ends a piece of text, and what ends a word.
PIECE_END, WORD_END = np.zeros(256, np.bool_), np.zeros(256, np.bool_)
PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
WORD_END[list(b" \t")] = True
WORD_END |= PIECE_END

#: A block has one row with its `tokens` (and the number `n` of its words), and one row per range with
#: a part of its distinct words, or pairs (`first`, `second`), from place `start` on, with their counts.
BLOCKS = pa.schema([("block", pa.int64()), ("range", pa.int32()), ("lang", pa.string()), ("n", pa.int64()), ("tokens", pa.binary()),
                    ("start", pa.int64()), ("words", pa.binary()), ("first", pa.binary()), ("second", pa.binary()), ("counts", pa.binary())])
BLOCKS_DDL = ("block long, range int, lang string, n long, tokens binary, start long, words binary, first binary, second binary, "
              "counts binary")
FOUND = pa.struct([("id", pa.int64()), ("a", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("first", pa.int64()), ("second", pa.int64())])
ANSWERS_DDL = ("of long, places binary, ids binary, "
               "found array<struct<id: long, a: long, lang: string, word: string, first: long, second: long>>")


def pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in as few bytes as the largest needs, all lowest bytes first, compressed."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return np.array([len(numbers), width], "<i8").tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size, width = np.frombuffer(data, "<i8", 2).tolist()
    numbers = np.zeros((size, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(pa.decompress(data[16:], size * width, "zstd", asbytes=True), np.uint8).reshape(width, size).T
    return numbers.view("<i8").ravel()


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lower-cased words (A-Z only) of some texts, and which of them start a piece."""
    data = LOWER[np.frombuffer(b"\n".join(texts.to_pylist()), np.uint8)]
    inside = np.concatenate([[False], ~WORD_END[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    piece = np.cumsum(PIECE_END[data], dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]]))
    return words, np.diff(piece, prepend=-1) > 0


def deal_out(block: dict, tokens: np.ndarray, ranges: np.ndarray, counts: np.ndarray, **keys) -> Iterator[dict]:
    """Rows of a block: its tokens, and a message for each range. `tokens` holds 1 plus the place among the keys, or 0."""
    order = np.argsort(ranges, kind="stable")
    place = np.zeros(len(order) + 1, np.int64)
    place[order + 1] = np.arange(1, len(order) + 1)
    yield {**block, "range": -1, "tokens": pack(place[tokens])}
    cuts = np.flatnonzero(np.diff(ranges[order], prepend=-1, append=-1))
    for start, end in zip(cuts, cuts[1:]):
        own = order[start:end]
        parts = {name: b" ".join(map(key.__getitem__, own.tolist())) if isinstance(key, list) else pack(key[own]) for name, key in keys.items()}
        yield {**block, "n": None, "range": int(ranges[own[0]]), "start": int(start), "counts": pack(counts[own]), **parts}


def read_blocks(docs: DataFrame, ranges: int) -> DataFrame:
    """The texts of each language in blocks, with a 0 among the tokens before each piece."""
    def block(number: int, lang: str, parts: list) -> pa.RecordBatch:
        words = pa.chunked_array([w for w, _ in parts]).combine_chunks().dictionary_encode()
        places = words.indices.to_numpy()
        starts = np.concatenate([s for _, s in parts])
        tokens = np.zeros(len(places) + int(starts.sum()), np.int64)
        tokens[np.arange(len(places)) + np.cumsum(starts)] = places + 1
        own = words.dictionary.cast(pa.binary()).to_pylist()
        dealt = np.array([crc32(word) % ranges for word in own], np.int64)
        return pa.RecordBatch.from_pylist([*deal_out({"block": number, "lang": lang, "n": len(places)}, tokens, dealt, np.bincount(
            places, minlength=len(own)), words=own)], BLOCKS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, found = TaskContext.get().partitionId() << 32, 0, defaultdict(list)
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                for texts in slices(batch.column(1).filter(pa.array(langs.indices.to_numpy() == code))):
                    found[lang].append(words_of(texts))
                    size += len(found[lang][-1][0].buffers()[2] or b"")
                    if size >= BLOCK_BYTES:
                        for own, parts in found.items():
                            yield block(number, own, parts)
                            number += 1
                        found.clear()
                        size = 0
        for lang, parts in found.items():
            yield block(number, lang, parts)
            number += 1

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(read, BLOCKS_DDL)


def runs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts some pairs, and where in it each new pair starts."""
    order = np.lexsort((second, first))
    a, b = first[order], second[order]
    return order, np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)])


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs (their first and second numbers), how often each occurs, and each pair's place among them."""
    corner = (first < CORNER << SIDE) & (second < CORNER << SIDE)
    tile = np.where(corner, (first >> SIDE) * CORNER + (second >> SIDE), CORNER * CORNER).astype(np.uint16)
    by_tile = np.argsort(tile, kind="stable")
    ends = np.cumsum(np.bincount(tile, minlength=CORNER * CORNER + 1))
    place, known, found = np.empty(len(first), np.int64), 0, []
    sparse, cells = [], (1 << SIDE) - 1
    for number, (start, end) in enumerate(zip([0, *ends], ends)):
        own = by_tile[start:end]
        if number == CORNER * CORNER or end - start < DENSE:
            sparse.append(own)
            continue
        address = (first[own] & cells) << SIDE | second[own] & cells
        counts = np.bincount(address, minlength=1 << 2 * SIDE)
        used = np.flatnonzero(counts)
        found.append(((number // CORNER << SIDE) + (used >> SIDE), (number % CORNER << SIDE) + (used & cells), counts[used]))
        counts[used] = np.arange(known, known + len(used))
        place[own] = counts[address]
        known += len(used)
    own = np.concatenate(sparse)
    order, starts = runs(first[own], second[own])
    own, counts = own[order], np.diff(starts, append=len(own))
    place[own] = np.repeat(np.arange(known, known + len(starts)), counts)
    found.append((first[own[starts]], second[own[starts]], counts))
    return *(np.concatenate(part) for part in zip(*found)), place


def number_frequent(blocks: DataFrame, least: int, ranges: int) -> DataFrame:
    """Add up the counts of all blocks and number the keys that occur at least `least` times.

    A range numbers its own by falling frequency, in steps of `ranges`. As keys are dealt out
    evenly, that is nearly their order in the whole corpus. Returns a row for each message, with
    the places in block `of` that hold frequent keys and their numbers, and a row for each range
    (`of` is null) with what it `found`.
    """
    def add_up(sent: pa.Table) -> pa.Table:
        columns = sent.to_pydict()
        counts = [unpack(c) for c in columns["counts"]]
        ends, counts = np.cumsum([0, *map(len, counts)]), np.concatenate(counts)
        words = columns["words"][0] is not None
        if words:
            spelled = pa.array([w for part in columns["words"] for w in part.split(b" ")], pa.binary()).dictionary_encode()
            langs = pa.array(columns["lang"]).dictionary_encode()
            first, second = np.repeat(langs.indices.to_numpy(), np.diff(ends)), spelled.indices.to_numpy()
        else:
            first, second = (np.concatenate([unpack(part) for part in columns[name]]) for name in ("first", "second"))
        order, starts = runs(first, second)
        totals = np.add.reduceat(counts[order], starts)
        often = np.flatnonzero(totals >= least)
        often = often[np.argsort(-totals[often], kind="stable")]
        number = np.full(len(totals), -1)
        number[often] = np.arange(len(often)) * ranges + columns["range"][0]
        ids = np.empty(len(order), np.int64)
        ids[order] = np.repeat(number, np.diff(starts, append=len(order)))
        rows = []
        for block, start, a, b in zip(columns["block"], columns["start"], ends, ends[1:]):
            known = np.flatnonzero(ids[a:b] >= 0)
            if len(known):
                rows.append((block, pack(known + start), pack(ids[a:b][known])))
        at = order[starts[often]]
        none = lambda kind: pa.nulls(len(at), kind)
        found = pa.StructArray.from_arrays([pa.array(number[often]), pa.array(totals[often]), *(
            (langs.dictionary.take(pa.array(first[at])), spelled.dictionary.take(pa.array(second[at])).cast(pa.string()), none(pa.int64()), none(pa.int64()))
            if words else (none(pa.string()), none(pa.string()), pa.array(first[at]), pa.array(second[at])))], fields=list(FOUND))
        of, places, ids = zip(*rows, (None, None, None))
        return pa.table({"of": pa.array(of, pa.int64()), "places": pa.array(places, pa.binary()), "ids": pa.array(ids, pa.binary()),
                         "found": pa.ListArray.from_arrays([0] * (len(rows) + 1) + [len(at)], found)})

    return blocks.where(F.col("range") >= 0).drop("tokens", "n").groupBy("range").applyInArrow(add_up, ANSWERS_DDL)


def longer_phrases(blocks: DataFrame, numbers: DataFrame, ranges: int) -> DataFrame:
    """Pair up the neighbouring frequent phrases of each block, given their numbers."""
    def pair_up(state: pa.Table, known: pa.Table) -> pa.Table:
        ids = np.zeros(0, np.int64)
        if len(known):
            tokens = unpack(state["tokens"][0].as_py())
            number = np.full(int(tokens.max()) + 1, -1)
            for places, own in zip(known["places"], known["ids"]):
                number[unpack(places.as_py()) + 1] = unpack(own.as_py())
            ids = number[tokens]
        both = (ids[:-1] >= 0) & (ids[1:] >= 0)
        first, second, counts, place = count_pairs(ids[:-1][both], ids[1:][both])
        tokens = np.zeros(len(both), np.int64)
        tokens[both] = place + 1
        both[1:] |= both[:-1].copy()  # one 0 after each run is enough
        return pa.Table.from_pylist([*deal_out({"block": state["block"][0].as_py()}, tokens[both], (first + second) % ranges, counts,
                                               first=first, second=second)], BLOCKS)

    texts = blocks.where(F.col("range") == -1).select("block", "tokens")
    return texts.groupBy("block").cogroup(numbers.where("of IS NOT NULL").select("of", "places", "ids").groupBy("of")).applyInArrow(pair_up, BLOCKS_DDL)


def chance_score(a: Column | str, n: Column | str, left: Column | str, right: Column | str) -> Column:
    """floor(1000 a n / (left right)), exact beyond 64 bits."""
    a, n, left, right = ((F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)") for c in (a, n, left, right))
    thousand = (a * F.lit(1000).cast("decimal(4,0)")).cast("decimal(19,0)")
    return F.call_function("div", thousand * n, left * right)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, absorb: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language by how far they exceed what their parts suggest.

    `docs` has `text` and `lang`; other columns are ignored. Texts are lower-cased (A-Z only) and
    cut at `.,;:!?` and line ends into pieces. Phrases are 2 to `longest` words in a row within a
    piece that occur at least `least` times. A phrase goes if a longer one that contains it
    occurs at least `absorb` percent as often.

    Returns `lang`, `rank`, `phrase`, its count `a`, the counts `l` and `r` of the two parts of its
    weakest cut, the language's number of words `n`, and `score` = floor(1000 a n / (l r)), which
    is 1000 for words that meet by chance. Ties go to the more frequent, then to the first phrase
    in byte order.

    Null texts have no words, and a null language is `und`. Repeated rows count each time.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = math.ceil(size / RANGE_BYTES) + 1
    blocks = stored(read_blocks(docs, ranges), "blocks")
    totals = blocks.where(F.col("range") == -1).groupBy("lang").agg(F.sum("n").alias("n"))
    answers = stored(number_frequent(blocks, least, ranges), "answers")
    none = F.array().cast("array<long>")
    known = answers.select(F.inline("found")).select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a",
                                                     none.alias("heads"), none.alias("tails"))
    candidates = None
    for length in range(2, longest + 1):
        blocks = stored(longer_phrases(blocks, answers, ranges), "blocks")
        answers = stored(number_frequent(blocks, least, ranges), "answers")
        numbered = answers.select(F.inline("found")).select("id", "a", "first", "second")
        # What the longer phrases are made of: the one without its last word and the one without its first.
        head = known.select(F.col("id").alias("first"), "lang", "phrase", F.col("a").alias("head_a"), "heads")
        tail = known.select(F.col("id").alias("second"), "last", F.col("a").alias("tail_a"), "tails")
        longer = stored(numbered.join(head, "first").join(tail, "second").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a",
            F.concat("heads", F.array("head_a")).alias("heads"), F.concat(F.array("tail_a"), "tails").alias("tails")), "phrases")
        if length > 2:
            inside = (numbered.select(F.explode(F.array("first", "second")).alias("id"), F.col("a").alias("around"))
                      .groupBy("id").agg(F.max("around").alias("around")))
            kept = known.join(inside, "id", "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * absorb, F.lit(True))).drop("around")
            candidates = kept if candidates is None else candidates.unionAll(kept)
        known = longer
    candidates = known if candidates is None else candidates.unionAll(known)

    cuts = F.transform(F.arrays_zip("heads", "tails"), lambda cut, k: F.struct(
        chance_score("a", "n", cut["heads"], cut["tails"]).alias("score"), k, cut["heads"].alias("l"), cut["tails"].alias("r")))
    scored = candidates.join(totals, "lang").withColumn("weakest", F.array_min(cuts))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))
