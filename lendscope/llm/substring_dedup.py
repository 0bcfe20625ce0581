"""Remove byte strings that occur earlier in the corpus, by longest-previous-factor arrays.

A byte goes if some string of `DEPTH` bytes that covers it also starts earlier, in a document
with a smaller id or earlier in the same one. The longest previous factor at a position is
the longest string there that also starts before it. In suffix order it is shared with the
nearest suffix on either side that starts earlier, so two neighbours per suffix suffice.

Sorting all suffixes of a corpus is neither possible in one place nor needed. In every string
of `DEPTH` bytes the least of its hashed `GRAM`-byte grams is its anchor, so equal strings
share an anchor. Anchors that occur once in the corpus rule their strings out. For the others
the text of the strings they stand for is gathered by anchor. A stretch of text equal to an
earlier one is repeated as a whole; suffixes are sorted only where stretches differ, at the
edges of repeated passages. The repeated ranges then go back to the documents.

A passage that very many documents hold in different surroundings gives its anchors as many
different stretches. From `BUSY` occurrences on, an anchor's strings are therefore gathered by
a 128-bit digest of the whole string instead, so that only equal strings meet.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendscope.llm.hashing import BASE, INVERSE, powers, scramble, text_bytes
from lendscope.llm.key_counts import count_keys, dense_places, range_of, sharded, totals_of

DEPTH, GRAM = 100, 32
#: Strings whose anchors are found at a time, and bits that hold a place among them.
PIECE, PLACE = 1 << 19, np.uint64(20)
#: Occurrences from which on an anchor's strings meet by digest, and bytes of text whose suffixes are sorted at a time.
BUSY, SORTED = 1 << 15, 1 << 22
#: Order of documents without an id: after all others.
LAST = np.iinfo(np.int64).max


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key of each anchor and the first and last start of the strings it stands for.

    `data` holds the documents end to end, `bounds` where each starts and the last ends.
    """
    edges = np.zeros(len(data) + 1, np.int32)  # strings that would run over a document's end
    np.add.at(edges, np.maximum(bounds[:-1], bounds[1:] - DEPTH + 1), 1)
    np.add.at(edges, bounds[1:], -1)
    inside = np.cumsum(edges[:-1]) == 0
    keys, firsts, lasts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(data) - DEPTH + 1, PIECE):
        part = data[at:at + PIECE + DEPTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * powers(BASE, len(part)), out=sums[1:])
        grams = (sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(part))[:len(part) - GRAM + 1]
        least = grams * np.uint64(0xD6E8FEB86659FD93) >> PLACE << PLACE | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= DEPTH - GRAM + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (DEPTH - GRAM + 1 - width)], least[DEPTH - GRAM + 1 - width:])
        anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        anchor[~inside[at:at + len(anchor)]] = -1
        turn = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        first, last = np.append(0, turn), np.append(turn, len(anchor)) - 1
        used = anchor[first] >= 0
        keys.append(scramble(grams[anchor[first[used]]]))
        firsts.append(first[used] + at)
        lasts.append(last[used] + at)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(lasts)


class Shard:
    """The distinct documents of a shard, ordered by id, end to end."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].fill_null(LAST).to_numpy()
        hashes = table["hash"].to_numpy()
        order = np.lexsort((hashes, ids))
        ids, hashes = ids[order], hashes[order]
        new = np.ones(len(ids), np.bool_)
        new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])
        self.document = np.empty(len(ids), np.int64)  # of each row of the table
        self.document[order] = np.cumsum(new) - 1
        self.ids, self.hashes = ids[new], hashes[new]
        texts = table["data"].take(pa.array(order[new])).combine_chunks()
        self.data, self.bounds = text_bytes(texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks))


def anchor_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shard = Shard(table)
    keys, place = dense_places(anchors(shard.data, shard.bounds)[0])
    return keys, np.bincount(place, minlength=len(keys))


def string_digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of the DEPTH bytes from each start on."""
    at = np.append(np.arange(0, DEPTH - 8, 8), DEPTH - 8)
    salt = scramble(np.arange(1, 2 * len(at) + 1, dtype=np.uint64)).reshape(2, -1)
    found = [np.zeros((0, 2), np.uint64)]
    for own in np.array_split(starts, len(starts) // (1 << 16) + 1):
        words = np.ascontiguousarray(data[own[:, None, None] + at[:, None] + np.arange(8)]).view("<u8")[:, :, 0]
        mixed = scramble(words + salt[0])
        found.append(np.stack([scramble(mixed.sum(1)), (mixed * (salt[1] | np.uint64(1))).sum(1)], 1))
    return np.concatenate(found)


ENTRIES = {"key": pa.uint64(), "id": pa.int64(), "hash": pa.int64(), "start": pa.int64(), "size": pa.int64(), "sent": pa.int64()}
STRETCHES = "range int, from_shard int, data binary, " + ", ".join(f"{name} binary" for name in ENTRIES)


def repeated_stretches(table: pa.Table, answers: pa.Table, ranges: int, busy: int) -> pa.Table:
    """Text around each anchor that the corpus holds more than once, by range of anchors.

    A stretch that the shard has before, byte for byte, is known to be repeated: it goes without
    its text and to no particular range. Of busy anchors, the digest of each string goes.
    """
    if not table.num_rows:
        return pa.table({name: pa.array([], pa.int32() if i < 2 else pa.binary()) for i, name in enumerate(["range", "from_shard", "data", *ENTRIES])})
    shard, number = Shard(table), table["shard"][0].as_py()
    key, first, last = anchors(shard.data, shard.bounds)
    total = totals_of(answers)[dense_places(key)[1]]
    several = total > 1
    key, first, last, total = key[several], first[several], last[several], total[several]
    text, seen, new = shard.data.tobytes(), set(), np.zeros(len(key), np.bool_)
    for i, (a, b) in enumerate(zip(first.tolist(), (last + DEPTH).tolist())):
        stretch = text[a:b]
        if stretch not in seen:
            seen.add(stretch)
            new[i] = True
    del seen
    whole, split = new & (total <= busy), new & (total > busy)
    width = last[split] - first[split] + 1
    strings = np.repeat(first[split] - np.cumsum(width) + width, width) + np.arange(width.sum())
    digests = string_digests(shard.data, strings)
    _, earliest = np.unique(digests, axis=0, return_index=True)
    again = np.ones(len(strings), np.bool_)
    again[earliest] = False
    strings_, digests = strings[~again], digests[~again]
    known = joined_ranges(np.concatenate([first[~new], strings[again]]), np.concatenate([last[~new], strings[again]]) + DEPTH)

    start = np.concatenate([first[whole], strings_, known[0]])
    size = np.concatenate([last[whole] - first[whole] + DEPTH, np.full(len(strings_), DEPTH), known[1] - known[0]])
    sent = np.concatenate([size[:whole.sum()], np.full(len(strings_), 8), np.zeros(len(known[0]), np.int64)])
    at = np.concatenate([first[whole], len(text) + 8 * np.arange(len(strings_)), known[0]])
    text += digests[:, 1].tobytes()
    document = np.searchsorted(shard.bounds, start, "right") - 1
    fields = {"key": np.concatenate([key[whole], digests[:, 0], np.zeros(len(known[0]), np.uint64)]), "id": shard.ids[document],
              "hash": shard.hashes[document], "start": start, "size": size, "sent": sent}
    to = np.where(sent > 0, range_of(fields["key"], ranges).astype(np.int64), number % ranges)
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(ranges + 1))
    rows = [(i, order[a:b]) for i, (a, b) in enumerate(pairwise(cuts)) if a < b]
    columns = {"range": pa.array([i for i, _ in rows], pa.int32()), "from_shard": pa.array([number] * len(rows), pa.int32()),
               "data": pa.array([b"".join([text[a:a + n] for a, n in zip(at[own].tolist(), sent[own].tolist()) if n]) for _, own in rows], pa.binary())}
    return pa.table(columns | {name: pa.array([fields[name][own].tobytes() for _, own in rows], pa.binary()) for name in ENTRIES})


def joined_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of bytes in order, those that touch or overlap made one."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(start)])
    return start[first], end[np.append(first[1:], len(start)) - 1] if len(first) else end


def longest_previous(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each start, ascending, the longest string there, up to DEPTH bytes, that an earlier start has too.

    `text` holds at least DEPTH bytes from each start on.
    """
    padded = np.append(text, np.zeros(DEPTH, np.uint8)).astype(np.uint64)
    word = padded[:len(text)].copy()
    for i in range(1, 8):
        word = word << np.uint64(8) | padded[i:len(text) + i]
    rank, width = dense_places(word)[1], 8
    while 2 * width <= DEPTH:
        rank = dense_places(rank << 32 | np.append(rank[width:], np.zeros(width, np.int64))[:len(rank)])[1]
        width *= 2
    rank = rank[starts] << 32 | rank[starts + DEPTH - width]
    suffixes = np.argsort(rank, kind="stable")
    longest = np.zeros(len(starts), np.int64)
    for side in (-1, 1):  # the nearest suffix before and after that starts earlier
        near = np.arange(len(suffixes)) + side
        while True:
            late = (near >= 0) & (near < len(suffixes))
            late[late] = suffixes[near[late]] > suffixes[late]
            if not late.any():
                break
            near[late] = near[near[late]]
        found = np.flatnonzero((near >= 0) & (near < len(suffixes)))
        for part in np.array_split(found, len(found) // (1 << 16) + 1):
            a, b = starts[suffixes[part]], starts[suffixes[near[part]]]
            span = np.arange(DEPTH)
            differ = text[a[:, None] + span] != text[b[:, None] + span]
            common = np.where(differ.any(1), differ.argmax(1), DEPTH)
            longest[suffixes[part]] = np.maximum(longest[suffixes[part]], common)
    return longest


def repeated_ranges(asked: pa.Table) -> pa.Table:
    """Ranges of each shard's documents made of strings that occur earlier, for one range of anchors."""
    column = {name: np.concatenate([np.frombuffer(x.as_py(), kind.to_pandas_dtype()) for x in asked[name]]) for name, kind in ENTRIES.items()}
    counts = [len(x.as_buffer()) // 8 for x in asked["key"]]
    shard = np.repeat(asked["from_shard"].to_numpy(), counts)
    text = b"".join(x.as_py() for x in asked["data"])
    at = np.cumsum(column["sent"]) - column["sent"]
    repeated = column["sent"] == 0
    order = np.lexsort((column["start"], column["hash"], column["id"]))
    seen: set[tuple[int, bytes]] = set()
    for i in order[~repeated[order]].tolist():
        stretch = column["key"][i], text[at[i]:at[i] + column["sent"][i]]
        repeated[i] = stretch in seen
        seen.add(stretch)
    del seen
    found = [(shard[repeated], column["start"][repeated], column["start"][repeated] + column["size"][repeated])]
    left = order[~repeated[order] & (column["sent"][order] >= DEPTH)]
    _, place, several = np.unique(column["key"][left], return_inverse=True, return_counts=True)
    # Anchors are sorted a few at a time; strings of different anchors are never equal.
    turn = (np.cumsum(np.bincount(place, column["sent"][left] * (several[place] > 1), len(several))) // SORTED)[place]
    for part in np.unique(turn[several[place] > 1]):
        unlike = left[(turn == part) & (several[place] > 1)]
        size = column["sent"][unlike]
        joined = np.frombuffer(b"".join([text[at[i]:at[i] + column["sent"][i]] for i in unlike.tolist()]), np.uint8)
        begin = np.cumsum(size) - size
        strings = size - DEPTH + 1
        owner = np.repeat(np.arange(len(unlike)), strings)
        inner = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        again = longest_previous(joined, begin[owner] + inner) >= DEPTH
        start = column["start"][unlike][owner[again]] + inner[again]
        found.append((shard[unlike][owner[again]], start, start + DEPTH))
    to, start, end = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((start, to))
    to, start, end = to[order], start[order], end[order]
    # Within one anchor's strings the ranges overlap; keep what neighbours leave open.
    new = np.ones(len(to), np.bool_)
    new[1:] = (to[1:] != to[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    end = np.maximum.reduceat(end, first) if len(first) else end
    shards, cuts = np.unique(to[first], return_index=True)
    cuts = np.append(cuts, len(first))
    return pa.table({"to_shard": pa.array(shards, pa.int32()),
                     "starts": pa.array([start[first][a:b].tobytes() for a, b in pairwise(cuts)], pa.binary()),
                     "ends": pa.array([end[a:b].tobytes() for a, b in pairwise(cuts)], pa.binary())})


KEPT = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "kept": pa.binary(), "span_starts": pa.list_(pa.int64()), "span_lengths": pa.list_(pa.int64())}


def without_ranges(table: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of a shard without the given ranges."""
    if not table.num_rows:
        return pa.table({name: pa.array([], kind) for name, kind in KEPT.items()})
    shard = Shard(table)
    change = np.zeros(len(shard.data) + 1, np.int32)
    for name, step in (("starts", 1), ("ends", -1)):
        np.add.at(change, np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x.as_py(), np.int64) for x in found[name])]), step)
    gone = np.cumsum(change[:-1]) > 0
    own = shard.bounds[:-1][shard.bounds[:-1] < len(gone)]
    first, last = gone.copy(), gone.copy()
    first[1:] &= ~gone[:-1]
    last[:-1] &= ~gone[1:]
    first[own] = gone[own]
    last[own[own > 0] - 1] = gone[own[own > 0] - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    spans = np.searchsorted(first, shard.bounds)
    left = shard.data[~gone].tobytes()
    ends = np.append(0, np.cumsum(~gone))[shard.bounds]
    first_in = first - np.repeat(shard.bounds[:-1], np.diff(spans))
    lists = lambda values: pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.array(values, pa.int64()))
    columns = {"n_bytes": pa.array(np.diff(shard.bounds)), "kept": pa.array([left[a:b] for a, b in pairwise(ends)], pa.binary()),
               "span_starts": lists(first_in), "span_lengths": lists(last + 1 - first)}
    rows = pa.array(shard.document)
    return pa.table({"doc_id": table["doc_id"]} | {name: pa.chunked_array([c.take(rows)]) for name, c in columns.items()})


def remove_repeated_text(docs: DataFrame, busy: int = BUSY) -> DataFrame:
    """Documents without the byte strings that occur earlier in the corpus.

    `docs` has `doc_id` (whole numbers) and `text` (null: empty); other columns are ignored.
    Returns one row per input row: `doc_id`, `n_bytes`, `kept` (the remaining bytes, end to
    end; a cut may fall within a character) and the removed runs as `span_starts` and
    `span_lengths`. Rows without an id come after all others, in order of a hash of their
    text. Rows equal in id and text are one document and get the same result. `busy` changes how
    strings meet, not the result.
    """
    shards, n = sharded(docs)
    answers = count_keys(shards, n, anchor_counts)

    def stretches(table: pa.Table, found: pa.Table) -> pa.Table:
        return repeated_stretches(table, found, n, busy)

    ranges = (shards.groupBy("shard").cogroup(answers.groupBy("to_shard")).applyInArrow(stretches, STRETCHES)
              .groupBy("range").applyInArrow(repeated_ranges, "to_shard int, starts binary, ends binary"))
    return shards.groupBy("shard").cogroup(ranges.groupBy("to_shard")).applyInArrow(
        without_ranges, "doc_id long, n_bytes long, kept binary, span_starts array<long>, span_lengths array<long>")
