"""Pack token sequences of documents into training windows with next to no padding.

A document's full windows stand alone. What is left of it, less than a window, is placed
online by the sum-of-squares rule: of all fill levels that have room, take the one after
which the squared counts of partly filled windows per level add up to least. The counts
live in one array with an entry per level. Spreading windows over many levels keeps
partners at hand for any later remainder.

Each task packs the documents it reads, so nothing is shuffled, and its memory holds at
most `open_windows` partly filled windows. Beyond that, and at the end, those windows are
closed: their pieces are cut anew so that all but the last are full. The last one's
tokens go into windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space, as the split pattern sees it, that are encoded on their own if need be.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Token id that ends every document.
DOCUMENT_END = 0


class Tokenizer:
    """The byte-level BPE vocabulary of `folder` (default: the folder TOKENIZER_DIR names)."""

    def __init__(self, folder: str | None = None):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=END_OF_TEXT)

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        """The same vocabulary for white space alone; few tasks need it."""
        return tiktoken.Encoding("white_space", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the split pattern gives up on a million white space characters in a row
            return self.ids_around_white_space(text)

    def ids_around_white_space(self, text: str) -> np.ndarray:
        """The same ids, with long runs of white space encoded on their own.

        As in the split pattern, a run leaves its last character to a word that follows.
        """
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            closed = run.end() == len(text) or text.startswith(tuple(END_OF_TEXT), run.end())
            end = run.end() if closed else run.end() - 1
            parts += [self.encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      self.spaces.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*parts, self.encoding.encode_to_numpy(text[at:], allowed_special="all")])


class Piece:
    """A run of one document's tokens."""

    __slots__ = ("doc_id", "start", "ids", "total")

    def __init__(self, doc_id, start: int, ids: np.ndarray, total: int):
        self.doc_id, self.start, self.ids, self.total = doc_id, start, ids, total

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:at], self.total),
                Piece(self.doc_id, self.start + at, self.ids[at:], self.total))


class WindowPacker:
    """Online packing of one task's documents; methods yield finished windows (lists of pieces)."""

    def __init__(self, window: int, open_windows: int):
        self.window, self.most = window, open_windows
        self.levels: list[list[list[Piece]]] = [[] for _ in range(window)]
        self.counts = np.zeros(window + 1, np.int64)

    def add(self, doc_id, ids: np.ndarray) -> Iterator[list[Piece]]:
        full = len(ids) // self.window * self.window
        for at in range(0, full, self.window):
            yield [Piece(doc_id, at, ids[at:at + self.window], len(ids))]
        if full < len(ids):
            yield from self.place(Piece(doc_id, full, ids[full:].copy(), len(ids)))
        if self.counts.sum() > self.most:
            yield from self.close(keep_last=True)

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        size = len(piece.ids)
        before = self.counts[:self.window - size + 1]
        # Change of the sum of squares if a window of each level takes the piece. Neither an
        # empty nor a full window is partly filled, so neither counts.
        change = 2 * (self.counts[size:] - before) + 2
        change[0] = 2 * self.counts[size] + 1
        if size < self.window:
            change[-1] = 1 - 2 * before[-1]
        allowed = before > 0
        allowed[0] = True
        best = np.where(allowed, change, np.iinfo(np.int64).max)
        level = len(best) - 1 - int(np.argmin(best[::-1]))  # of equals the fullest
        pieces = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
        else:
            self.levels[level + size].append(pieces)
            self.counts[level + size] += 1

    def close(self, keep_last: bool = False) -> Iterator[list[Piece]]:
        """Recut all partly filled windows into full ones; the rest stays open or gets power-of-two lengths."""
        rest = [piece for level in reversed(self.levels) for pieces in level for piece in pieces]
        self.levels = [[] for _ in range(self.window)]
        self.counts[:] = 0
        left = sum(len(piece.ids) for piece in rest)
        rest.reverse()
        while left:
            if left < self.window and keep_last:
                self.levels[left].append(rest[::-1])
                self.counts[left] = 1
                return
            room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                piece = rest.pop()
                if len(piece.ids) > room:
                    piece, later = piece.cut(room)
                    rest.append(later)
                room -= len(piece.ids)
                pieces.append(piece)
            yield pieces


def pack_documents(docs: DataFrame, window: int = 1024, tokenizer_dir: str | None = None,
                   open_windows: int = 4096) -> DataFrame:
    """Packed pieces of all documents of `docs` (`doc_id`, `text`; other columns are ignored).

    Returns one row per piece: `doc_id`, `start` (tokens of the document before it),
    `length`, `ids` (its token ids, little-endian unsigned 32-bit), `doc_tokens`,
    `sequence_id` (its window) and `offset` (its place there). Every document ends in the
    token 0; a null or empty text is that token alone. Rows are packed one by one, so a
    repeated or null id is no special case. An empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(tokenizer_dir)
        packer = WindowPacker(window, open_windows)
        next_id = TaskContext.get().partitionId() << 40
        kind = None

        def rows(windows: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal next_id
            for pieces in windows:
                offset = 0
                for p in pieces:
                    yield (p.doc_id, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.total, next_id, offset)
                    offset += len(p.ids)
                next_id += 1

        def batch(found: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=schema.names)

        found: list[tuple] = []
        for part in batches:
            kind = part.column(0).type
            for doc_id, text in zip(part.column(0), part.column(1)):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(DOCUMENT_END))
                for row in rows(packer.add(doc_id.as_py(), ids)):
                    found.append(row)
                    if len(found) == 4096:
                        yield batch(found)
                        found = []
        found.extend(rows(packer.close()))
        if found:
            yield batch(found)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
