"""Fill-in-the-middle texts: a document cut in three, with its middle moved to the end.

A text is a sequence of units: code points, or the matches of a pattern such as grapheme
clusters, so that no cut falls inside one. The cuts are ranks among the units, and an
indexable skip list finds them. Its lowest lane has one link per unit, and every lane above
has one link for each `SKIP` links below. A link carries two widths: the units and the code
points it passes. A search runs along a lane as long as the rank allows, then goes down one,
so the widths add up to the exact place of the cut.

The cuts and the form are drawn from a hash of the document's id, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
SKIP = 16


class UnitIndex:
    """Skip list over the units of one text; `ends` holds where each ends, None if every code point is one."""

    def __init__(self, length: int, ends: np.ndarray | None = None):
        units = np.broadcast_to(np.int64(1), length if ends is None else len(ends))
        self.size = len(units)
        self.lanes = [(units, units if ends is None else np.diff(ends, prepend=0))]
        while len(self.lanes[-1][0]) > SKIP:
            below = self.lanes[-1]
            firsts = np.arange(0, len(below[0]), SKIP)
            self.lanes.append((np.add.reduceat(below[0], firsts), np.add.reduceat(below[1], firsts)))

    def code_points(self, rank: int) -> int:
        """Code points in the first `rank` units."""
        link = units = points = 0
        for widths, lengths in reversed(self.lanes):
            link *= SKIP
            while link < len(widths) and units + widths[link] <= rank:
                units += int(widths[link])
                points += int(lengths[link])
                link += 1
        return points


def unit_ends(text: str, unit: str) -> np.ndarray:
    """Where each unit ends: at the end of each match, and of the text if the last match ends before it."""
    ends = [m.end() for m in regex.finditer(unit, text) if m.end() > m.start()]
    return np.array(ends if not text or ends and ends[-1] == len(text) else [*ends, len(text)], np.int64)


def move_middle(text: str, draws: list[int], unit: str | None, plain: int, suffix_first: int) -> tuple:
    """Number of units, form, length of prefix and middle in code points, and the new text."""
    index = UnitIndex(len(text), None if unit is None else unit_ends(text, unit))
    if not text or draws[2] % 100 >= 100 - plain or regex.search(MARKERS, text):
        return index.size, "plain", None, None, text
    first, last = sorted(index.code_points(draw % (index.size + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < suffix_first:
        return index.size, "spm", first, last - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return index.size, "psm", first, last - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, unit: str | None = None, plain: int = 10, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """One row per document: `doc_id`, `n` (units), `form`, `prefix_chars`, `middle_chars` and `output`.

    `docs` has `doc_id` and `text`; other columns are ignored. `unit` is a pattern whose matches
    may not be cut; by default every code point is a unit. Of 100 documents, about `plain` keep
    their text (form `plain`, null lengths), and about `suffix_first` of the others start with
    the suffix (`spm`, else `psm`). A text that holds a marker stays plain, so `restore` is exact.

    A null text counts as empty, and an empty one is plain. Rows equal in id and text give equal
    rows. Documents without an id all draw the same numbers.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.substring(digest, 1, 32).alias("digest"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            found, size = [], 0
            for i in range(len(batch)):
                doc_id, text, digest = (column[i].as_py() for column in batch.columns)
                draws = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
                found.append((doc_id, *move_middle(text, draws, unit, plain, suffix_first)))
                size += len(text)
                if size > 1 << 23 or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=names)
                    found, size = [], 0

    return rows.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that `fill_in_middle` made `output` from; null where either is null."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    first, second, middle = (F.get(F.split(output, MARKERS), F.lit(i)) for i in (1, 2, 3))
    in_order = F.when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
    return F.when(form == "plain", output).otherwise(in_order)
