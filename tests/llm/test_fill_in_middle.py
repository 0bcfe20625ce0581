"""Cuts of every document against plain string slices, and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import regex
from pyspark.sql import functions as F

from lendscope.llm import fill_in_middle as fim

# Made-up texts: empty ones, markers, letters of one to four bytes, joined emoji, a very long text, repeated rows.
TEXTS = [None, "", "a", "ab", "über allem", "a <P> b", "x<M", "<S", "👩‍👩‍👧 é z" * 9, "line\r\nend\n", "word " * 300_000]
ROWS = [(i, t) for i, t in enumerate(TEXTS[:-1] * 30 + TEXTS[-1:] * 2)] + [(None, "no id"), (None, "no id"), (-3, "below zero"), (7, TEXTS[7])]


def test_cuts_and_round_trip(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS form", "'y' AS digest")
    for unit in (None, r"\X"):
        moved = fim.fill_in_middle(docs, unit).select("*", fim.restore("output", "form").alias("restored")).collect()
        want = []
        for doc_id, text in ROWS:
            text = text or ""
            units = regex.findall(unit or "(?s).", text)
            h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
            h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
            a, b = sorted(x % (len(units) + 1) for x in h[:2])
            prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
            if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
                row = ("plain", None, None, text)
            elif h[3] % 100 < 20:
                row = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
            else:
                row = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
            want.append((doc_id, len(units), *row, text))
        order = lambda row: (row[0] is None, row)
        assert sorted(map(tuple, moved), key=order) == sorted(want, key=order)
    assert fim.fill_in_middle(docs.limit(0)).collect() == []


def test_every_rank_of_the_skip_list():
    rng = np.random.default_rng(1)
    for n in (0, 1, fim.SKIP, fim.SKIP + 1, 5000):
        ends = np.cumsum(rng.integers(1, 9, n))
        index = fim.UnitIndex(int(ends[-1]) if n else 0, ends)
        assert [index.code_points(rank) for rank in range(n + 1)] == [0, *ends.tolist()]


def test_units_cover_the_text():
    assert fim.unit_ends("a, b", r"\w").tolist() == [1, 4]
    assert fim.unit_ends("a!", r"\w|x*").tolist() == [1, 2]


def test_restoring_null(spark):
    assert spark.range(1).select(fim.restore(F.lit(None).cast("string"), F.lit("psm"))).first()[0] is None
