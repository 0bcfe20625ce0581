"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lendscope.llm import phrases


def plain_collocations(rows, least, absorb, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        gone = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= absorb * f[p[i:j]]}
        scored = []
        for phrase, a in often.items():
            if phrase not in gone:
                score, cut = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def test_phrases_against_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 9000)
    rng = random.Random(1)
    said = ["New York", "at the end of the day", "é, ü", "no no no", "x\x0by", "a b", "A.b"]
    rows = [(" ".join(rng.choice([*said, "the", "of", "day", "a", "b", "c;", "\t", "d\n"]) for _ in range(rng.choice([0, 1, 5, 60]))),
             rng.choice(["en", "de", None, "und"])) for _ in range(300)] + [(None, "en"), ("", None), ("no " * 3000, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS block", "2 AS a", "3 AS rank").repartition(3)
    for least, absorb, top in ((5, 100, 2000), (3, 60, 20)):
        found = phrases.collocations(docs, least, 5, absorb, top)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, absorb, top)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, l, r = 7_000_000_000_001, 90_000_000_000_007, 8_000_000_000_003, 7_500_000_000_011
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert row.select(phrases.chance_score("a", "n", "l", "r")).first()[0] == 1000 * a * n // (l * r)


def test_dense_and_sorted_counts_agree(monkeypatch):
    rng = np.random.default_rng(2)
    first, second = (np.minimum(rng.zipf(1.3, 200_000), 1 << 40) - 1 for _ in range(2))
    dense = []
    for pays in (1, 1 << 40):
        monkeypatch.setattr(phrases, "DENSE", pays)
        a, b, counts, place = phrases.count_pairs(first, second)
        assert (a[place] == first).all() and (b[place] == second).all() and counts.sum() == len(first)
        dense.append(dict(zip(zip(a.tolist(), b.tolist()), counts.tolist(), strict=True)))
    assert dense[0] == dense[1] == Counter(zip(first.tolist(), second.tolist()))



def test_packed_numbers():
    for numbers in ([], [0], [255, 256, 0], [1 << 40, 7]):
        assert phrases.unpack(phrases.pack(np.array(numbers, np.int64))).tolist() == numbers
