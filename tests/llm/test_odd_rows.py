"""Every operator takes null and repeated rows, empty tables, very long texts and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendscope.llm import (exact_dedup, importance_resampling, language_id, neighbours, ngram_lm, packing, simhash_dedup,
                           source_mixing, substring_dedup, surrogates)
from lendscope.llm.common import word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use themselves.
CLASHING = ["key", "name", "doc", "size", "kept", "range", "shard", "learn", "fingerprint", "copies", "listing", "good", "hash"]
LONG = "one two three four five " * 60_000
# Made-up texts.
ROWS = [(1, "the cat sat on the mat", "en", "a", 1), (1, "the cat sat on the mat", "en", "a", 1), (2, None, None, None, None),
        (3, "", "en", "a", 0), (None, "no id here", "en", None, None), (None, "no id here either", "de", "b", None),
        (4, LONG, "en", "b", 1), (5, "1234 5678 !!", "en", "b", 1), (5, "same id, other text", "en", "a", 1),
        (6, "der Hund schläft \U0001F600", "de", "a", 1)]


def documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.select("*", *[F.lit("x").alias(c) for c in CLASHING])


def labels(docs):
    return docs.select("doc_id", F.lit(1).alias("quality"), F.lit(None).cast("int").alias("toxic"))


OPERATORS = {
    "mix": lambda docs: source_mixing.mix_sources(docs, word_count("text")),
    "fingerprints": simhash_dedup.near_duplicates,
    "substrings": substring_dedup.remove_repeated_text,
    "scores": lambda docs: ngram_lm.score_texts(docs, F.col("doc_id") != 3),
    "exact": exact_dedup.exact_duplicates,
    "surrogates": lambda docs: surrogates.replace_entities(docs, "secret"),
    "languages": lambda docs: docs.select(language_id.predict_language("text", language_id.fit_language_model(docs)).alias("l")),
    "resample": lambda docs: importance_resampling.resample(docs, labels(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(spark, name):
    assert len(OPERATORS[name](documents(spark, ROWS)).collect()) == len(ROWS)
    assert OPERATORS[name](documents(spark, [])).collect() == []


def test_packing_odd_rows(spark):
    pieces = packing.pack_documents(documents(spark, ROWS)).collect()
    assert sum(p.length for p in pieces if p.doc_id == 2) == 1
    assert sum(p.length for p in pieces if p.start == 0 and p.doc_id is None) > 2
    assert packing.pack_documents(documents(spark, [])).collect() == []


def test_stages_on_odd_rows(spark):
    for rows in (ROWS, []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, "")
            kept = found.collect()
            if name != "pack":
                assert found.columns == docs.columns
            if rows and name == "exact duplicates":
                texts = [r.text or "" for r in kept]
                assert len(texts) == len(set(texts)) == len({r[1] or "" for r in rows})
            if rows and name == "language":
                assert {r.doc_id for r in kept} == {1, None, 4, 5, 6} and len(kept) == len(rows) - 3


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = documents(spark, [r[:2] + (None,) + r[3:] for r in ROWS])
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {r.doc_id for r in kept} == {1, None, 4, 5, 6} and len(kept) == len(ROWS) - 3


def test_unrelated_texts_without_an_id_of_their_own_stay(spark):
    # Made-up texts; the last two differ from the first in case only.
    texts = ["red apples fall far from old trees", "seven ships sail north at dawn", "nobody reads long printed manuals today",
             "cold rain fills every empty barrel", "Red apples fall far from old trees", "RED apples fall far from old trees"]
    rows = [(i, t, "en", "a", 1) for i, t in zip([None, None, 7, 7, None, 8], texts)]
    kept = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()]
    assert len(kept) == 4 and {t.lower() for t in kept} == {t.lower() for t in texts}


def test_neighbours_of_odd_vectors(spark):
    # Made-up vectors: null, zero, with a null or non-finite part, of another length, repeated.
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (6, [1.0, 0.0, 0.0]), (8, [1.0, 1.0]), (7, [1.0, 1.0]), (None, [1.0, 0.0]), (9, [3.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors.where("vec_id = 0"), vectors).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 7, 1.0), (2, 8, 1.0), (3, 9, 2.0)]
    assert neighbours.nearest_neighbours(vectors.where("false"), vectors.where("false")).collect() == []
