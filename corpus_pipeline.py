"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the tables. All but the last return rows with the columns of `documents`. A stage's result
is written to the shared work folder and read again, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.common import document_key, read_table, stored, word_count
from lendscope.llm.exact_dedup import exact_duplicates
from lendscope.llm.language_id import fit_language_model, predict_language
from lendscope.llm.packing import pack_documents
from lendscope.llm.simhash_dedup import near_duplicates
from lendscope.llm.source_mixing import emit_copies, mix_sources
from lendscope.session import ship_package


def with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is among `keys`, once each."""
    first = Window.partitionBy("key").orderBy("key")
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), document_key().alias("key"))
            .withColumn("listing", F.row_number().over(first)).where("listing = 1")
            .join(keys, "key", "left_semi").select("doc.*"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts, texts without any letter, and those in no language that the labels teach.

    Where no document has a label, every text with a letter stays.
    """
    ship_package(spark)
    model = fit_language_model(docs)
    return docs.where(predict_language("text", model)["known"] if model.languages else F.col("text").rlike(r"\p{L}"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    return with_keys(docs, exact_duplicates(docs).where("kept").select("key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the least id."""
    ship_package(spark)
    found = near_duplicates(docs)
    first = found.groupBy("root").agg(F.min("key").alias("key"))
    return with_keys(docs, first.select("key"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources share the words by weight."""
    return emit_copies(mix_sources(docs, word_count("text")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents into sequences of 1024 tokens."""
    ship_package(spark)
    return pack_documents(docs)


STAGES = [("language", identify_language), ("exact duplicates", drop_exact_duplicates),
          ("near duplicates", drop_near_duplicates), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
