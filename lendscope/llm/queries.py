"""The training-text operators applied to the tables of a folder: `query(spark, root) -> DataFrame`."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import (exact_dedup, fill_in_middle, importance_resampling, language_id, neighbours, ngram_lm, packing,
                           phrases, simhash_dedup, source_mixing, substring_dedup, surrogates, toxicity)
from lendscope.llm.common import read_table, word_count


def fold(parts: int):
    """Remainder that splits documents into folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("words"))
    mixed = source_mixing.mix_sources(sizes, F.col("words"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash_dedup.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    found = substring_dedup.remove_repeated_text(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("span_starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, by a model that never saw the held-out seventh."""
    found = ngram_lm.score_texts(read_table(spark, root, "documents"), fold(7) != 2)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents")).drop("key")


#: Session setting with the key that surrogates are drawn from.
SECRET = "spark.lendscope.surrogates.secret"


def anonymised_documents(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    The key is `secret` or the session's setting `SECRET`. Without either a new one is drawn, and
    another run gives other surrogates.
    """
    secret = secret or spark.conf.get(SECRET, None) or secrets.token_hex(32)
    return surrogates.replace_entities(read_table(spark, root, "documents"), secret)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum per piece."""
    return packing.piece_digests(packing.pack_documents(read_table(spark, root, "documents")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, root, "documents")
    model = language_id.fit_language_model(docs.where(fold(5) != 0))
    found = docs.select("doc_id", (fold(5) == 0).alias("held_out"), language_id.predict_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document, and which ones a sample that reads like good text keeps."""
    return importance_resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return phrases.collocations(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    seen = fold(4) != 2
    model = toxicity.fit_toxicity_model(docs.where(seen), labels.where(seen))
    scored = docs.select("doc_id", (~seen).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document with its middle moved to the end, and of the text restored from that."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, root, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restore("output", "form"), 256).alias("restored_sha256"))
