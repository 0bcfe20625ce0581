"""Helpers shared by the training-text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import scratch_path, ship_package

#: A word is a longest run of characters other than space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder `root`; also makes this package importable in workers."""
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs no more than a reread, and every later
    use sees the same rows, also where a value depends on how rows were partitioned.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Key that tells documents apart even where an id is null or repeated.

    Rows equal in id and text share a key: they are one document listed more than once.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("hash"))


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
