"""Read the application tables with their declared schemas.

A declared schema skips inference, fixes the types every operator relies on and
lets the parquet reader prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_as_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with the columns its files have, known ones in their declared type."""
    path = table_path(root, name)
    declared = {f.name: f for f in TABLE_SCHEMAS.get(name, T.StructType())}
    columns = [declared.get(f.name, f) for f in spark.read.parquet(path).schema]
    return spark.read.schema(T.StructType(columns)).parquet(path)


def table_state(spark: SparkSession, root: str, *names: str) -> str:
    """A digest of the tables' files (names, sizes, modification times) that changes with any of them.

    Jobs that keep a result for later calls make it part of the key.
    """
    digests = []
    for name in names:
        files = spark.read.parquet(table_path(root, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        digest = F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))
        digests.append(str(files.agg(F.count(F.lit(1)), digest).first()))
    return " ".join(digests)


def read_applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "applications")
