"""Writers: CSV export, catalog tables and replaceable tables.

Every writer returns a DataFrame that reads the written data back, so a caller
continues from stored files (a cut lineage) rather than recomputing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: CSV settings under which every value reads back as it was: spaces stay, an empty string
#: differs from null, quotes are doubled, and timestamps keep their microseconds.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"',
               "nullValue": r"\N", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    r"""Write CSV files with a header, replacing earlier output at `path`.

    CSV keeps no types, so reading back takes a schema; with it, every value is as
    before. Null is written as \N, so a text of just these two characters becomes null.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, schema or df.schema)


def create_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Save a new managed catalog table; fails if a table of that name exists."""
    df.write.format(fmt).mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace a managed catalog table in the named format.

    Parquet has no atomic replace: readers may briefly see no table. A
    transactional format, when installed, can be named instead.
    """
    df.write.format(fmt).mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def append_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Append rows to a table; the first use creates it with its files in `path`."""
    writer = df.write.format(fmt).mode("append")
    if not df.sparkSession.catalog.tableExists(name):
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header: with the declared schema when given, else inferring types."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def point_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Make the catalog name `name` an external table over the files in `path`.

    Readers see either the previous or the new files, and none are deleted. An existing
    managed table of that name is left alone and reported as an error.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def publish_version(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a new version of a table to `path` and point the catalog name at it (see `point_table`)."""
    df.write.format(fmt).mode("errorifexists").save(path)
    return point_table(df.sparkSession, name, path, fmt)
