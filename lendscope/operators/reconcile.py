"""Find what changed between two versions of a table, reading only what differs in full.

Both versions are reduced to a digest per row, and these to a digest per bucket of keys. Rows
of buckets that agree are done with. In the others the rows' digests tell which keys differ,
and only those rows are compared column by column.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets of keys. Their digests are small enough to send to every machine.
BUCKETS = 4096


def row_digests(rows: DataFrame, key: str, columns: Sequence[str], buckets: int) -> DataFrame:
    """`key`, its `bucket` and a 64-bit `digest` of the columns; a null differs from any value."""
    missing = [F.col(c).isNull() for c in columns]
    return rows.where(F.col(key).isNotNull()).select(
        key, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket"), F.xxhash64(*columns, *missing).alias("digest"))


def table_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str], path: str, buckets: int = BUCKETS) -> DataFrame:
    """One row per key that differs: `key`, `change` and `changed_columns`.

    Both tables have one row per `key`; rows without one are left out. `change` is 'added',
    'lost' or 'changed'. `changed_columns` names the columns that differ, in the given order,
    and is null for rows that only one version has. Null equals null and NaN equals NaN. The
    digests are written below `path`. Two unlike rows have the same digest once in 2 ** 64.
    """
    spark = new.sparkSession
    digests = {}
    for name, rows in (("old", old), ("new", new)):
        place = os.path.join(path, name)
        row_digests(rows, key, columns, buckets).write.parquet(place)
        digests[name] = spark.read.parquet(place)
    whole = [d.groupBy("bucket").agg(F.struct(F.count(F.lit(1)).alias("rows"), F.bit_xor("digest").alias("digest")).alias(name))
             for name, d in digests.items()]
    unlike = whole[0].join(whole[1], "bucket", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("bucket")
    was, now = (d.join(F.broadcast(unlike), "bucket", "left_semi").select(key, F.col("digest").alias(name)) for name, d in digests.items())
    keys = was.join(now, key, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(key)
    was, now = (rows.join(keys, key, "left_semi").select(key, F.struct(*columns).alias(name)) for name, rows in (("old", old), ("new", new)))
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "lost").otherwise("changed")
    return (was.join(now, key, "full").select(key, change.alias("change"), differ.alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))))
