"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of `links` (`a`, `b`, both long): root is its component's least node.

    Alternates two rewrites that keep components as they are until every component is a
    star around its least node. The first links each node's larger neighbours to the least
    node nearby, the second its smaller ones. Minima are pre-aggregated, and the joins have
    the links on one side, so a node with very many links is split like any skewed key.
    The number of rounds grows with the logarithm of the longest path.
    """
    oriented = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    oriented, before = stored(oriented, "links"), None
    while True:
        both = oriented.select(F.col("high").alias("node"), F.col("low").alias("next")).unionAll(
            oriented.select(F.col("low").alias("node"), F.col("high").alias("next")))
        least = both.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("least"))
        large = (both.where("next > node").join(least, "node")
                 .select(F.col("next").alias("high"), F.col("least").alias("low")).where("high > low").distinct())
        large = stored(large, "links")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        joined = large.join(least, "high")
        small = (joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionAll(joined.select("high", F.col("least").alias("low"))).where("high > low").distinct())
        oriented = stored(small, "links")
        now = oriented.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return oriented.select(F.col("high").alias("node"), F.col("low").alias("root")).unionAll(
        oriented.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
