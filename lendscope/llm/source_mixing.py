"""Mix documents of several sources so that each source fills its share of the words.

Targets share out the corpus's total size by weight. No source is asked for more than
`most` times what it holds; what is cut off there is shared out again by weight.

Within a source every document is due `target / source size` copies. Systematic sampling
turns these fractions into whole copies: the expected copies are summed up along the
source, one random offset is added, and a document is emitted once for each integer the
running sum passes at it. Documents are lined up by size, so the copies taken are spread
evenly over short and long documents and their words add up close to the target.

The running sum never needs a whole source in one place. Documents fall into buckets of
one source, one narrow range of sizes and one of a fixed number of hash slots; a bucket's
running sum starts where the counts of the earlier buckets end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.common import stored

#: Buckets per doubling of the document size, and hash slots per such range of sizes.
SIZE_STEPS, SLOTS = 8, 64


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target size per source from (source, source_size), one row per source.

    Sources take `weights` in turn, in code point order, null last. With sources ordered
    by how soon they reach their limit, the first one whose limit lies above the level
    that the rest would get fixes that level. Only one row per source meets here.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    limits = (sizes.withColumn("weight", weight)
              .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)
    return levels.select("source", "source_size",
                         F.least(F.col("limit"), F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
                seed: int = 0) -> DataFrame:
    """Copies that the mix takes of each document.

    `docs` has `doc_id` and `source`; `size` is an expression over its columns. Returns one
    row per input row: `doc` (the input row as a struct, so its column names never clash
    with others), `size`, `source_size`, `target` and `copies` (0 where the mix leaves the
    document out). A null source is a source of its own. Null and repeated ids only
    influence the order of equal sizes. Rows of an empty source (size 0) get no copy.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("doc.source")), F.lit(""))  # never null: joins need no null-safe keys
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), size.alias("size"))
            .select("doc", "size", name.alias("name"),
                    F.floor(F.log2(F.col("size") + 1) * SIZE_STEPS).cast("int").alias("step"),
                    F.pmod(F.xxhash64("doc.doc_id"), F.lit(SLOTS)).cast("int").alias("slot")))
    bucket = ["name", "step", "slot"]
    counts = stored(rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"),
                                              F.first("doc.source").alias("source")), "mix-buckets")
    targets = source_targets(counts.groupBy("name", "source").agg(F.sum("words").alias("source_size"))
                             .select("source", "source_size"), weights, most)
    targets = targets.select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("name"),
                             "source_size", "target")
    earlier = Window.partitionBy("name").orderBy("step", "slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(targets, "name").select(*bucket, "before", "source_size", "target"))
    place = F.row_number().over(Window.partitionBy(*bucket).orderBy("size", "doc.doc_id")) + F.col("before")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("name")), F.lit(4096)) / 4096.0
    passed = lambda at: F.floor(F.col("rate") * at + F.col("offset"))
    return (rows.join(starts, bucket)
            .withColumn("place", place).withColumn("rate", rate).withColumn("offset", offset)
            .select("doc", "size", "source_size", "target",
                    (passed(F.col("place")) - passed(F.col("place") - 1)).cast("long").alias("copies")))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it."""
    return (mixed.where(F.col("copies") > 0)
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
            .select("doc.*"))
