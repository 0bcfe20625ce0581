"""Exact deduplication by naming blocks.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks of the whole
corpus are sorted and numbered, so equal blocks and only they share an integer name. Then
adjacent names are paired, the distinct pairs sorted and numbered in turn, and so on until
each document is down to one name. Together with the number of rounds that took, the name
identifies the text: there is no hash whose collision could merge two different texts.

Block bytes are shuffled once, each distinct block once per task. A block finds its name
through the 64-bit hash it was sorted by; should two blocks share that hash, those blocks
are matched by their bytes. A text that fills a third of the corpus is one key among the
distinct blocks and pairs, and adaptive execution splits the joins that bring names back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.common import document_key, stored


def numbered(keys: DataFrame, *order: str) -> DataFrame:
    """Distinct rows of `keys`, sorted within their partitions and numbered; stored, so the names stay."""
    return stored(keys.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id()), "names")


def named_blocks(docs: DataFrame, block_bytes: int, hash_block: Callable[[str], Column]) -> DataFrame:
    """Rows (key, at, name): the name of each block of each document of `docs` (key, data)."""
    last = F.greatest(F.ceil(F.octet_length("data") / block_bytes) - 1, F.lit(0)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes)))
    blocks = docs.select("key", F.posexplode(cut).alias("at", "block")).withColumn("hash", hash_block("block"))
    slots = blocks.groupBy("hash").agg(F.sort_array(F.collect_set("block")).alias("blocks"))
    shared = F.size("blocks") > 1
    names = numbered(slots.select("hash", F.posexplode("blocks").alias("rank", "block"), shared.alias("shared"))
                     .select("hash", "rank", "shared", F.when(F.col("shared"), F.col("block")).alias("block")),
                     "hash", "rank")
    by_hash = names.where(~F.col("shared")).select("hash", "name")
    found = blocks.select("key", "at", "hash").join(by_hash, "hash").select("key", "at", "name")
    by_bytes = names.where("shared").select("hash", "block", "name")
    if by_bytes.isEmpty():
        return found
    return found.unionByName(blocks.join(by_bytes, ["hash", "block"]).select("key", "at", "name"))


def text_identities(docs: DataFrame, block_bytes: int = 4096,
                    hash_block: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """One row (key, rounds, name) per document key of `docs` (`doc_id`, `text`).

    Equal texts, and only they, agree in `rounds` and `name`. A null text counts as empty.
    See `document_key` for the key of rows with a null or repeated id.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    blocks = named_blocks(docs.select(document_key().alias("key"), data.alias("data")), block_bytes, hash_block)
    # collect_set: a row listed twice has the same names at the same places.
    lists = stored(blocks.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("at", "name"))).alias("found"))
                   .select("key", F.col("found.name").alias("names")), "name-lists")
    done, rounds = [], 0
    while True:
        done.append(lists.where(F.size("names") == 1).select("key", F.lit(rounds).alias("rounds"),
                                                            F.col("names")[0].alias("name")))
        lists, rounds = lists.where(F.size("names") > 1), rounds + 1
        if lists.isEmpty():
            break
        lists = paired(lists)
    identities = done[0]
    for part in done[1:]:
        identities = identities.unionByName(part)
    return identities


def paired(lists: DataFrame) -> DataFrame:
    """One round: each list of names becomes the list of the names of its adjacent pairs."""
    pairs = F.transform(F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)), lambda i: F.struct(
        F.get("names", i).alias("left"), F.coalesce(F.get("names", i + 1), F.lit(-1)).alias("right")))
    rows = lists.select("key", F.posexplode(pairs).alias("at", "pair")).select("key", "at", "pair.left", "pair.right")
    names = numbered(rows.select("left", "right").distinct(), "left", "right")
    return stored(rows.join(names, ["left", "right"]).groupBy("key")
                  .agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("found"))
                  .select("key", F.col("found.name").alias("names")), "name-lists")


def exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Which row of each group of equal texts stays.

    `docs` has `doc_id` and `text` (null: empty); other columns are ignored. Returns one row
    per input row: `doc_id`, `key`, `keep_id` (largest id of the group), `group_size`,
    `kept` and `text_sha256`. Just one row of a group is kept, also where a row is listed
    several times. A null id counts as smaller than any other.
    """
    listed = Window.partitionBy("key").orderBy("doc_id")
    rows = (docs.select("doc_id", document_key().alias("key"),
                        F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256"))
            .withColumn("listing", F.row_number().over(listed)))
    identities = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("listings"))
                        .join(text_identities(docs, block_bytes), "key"), "identities")
    first = F.max(F.struct(F.col("key.id").alias("id"), F.col("key.hash").alias("hash")))
    # Stored, so that the join below is free to split the rows of a very large group.
    groups = stored(identities.groupBy("rounds", "name").agg(first.alias("first"), F.sum("listings").alias("group_size")), "groups")
    decided = identities.join(groups, ["rounds", "name"]).select("key", "first", "group_size")
    return (rows.join(decided, "key")
            .select("doc_id", "key", F.col("first.id").alias("keep_id"), "group_size",
                    ((F.col("key") == F.col("first")) & (F.col("listing") == 1)).alias("kept"), "text_sha256"))
