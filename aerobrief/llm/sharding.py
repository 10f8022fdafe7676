"""Deal documents out to shards of nearly equal bytes, equal texts together.

Groups of equal texts are scheduled longest first: the largest goes to the
least-loaded shard, taken from a heap, and so on. Only groups too large to share
a bundle are scheduled by themselves, and there can be at most a fixed number of
those, since their sizes add up to no more than the whole. All others are hashed
into a fixed number of bundles. So the schedule is short at any scale, and the
shards differ by about one bundle unless one group exceeds a shard's share.

A document's size is the UTF-8 length of its text plus 8. Null texts count as
empty. Repeated rows belong to one group. An empty table gives no rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobrief.session import saved

BUNDLES_PER_SHARD = 256
ROWS_PER_CHUNK = 100_000


def longest_first(sizes: dict, shards: int) -> dict:
    """A shard for every key: keys by falling size, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    out = {}
    for key in sorted(sizes, key=lambda k: (-sizes[k], k)):
        load, shard = loads[0]
        out[key] = shard
        heapq.heapreplace(loads, (load + sizes[key], shard))
    return out


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    Texts are read once; what follows works on a few numbers per document.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("copies_key"),
    ), "sharding")
    spark = rows.sparkSession
    bundles = shards * BUNDLES_PER_SHARD
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    groups = rows.groupBy("copies_key").agg(F.sum("size").alias("size"))
    own = F.col("size") * bundles >= total  # at most ``bundles`` groups are as large
    item = F.when(own, F.col("copies_key")).otherwise(F.pmod("copies_key", F.lit(bundles)))
    sizes = {(r["own"], r["item"]): r["size"] for r in
             groups.groupBy(own.alias("own"), item.alias("item")).agg(F.sum("size").alias("size")).toLocalIterator()}
    plan = longest_first(sizes, shards)
    table = lambda large, name: F.broadcast(spark.createDataFrame(  # at most ``bundles`` rows
        [(k, s) for (own, k), s in plan.items() if own == large], f"{name} long, {name}_shard int"))
    placed = (
        rows.withColumn("bundle", F.pmod("copies_key", F.lit(bundles)))
        .join(table(True, "large").withColumnRenamed("large", "copies_key"), "copies_key", "left")
        .join(table(False, "bundle"), "bundle", "left")
        .withColumn("shard", F.coalesce("large_shard", "bundle_shard"))
        # Rows are numbered in chunks of bounded size; each chunk starts where the one before ends.
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id", "copies_key"), F.lit(max(1, n_rows // ROWS_PER_CHUNK))))
    )
    chunks = placed.groupBy("shard", "chunk").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("shard", "chunk", F.coalesce(before, F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "chunk").orderBy("doc_id", "copies_key")
    return (
        placed.withColumn("place", F.row_number().over(order))
        .join(chunks, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
    )
