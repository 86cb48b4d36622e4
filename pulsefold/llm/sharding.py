"""Shards of nearly equal size whose groups of equal texts stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.common import stored, table, with_rank

# Groups below this share of a shard travel in bundles, so the driver plans for at
# most SHARDS * BUNDLES_PER_SHARD bundles and as many large groups, whatever the input.
BUNDLES_PER_SHARD = 512


def longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Gives each (unit, size), largest first, to the shard with the least so far."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard(docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its size in bytes, its shard and its place in the shard.

    Equal texts share a shard.  Sizes of the shards are as near as the largest
    group allows.  A null text is a group of its own with size 1, as an empty
    text has.  Rows that repeat a key have a slot each, in no fixed order
    between them; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    units = shards * BUNDLES_PER_SHARD
    rows = stored(docs.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.xxhash64(F.md5(F.encode(body, "UTF-8"))).alias("group")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("group_size")))
    # Large groups are planned one by one (negative units), small ones by bundle.
    large = F.col("group_size") * F.lit(units) > F.lit(total)
    planned = stored(groups.withColumn("unit", F.when(large, F.col("group")).otherwise(
        F.pmod("group", F.lit(units)))).withColumn("large", large))
    sizes = planned.groupBy("large", "unit").agg(F.sum("group_size").alias("size")).collect()
    placed = longest_first([((r.large, r.unit), r.size) for r in sizes], shards)
    plan = docs.sparkSession.createDataFrame(
        [(l, u, s) for (l, u), s in placed.items()], "large boolean, unit long, shard int")
    homes = planned.join(plan, ["large", "unit"]).select("group", "shard")
    settled = rows.join(homes, "group").select(key, "size", "text_crc32", "shard")
    return with_rank(settled, ["shard"], [key], "slot").select(
        key, "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` in one of 16 shards of nearly equal bytes."""
    return shard(table(spark, folder, "documents"))
