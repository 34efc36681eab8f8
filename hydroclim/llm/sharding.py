"""Stable sharding by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroclim.llm.storage import numbered_within, read_documents

#: region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SHARD_TREE: Tree = {
    "region-0": {"rack-0": {0: 1, 1: 1, 2: 1, 3: 1}, "rack-1": {4: 1, 5: 1, 6: 1, 7: 1}},
    "region-1": {"rack-0": {8: 1, 9: 1, 10: 1, 11: 1}, "rack-1": {12: 1, 13: 1, 14: 1, 15: 1}},
}
#: A new shard opens a region of its own, so no draw between existing shards changes.
GROWN_TREE: Tree = {**SHARD_TREE, "region-2": {"rack-0": {16: 1}}}


def weight(node) -> float:
    return sum(map(weight, node.values())) if isinstance(node, Mapping) else float(node)


def draw(key: Column, node: Mapping, path: str) -> Column:
    """The child of ``node`` that wins ``key``: the shortest exponential waiting time at the rate of the child's weight.

    A child's time depends only on the key, the child's name and its weight.
    When one weight changes, keys move to or from that child alone.
    """
    times = []
    for name, child in node.items():
        uniform = (F.xxhash64(key, F.lit(f"{path}/{name}")).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
        times.append(F.struct((-F.log(uniform) / weight(child)).alias("time"), F.lit(name).alias("name")))
    return F.array_min(F.array(*times))["name"]


def choose(by: Column, options: Mapping[str, Column]) -> Column:
    """The option named by ``by``."""
    result = F.lit(None)
    for name, value in options.items():
        result = F.when(by == name, value).otherwise(result)
    return result


def assign_shards(df: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Add column ``name``: the shard of ``key``, found by one draw at each level of the tree."""
    rack = choose(F.col("_region"), {r: F.concat(F.lit(f"{r}/"), draw(F.col(key), racks, r)) for r, racks in tree.items()})
    shard = choose(F.col("_rack"), {f"{r}/{k}": draw(F.col(key), shards, f"{r}/{k}")
                                    for r, racks in tree.items() for k, shards in racks.items()})
    return (df.withColumn("_region", draw(F.col(key), tree, "")).withColumn("_rack", rack)
            .withColumn(name, shard.cast("int")).drop("_region", "_rack"))


def shard_documents(spark: SparkSession, base: str, tree: Tree = SHARD_TREE, grown: Tree = GROWN_TREE) -> DataFrame:
    """Every document with its shard, its place in the shard and its shard after growth.

    The shard depends on doc_id alone: rows that repeat an id share a shard, and
    so do rows without one. A null text has no bytes. ``slot`` counts from 0
    without gaps in each shard.
    """
    body = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, base).select(
        "doc_id", (F.octet_length(body).cast("long") + 1).alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))
    docs = assign_shards(assign_shards(docs, "doc_id", tree, "shard"), "doc_id", grown, "grown_shard")
    return (numbered_within(docs, "shard", [F.col("doc_id"), F.col("text_crc32")], "sharding")
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("number").alias("slot"), "grown_shard"))
