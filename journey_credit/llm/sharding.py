"""Sharding by extendible hashing: only buckets over the byte limit split on another hash bit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_credit.llm.text import text_or_empty
from journey_credit.session import materialize

# Bits examined per pass; a pass sums bytes once and rolls them up to every depth it covers.
PASS_BITS = 8


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """The shard of every document, so that each shard's texts fit ``max_bytes``.

    Documents are hashed by ``doc_id``.  The directory starts with one bucket
    for all; a bucket whose UTF-8 texts exceed ``max_bytes`` splits on its
    next hash bit, and buckets that fit never split again.  Returns one row
    per input row: ``doc_id``, ``doc_bytes``, ``shard`` (the hash bits that
    index it, as text; empty for a single shard), ``shard_bytes``.

    A null text has 0 bytes.  Rows with one ``doc_id`` (or none) stay
    together, so a bucket of a single id is final even if it is too large; that is the only
    case in which a shard exceeds the limit.  An empty table has no shards.
    Other columns are ignored.
    """
    rows = materialize(
        docs.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("doc_bytes"))
        .withColumn("key", F.xxhash64("doc_id")),
        "shard-sizes",
    )
    done, depth = [], 0
    while True:
        last = min(64, depth + PASS_BITS)
        placed = rows.withColumn("slot", _bits(last)).join(_directory(rows, depth, last, max_bytes), "slot", "left")
        placed = materialize(placed.drop("slot"), "shard-pass")
        done.append(placed.where("shard is not null"))
        rows, depth = placed.where("shard is null").select("doc_id", "doc_bytes", "key"), last
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionByName, done).select("doc_id", "doc_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, max_bytes: int, path: str) -> DataFrame:
    """Write ``docs`` to ``path`` as Parquet, one folder ``shard=<bits>`` per shard; return the assignment.

    Rows need unique ids.  ``path`` must not exist.
    """
    shards = assign_shards(docs, max_bytes)
    shard = shards.select(F.col("doc_id").alias("shard_doc_id"), F.concat(F.lit("b"), "shard").alias("shard"))
    rows = docs.drop("shard").join(shard, F.col("doc_id") == F.col("shard_doc_id")).drop("shard_doc_id")
    rows.repartition("shard").write.partitionBy("shard").parquet(path)
    return shards


def _bits(depth: int | Column) -> Column:
    """The first ``depth`` bits of the key as text."""
    return F.substring(F.lpad(F.bin("key"), 64, "0"), 1, depth)


def _directory(rows: DataFrame, first: int, last: int, max_bytes: int) -> DataFrame:
    """For each hash prefix of ``last`` bits, the shallowest bucket from depth ``first`` that is final."""
    slots = rows.groupBy(_bits(last).alias("slot")).agg(
        F.sum("doc_bytes").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")
    )
    levels = slots.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("depth")).withColumn(
        "shard", F.expr("left(slot, depth)")
    )
    final = (
        levels.groupBy("shard")
        .agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where((F.col("shard_bytes") <= max_bytes) | (F.col("low") == F.col("high")))
        .select("shard", "shard_bytes")
    )
    return (
        levels.select("slot", "depth", "shard")
        .join(final, "shard")
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("bucket"))
        .select("slot", "bucket.shard", "bucket.shard_bytes")
    )
