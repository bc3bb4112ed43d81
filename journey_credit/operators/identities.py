"""Customer ids that belong to one person, because the same touch was delivered under each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_credit.functions.columns import strip_text
from journey_credit.session import materialize


def customer_identities(raw: DataFrame) -> DataFrame:
    """The person of every customer id in landed touches: the lowest id that it is linked to, however indirectly."""
    touches = raw.select(strip_text("customer_id").alias("customer_id"), strip_text("touchpoint_id").alias("touchpoint_id"))
    touches = materialize(touches.where(F.col("customer_id").isNotNull()).distinct(), "customer-touches")
    # Each id that shares a touch is linked to the lowest one on it, not to every other.
    shared = touches.where("touchpoint_id is not null").groupBy("touchpoint_id").agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("high"))
    links = touches.join(shared.where("low < high"), "touchpoint_id").where("customer_id <> low").select("customer_id", "low").distinct()
    people = connected(links.toDF("id", "root")).withColumnRenamed("id", "customer_id")
    all_ids = touches.select("customer_id").distinct().join(people, "customer_id", "left")
    all_ids = all_ids.select("customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = people.groupBy(F.col("root").alias("person_id")).agg((F.count(F.lit(1)) + 1).alias("linked_ids"))
    return all_ids.join(sizes, "person_id", "left").select(
        "customer_id", "person_id", F.coalesce("linked_ids", F.lit(1)).cast("bigint").alias("linked_ids")
    )


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the lowest id of its component, for every other id in ``links`` of these two.

    Each round points the neighbours of an id at the lowest of them, first those above it, then
    those below, so that chains fold up in few rounds.  When a round changes nothing, every component is a star
    around its lowest id.
    """
    links, state = materialize(links, "links"), None
    while state != (state := _fingerprint(links)):
        both = links.unionByName(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = both.groupBy("id").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "id"))
        above = both.where("root > id").join(lowest, "id").select(F.col("root").alias("id"), F.col("low").alias("root")).distinct()
        above = materialize(above, "links")
        lowest = above.groupBy("id").agg(F.min("root").alias("low"))
        below = above.join(lowest, "id").where("root > low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        links = materialize(below.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), "links")
    return links


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root"))).first())
