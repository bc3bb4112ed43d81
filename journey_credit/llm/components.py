"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_credit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every id in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every id links its larger
    neighbours, then its smaller ones, to the smallest id it knows.  Each
    component ends as a star around its smallest id.  The steps are partial
    minima and joins on ids, written down after each round; links never leave
    the executors.  Rows with a null end are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        stars = links.join(lowest, "a")
        links = (
            stars.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct()
        )
        links = materialize(links, "components")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    lowest = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        lowest.select("id", F.col("id").alias("component"))
    )
