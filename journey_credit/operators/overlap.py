"""How many journeys pairs of channels share, from small summaries per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A summary keeps up to 2**15 hashes, about 256 KB: counts are exact up to there, then within a percent or so.
LOG_ENTRIES = 15


def monthly_reach(clean: DataFrame) -> DataFrame:
    """One theta sketch of journeys per month and channel; sketches of several months can be combined."""
    return clean.groupBy("event_month", "channel").agg(F.theta_sketch_agg("journey_id", LOG_ENTRIES).alias("reach"))


def channel_overlap(reach: DataFrame, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Journeys that touch either or both of two channels in the given months, from stored summaries alone."""
    months = reach
    if first_month:
        months = months.where(F.col("event_month") >= first_month)
    if last_month:
        months = months.where(F.col("event_month") <= last_month)
    channels = months.groupBy("channel").agg(F.theta_union_agg("reach", LOG_ENTRIES).alias("reach"))
    a, b = (channels.select(F.col("channel").alias(f"channel_{x}"), F.col("reach").alias(f"reach_{x}")) for x in "ab")
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    # One row per channel on either side, so the pairs are no more than the result.
    return a.join(b, F.col("channel_a") < F.col("channel_b")).select(
        "channel_a",
        "channel_b",
        count(F.theta_union("reach_a", "reach_b", LOG_ENTRIES)).alias("journeys_either"),
        count(F.theta_intersection("reach_a", "reach_b")).alias("journeys_both"),
    )
