"""Approximate distinct-journey counts for very large touch tables.

Counts come from theta sketches, which aggregate map-side into a bounded
number of hashes, so no (group, journey) pair is ever shuffled.  A sketch
that is not full holds every hash and counts exactly; beyond that the error
stays well under one percent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_credit.functions.columns import rate_pct
from journey_credit.functions.vocab import MODEL_ORDER

# A sketch keeps up to 2**17 hashes per group, about 1 MB.
LOG_ENTRIES = 17


def _distinct(column: Column | str) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, LOG_ENTRIES)).cast("bigint")


def approx_channel_reach(clean: DataFrame, models: Sequence[str] = MODEL_ORDER) -> DataFrame:
    """Approximate converted journeys touching each channel, for each model.

    Every touch of a converted journey is credited under every model, so the
    count is computed once per channel and repeated for each model.
    """
    conv = clean.where(F.col("converted") == 1).select("channel", "journey_id")
    per_channel = conv.groupBy("channel").agg(_distinct("journey_id").alias("journeys_touched_approx"))
    fan = F.explode(F.array(*[F.lit(m) for m in models])).alias("model")
    return per_channel.select(fan, "channel", "journeys_touched_approx")


def approx_assisted_conversion_rate(clean: DataFrame) -> DataFrame:
    """Approximate journeys touching each channel, converted ones, and the rate."""
    touches = clean.select("channel", "journey_id", "converted")
    per = touches.groupBy("channel").agg(
        _distinct("journey_id").alias("journeys_touching_channel"),
        _distinct(F.when(F.col("converted") == 1, F.col("journey_id"))).alias("converted_journeys"),
    )
    return per.select(
        "channel",
        "journeys_touching_channel",
        "converted_journeys",
        rate_pct("converted_journeys", "journeys_touching_channel").alias("assisted_conversion_rate_pct"),
    )
