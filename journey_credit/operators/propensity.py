"""The fixed conversion-propensity heuristic and its calibration against outcomes.

score = 0.03 + 0.025 n + 0.14 max(e) + 0.08 mean(e)
        + 0.04 if any touch is Email + 0.03 if any is Referral
        + 0.05 if the last touch (by position) is Direct, Email or Paid Search,
clipped to [0.03, 0.70], where e is the channel effectiveness of each touch.
A journey with an unknown channel has no score.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_credit.functions.vocab import CHANNEL_EFFECTIVENESS

# Coefficients of the propensity formula.
BASE = 0.03
PER_TOUCH = 0.025
MAX_EFFECT = 0.14
MEAN_EFFECT = 0.08
EMAIL_BONUS = 0.04
REFERRAL_BONUS = 0.03
CLOSER_BONUS = 0.05
CLOSING_CHANNELS = ("Direct", "Email", "Paid Search")
LOWEST, HIGHEST = 0.03, 0.70


def _scored_journeys(clean: DataFrame, effectiveness: Mapping[str, float]) -> DataFrame:
    lookup = F.create_map(*[x for k, v in effectiveness.items() for x in (F.lit(k), F.lit(float(v)))])
    e = F.try_element_at(lookup, F.col("channel"))
    key = F.struct("touchpoint_order", "timestamp", "touchpoint_id")
    per = clean.withColumn("_e", e).groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("_e").alias("max_e"),
        F.avg("_e").alias("mean_e"),
        F.bool_or(F.col("channel") == "Email").alias("has_email"),
        F.bool_or(F.col("channel") == "Referral").alias("has_referral"),
        F.bool_or(F.col("_e").isNull()).alias("has_unknown"),
        F.max_by("channel", key).alias("last_channel"),
        F.max("converted").alias("converted"),
    )
    raw = (
        F.lit(BASE)
        + F.lit(PER_TOUCH) * F.col("n")
        + F.lit(MAX_EFFECT) * F.col("max_e")
        + F.lit(MEAN_EFFECT) * F.col("mean_e")
        + F.when(F.col("has_email"), EMAIL_BONUS).otherwise(0.0)
        + F.when(F.col("has_referral"), REFERRAL_BONUS).otherwise(0.0)
        + F.when(F.col("last_channel").isin(*CLOSING_CHANNELS), CLOSER_BONUS).otherwise(0.0)
    )
    clipped = F.least(F.greatest(raw, F.lit(LOWEST)), F.lit(HIGHEST))
    return per.select("journey_id", F.when(~F.col("has_unknown"), clipped).alias("score"), "converted")


def conversion_propensity(clean: DataFrame, effectiveness: Mapping[str, float] = CHANNEL_EFFECTIVENESS) -> DataFrame:
    """``journey_id, score`` for every clean journey."""
    return _scored_journeys(clean, effectiveness).select("journey_id", "score")


def propensity_calibration(
    clean: DataFrame, band_width: float = 0.05, effectiveness: Mapping[str, float] = CHANNEL_EFFECTIVENESS
) -> DataFrame:
    """Scored journeys by score band: journeys, converted journeys, actual rate and mean score."""
    per_band = 1.0 / band_width
    scored = _scored_journeys(clean, effectiveness).where(F.col("score").isNotNull())
    band = F.floor(F.col("score") * F.lit(per_band)) / F.lit(per_band)
    g = scored.groupBy(band.alias("score_band_low")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("converted") == 1).alias("converted_journeys"),
        F.avg("score").alias("mean_score"),
    )
    return g.select(
        F.col("score_band_low").cast("double"),
        F.col("journeys").cast("bigint"),
        F.col("converted_journeys").cast("bigint"),
        (F.col("converted_journeys") / F.col("journeys")).alias("conversion_rate"),
        "mean_score",
    ).orderBy("score_band_low")
