"""Data-driven credit: how many conversions would be lost without each channel.

Journeys are walks between channels in which only the current channel decides
the next step.  Spark counts the steps; the table of counts has one row per
pair of channels, and one inverse of it, taken on the driver, serves some thousands of channels.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from journey_credit.operators.attribution import AttributionInputError

POSITION = ("touchpoint_order", "timestamp", "touchpoint_id")
# Positions of a journey that one window sorts, so that no task sorts a whole long journey.
STRETCH = 10_000


def channel_steps(clean: DataFrame) -> DataFrame:
    """How often each step occurs: ``channel`` (null: start), ``next`` (null: end), ``converted``, ``steps``."""
    touches = clean.select(
        "journey_id", *POSITION, "channel", "converted", F.floor(F.col("touchpoint_order") / STRETCH).alias("stretch")
    )
    inside = Window.partitionBy("journey_id", "stretch").orderBy(*POSITION)
    within = touches.select("channel", F.lead("channel").over(inside).alias("next"), F.lit(None).alias("converted"))
    ends = touches.groupBy("journey_id", "stretch").agg(
        F.min(F.struct(*POSITION, "channel"))["channel"].alias("first"),
        F.max(F.struct(*POSITION, "channel"))["channel"].alias("last"),
        F.max("converted").alias("outcome"),
    )
    stretches = Window.partitionBy("journey_id").orderBy("stretch")
    ends = ends.withColumn("next", F.lead("first").over(stretches)).withColumn("at", F.row_number().over(stretches))
    onwards = ends.select(
        F.col("last").alias("channel"), "next", F.when(F.col("next").isNull(), F.col("outcome")).alias("converted")
    )
    starts = ends.where("at = 1").select(
        F.lit(None).alias("channel"), F.col("first").alias("next"), F.lit(None).alias("converted")
    )
    return (
        within.where("next is not null").unionByName(onwards).unionByName(starts)
        .groupBy("channel", "next", "converted").agg(F.count(F.lit(1)).alias("steps"))
    )


def removal_effects(steps: Iterable[Row]) -> dict[str, float]:
    """The share of conversions lost when every step into a channel ends the walk instead."""
    steps = list(steps)
    places = {c: i for i, c in enumerate([None, *sorted({s.channel for s in steps} - {None})])}
    moves, wins, leaving = (np.zeros(shape) for shape in ((len(places), len(places)), len(places), len(places)))
    for s in steps:
        leaving[places[s.channel]] += s.steps
        if s.next is not None:
            moves[places[s.channel], places[s.next]] += s.steps
        elif s.converted == 1:
            wins[places[s.channel]] += s.steps
    if not wins.any():
        raise AttributionInputError("no journey converted")
    moves, wins = moves / leaving[:, None], wins / leaving
    # How often a walk from one channel comes by another.  Walks that meet a channel go on from there like
    # all that start in it, so one inverse tells what is lost without each of them.
    visits = np.linalg.inv(np.eye(len(places)) - moves)
    chances = visits @ wins
    lost = visits[0] / visits.diagonal() * chances / chances[0]
    return {c: float(lost[i]) for c, i in places.items() if c is not None}


def markov_channel_credit(clean: DataFrame) -> DataFrame:
    """Conversions and revenue shared among channels in proportion to their removal effects."""
    effects = removal_effects(channel_steps(clean).collect())
    total = sum(effects.values())
    won = clean.where("is_conversion = 1").agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("conversion_value").alias("revenue")
    ).first()
    shares = [(channel, effect, effect / total) for channel, effect in effects.items()]
    return clean.sparkSession.createDataFrame(
        [(*row, row[-1] * won.conversions, row[-1] * won.revenue) for row in shares],
        "channel string, removal_effect double, credit_share double, "
        "attributed_conversions double, attributed_revenue double",
    )
