"""Data-driven credit: what each channel adds, on average, to every combination of the other channels."""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_credit.functions.vocab import CHANNELS

OTHER = "Other"
# A combination is a bit mask, and a journey counts towards every combination that covers its
# channels, so each further player triples the work on the table of combinations.
MOST_PLAYERS = 14


def shapley_channel_credit(clean: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Shapley values of ``channels``, and of all further ones together as ``Other``.

    A combination is worth the share of converted journeys (and the mean
    revenue) among the journeys that touch nothing outside it.  A channel's
    value is what it adds on joining, averaged over all orders of joining,
    times the number of journeys.

    One pass over the touches gives each journey's combination as a bit mask.  All
    that follows works on one row per combination that occurs, at most 2 to the
    number of players.  A player that no journey touches adds nothing anywhere and
    changes no other value, so the lattice is the same for all data and such players are left out at the end.
    """
    players = [*channels, OTHER]
    if len(players) > MOST_PLAYERS:
        raise ValueError(f"exact values take at most {MOST_PLAYERS - 1} channels, not {len(channels)}")
    everyone = (1 << len(players)) - 1

    # Position 0 stands for a channel that isn't listed.
    place = F.array_position(F.array(*map(F.lit, channels)), F.col("channel"))
    bit = _nth([1 << len(channels), *[1 << i for i in range(len(channels))]], place.cast("int"))
    journeys = clean.groupBy("journey_id").agg(
        F.bit_or(bit).alias("touched"), F.max("converted").alias("converted"), F.sum("conversion_value").alias("revenue")
    )
    by_mask = journeys.groupBy("touched").agg(
        F.count(F.lit(1)).alias("journeys"), F.sum("converted").alias("conversions"), F.sum("revenue").alias("revenue")
    )
    covering = F.filter(F.sequence(F.lit(1), F.lit(everyone)), lambda s: s.bitwiseAND(F.col("touched")) == F.col("touched"))
    worth = (
        by_mask.withColumn("players", F.explode(covering))
        .groupBy("players")
        .agg(*[F.sum(c).alias(c) for c in ("journeys", "conversions", "revenue")])
    )

    weights = _joining_weights(len(players))
    size = F.bit_count("players").cast("int")
    weight = lambda member: F.when(member, _nth(weights, size)).otherwise(-_nth(weights, size + 1))
    added = worth.select(
        "*", F.inline(F.array(*[F.struct(F.lit(c).alias("channel"), F.lit(1 << i).alias("bit")) for i, c in enumerate(players)]))
    ).withColumn("weight", weight(F.col("players").bitwiseAND(F.col("bit")) != 0))
    value = lambda total: F.sum(F.col("weight") * F.col(total) / F.col("journeys")) * F.max("journeys")
    without = F.max(F.when(F.col("players") == F.lit(everyone) - F.col("bit"), F.col("journeys")))
    return (
        added.groupBy("channel")
        .agg(
            value("conversions").alias("attributed_conversions"),
            value("revenue").alias("attributed_revenue"),
            (F.max("journeys") > F.coalesce(without, F.lit(0))).alias("touched"),
        )
        .where("touched")
        .drop("touched")
    )


def _joining_weights(players: int) -> list[float]:
    """For each size of a combination, the share of orders in which one given member of it joins last."""
    return [0.0] + [factorial(k - 1) * factorial(players - k) / factorial(players) for k in range(1, players + 1)] + [0.0]


def _nth(values: Sequence[float], place: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), place)
