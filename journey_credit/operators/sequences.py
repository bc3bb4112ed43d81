"""Channel sequences that many journeys pass through, whatever lies between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.functions.columns import rate_pct
from journey_credit.session import materialize

# Positions of a journey in one row, so that no row holds a whole long journey.
STRETCH = 10_000
# Places count on from this at each stretch, which leaves room for positions that occur twice.
PLACES = 1 << 32


def frequent_channel_sequences(
    clean: DataFrame, max_length: int = 4, min_journeys: int = 5, min_share: float = 0.01
) -> DataFrame:
    """Sequences of 2 to ``max_length`` channels held by enough journeys, with how often these convert.

    A journey holds a sequence if it touches its channels in that order, with anything in between.

    Sequences grow by a channel at a time, from those that enough journeys
    hold.  Of a journey and sequence only the earliest place where it is complete matters:
    whatever follows any other completion follows this one too.  So a journey of any length has at
    most one row per frequent sequence.
    """
    outcomes = clean.groupBy("journey_id").agg(F.max("converted").alias("converted"))
    needed = max(min_journeys, min_share * outcomes.count())
    reach = clean.groupBy("journey_id", "channel").count().groupBy("channel").count().where(F.col("count") >= needed)
    # Every journey can make a channel frequent only once, so there are few: a hundred for each
    # that journeys touch on average, by the default share.
    channels = sorted(r.channel for r in reach.collect())
    stretches = materialize(_stretches(clean, channels), "journey-stretches")

    places = F.transform("firsts", lambda first, c: F.struct(F.array(c).alias("sequence"), first.alias("place")))
    first_stretch = stretches.withColumn("nth", F.row_number().over(Window.partitionBy("journey_id").orderBy("stretch")))
    start = first_stretch.where("nth = 1").withColumn("firsts", F.zip_with("firsts", "later", lambda a, b: F.coalesce(a, b)))
    held = start.select("journey_id", F.inline(places)).where("place is not null")
    found = []
    for _ in range(2, max_length + 1):
        held = materialize(_longer(held, stretches), "held-sequences")
        support = held.join(outcomes, "journey_id").groupBy("sequence").agg(
            F.count(F.lit(1)).alias("journeys"), F.sum("converted").alias("conversions")
        )
        support = materialize(support.where(F.col("journeys") >= needed), "frequent-sequences")
        found.append(support)
        held = held.join(support.select("sequence"), "sequence", "left_semi")
    result = found[0]
    for longer in found[1:]:
        result = result.unionByName(longer)
    names = F.array(*map(F.lit, channels)).cast("array<string>")
    return result.select(
        F.transform("sequence", lambda c: F.get(names, c)).alias("channels"),
        "journeys",
        "conversions",
        rate_pct("conversions", "journeys").alias("conversion_rate_pct"),
    )


def _stretches(clean: DataFrame, channels: list[str]) -> DataFrame:
    """Each journey's touches on ``channels`` in stretches: ``touches`` in order and, by channel, where it comes ``firsts`` and ``later``."""
    place_of = F.array_position(F.array(*map(F.lit, channels)).cast("array<string>"), F.col("channel")).cast("int") - 1
    touches = clean.where(F.col("channel").isin(channels)).select(
        "journey_id",
        F.floor(F.col("touchpoint_order") / STRETCH).alias("stretch"),
        F.struct("touchpoint_order", "timestamp", "touchpoint_id", place_of.alias("channel")).alias("touch"),
    )
    in_order = touches.groupBy("journey_id", "stretch").agg(F.array_sort(F.collect_list("touch")).alias("touch"))
    placed = F.transform("touch", lambda t, i: F.struct((F.col("stretch") * PLACES + i).alias("place"), t["channel"].alias("channel")))
    every_channel = F.array(*[F.lit(c) for c in range(len(channels))]).cast("array<int>")
    with_firsts = in_order.select("journey_id", "stretch", placed.alias("touches")).withColumn(
        "firsts", F.transform(every_channel, lambda c: _first_place("touches", c, F.lit(-1)))
    )
    # Whatever comes later is a minimum per channel over the stretches still to come.
    to_come = Window.partitionBy("journey_id").orderBy("stretch").rowsBetween(1, Window.unboundedFollowing)
    later = F.array(*[F.min(F.get("firsts", F.lit(c))).over(to_come) for c in range(len(channels))])
    return with_firsts.withColumn("later", later.cast("array<bigint>"))


def _first_place(touches: str, channel: Column, after: Column) -> Column:
    return F.get(F.filter(touches, lambda t: (t["channel"] == channel) & (t["place"] > after)), F.lit(0))["place"]


def _longer(held: DataFrame, stretches: DataFrame) -> DataFrame:
    """The sequences with each channel that comes after them, and where it first does."""
    grown = lambda later, c: F.struct(
        F.concat("sequence", F.array(c)).alias("sequence"),
        F.coalesce(_first_place("touches", c, F.col("after")), later).alias("place"),
    )
    return (
        held.select("journey_id", F.floor(F.col("place") / PLACES).alias("stretch"), "sequence", F.col("place").alias("after"))
        .join(stretches, ["journey_id", "stretch"])
        .select("journey_id", F.inline(F.transform("later", grown)))
        .where("place is not null")
    )
