"""Journey roll-up: one summary row per clean journey.

The channel path needs every touch in order; it is built in runs so that no
task sorts a whole journey, and the runs also show the first and last touch:

1. partition the touches by journey and run of positions, which spreads
   even a very long journey over many partitions;
2. join the channels of each run in order, and keep its two ends;
3. per journey, join the runs in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_credit.functions.columns import days_between, hours_between, round_half_even
from journey_credit.operators.cleaning import RUN_LENGTH, valid_journeys

PATH_SEPARATOR = " > "

# Touches of a journey that count as many.
LONG_JOURNEY = 10_000

SUMMARY_COLUMNS = (
    "journey_id",
    "customer_id",
    "first_touch_timestamp",
    "last_touch_timestamp",
    "first_channel",
    "last_channel",
    "first_campaign",
    "last_campaign",
    "touchpoint_count",
    "unique_channels",
    "converted",
    "conversion_events",
    "conversion_value",
    "journey_duration_hours",
    "conversion_timestamp",
    "days_to_conversion",
    "journey_path",
)


def journey_paths(clean: DataFrame, slices: int | None = None) -> DataFrame:
    """Per journey its channels in position order joined by ``' > '``, and its ``first_touch`` and ``last_touch``.

    ``slices`` is the number of partitions that the runs are dealt over
    (default: the session's shuffle partitions).
    """
    touches = clean.select(
        "journey_id", F.floor(F.col("touchpoint_order") / RUN_LENGTH).alias("run"),
        "touchpoint_order", "timestamp", "touchpoint_id", "channel", "customer_id", "campaign",
    )
    dealt = touches.repartition(*([slices] if slices else []), "journey_id", "run")
    in_order = F.array_sort(
        F.collect_list(F.struct("touchpoint_order", "timestamp", "touchpoint_id", "channel", "customer_id", "campaign"))
    )
    end = lambda at: F.struct("run", *[F.element_at("touches", at)[c].alias(c) for c in ("customer_id", "channel", "campaign")])
    run_paths = dealt.groupBy("journey_id", "run").agg(in_order.alias("touches")).select(
        "journey_id",
        "run",
        F.array_join(F.transform("touches", lambda t: t["channel"]), PATH_SEPARATOR).alias("part"),
        end(1).alias("first"),
        end(-1).alias("last"),
    )
    runs_in_order = F.array_sort(F.collect_list(F.struct("run", "part")))
    return run_paths.groupBy("journey_id").agg(
        F.array_join(F.transform(runs_in_order, lambda r: r["part"]), PATH_SEPARATOR).alias("journey_path"),
        F.min("first").alias("first_touch"),
        F.max("last").alias("last_touch"),
    )


def without_long_broken_journeys(prepared: DataFrame, facts: DataFrame) -> DataFrame:
    """The prepared touches less those without a journey or of a journey that is long and breaks an input rule.

    A broken journey can hold any number of touches at one position, which would all meet in one run.
    Long ones are so few that every task can hold their ids.
    """
    broken = facts.where(F.col("rule").isNotNull() & (F.col("rows") > LONG_JOURNEY)).select("journey_id")
    return prepared.where(F.col("journey_id").isNotNull()).join(F.broadcast(broken), "journey_id", "left_anti")


def journey_summary(touches: DataFrame, facts: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per clean journey.

    ``facts`` is :func:`journey_credit.operators.cleaning.journey_facts` over
    the same prepared rows; a journey is clean only when all of its prepared
    rows are kept, so its facts equal an aggregate over its clean touches.
    ``touches`` are the clean touches or, as journeys without facts to keep give no row, the prepared ones.
    """
    kept = valid_journeys(facts)
    paths = journey_paths(touches, slices)
    channels = (
        touches.groupBy("journey_id", "channel").count().groupBy("journey_id").agg(
            F.count("channel").alias("unique_channels")
        )
    )
    f = F.col
    return kept.join(paths, "journey_id", "left").join(channels, "journey_id", "left").select(
        "journey_id",
        f("first_touch.customer_id").alias("customer_id"),
        "first_touch_timestamp",
        "last_touch_timestamp",
        f("first_touch.channel").alias("first_channel"),
        f("last_touch.channel").alias("last_channel"),
        f("first_touch.campaign").alias("first_campaign"),
        f("last_touch.campaign").alias("last_campaign"),
        f("rows").cast("bigint").alias("touchpoint_count"),
        F.coalesce(f("unique_channels"), F.lit(0)).cast("bigint").alias("unique_channels"),
        f("converted").cast("bigint"),
        f("conversion_events").cast("bigint"),
        f("conversion_value"),
        round_half_even(hours_between("first_touch_timestamp", "last_touch_timestamp")).alias(
            "journey_duration_hours"
        ),
        "conversion_timestamp",
        round_half_even(days_between("first_touch_timestamp", "conversion_timestamp")).alias(
            "days_to_conversion"
        ),
        F.coalesce(f("journey_path"), F.lit("")).alias("journey_path"),
    )
