"""How long journeys take to convert, with open journeys counted for as long as they were watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.functions.columns import days_between


def conversion_survival(journeys: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per first channel: the share of journeys still open after each day with a conversion.

    Watching ends with the last touch of all.  A journey's day is the number of whole days
    from its first touch to its conversion, or to the end of watching.

    Journeys are first counted per channel and day, so the running risk sets
    see one row for each of these, however many journeys there are.
    """
    watched = journeys.agg(F.max("last_touch_timestamp").alias("watched_until"))
    until = F.when(F.col("converted") == 1, F.col("conversion_timestamp")).otherwise(F.col("watched_until"))
    per_day = (
        journeys.crossJoin(F.broadcast(watched))
        .groupBy("first_channel", F.floor(days_between("first_touch_timestamp", until)).cast("bigint").alias("day"))
        .agg(F.count(F.lit(1)).alias("journeys"), F.sum("converted").alias("conversions"))
    )
    days = Window.partitionBy("first_channel").orderBy("day")
    onwards = days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("journeys").over(onwards)).where("conversions > 0")
    stayed = 1 - F.col("conversions") / F.col("at_risk")
    return at_risk.select(
        "first_channel", "day", "at_risk", "conversions", F.product(stayed).over(so_far).alias("still_open_share")
    )
