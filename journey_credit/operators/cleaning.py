"""Cleaning of landed touchpoints.

Cleaning runs in this order:

1. Drop rows equal in every column (exact repeats), keeping one.
2. Prepare: strip whitespace from the text columns (case stays), turn null
   tokens into nulls, read the order as a truncated decimal number, parse the
   timestamp, and turn NaN values into nulls.
3. Check every journey against the input rules; a journey that breaks one is
   set aside (quarantined) whole, with the first rule it breaks.
4. Keep the touches of the other journeys and put the journey extents on
   each of them.

Journey facts come from one ``groupBy("journey_id")`` whose partial
aggregation combines rows before the shuffle, so a journey holding a large
share of all rows still reaches the final aggregate as one partial row per
map task.  Touches get those facts through an equi-join on ``journey_id``
rather than a window, so adaptive execution can split a hot journey's rows
over many join tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_credit.functions.columns import (
    drop_null_tokens,
    hours_between,
    nan_to_null,
    parse_order,
    parse_timestamp,
    round_half_even,
    trim_edges,
)
from journey_credit.session import materialize

# The eleven source columns every touchpoint table carries, in order.
SOURCE_COLUMNS = (
    "customer_id",
    "journey_id",
    "touchpoint_id",
    "touchpoint_order",
    "timestamp",
    "channel",
    "campaign",
    "device",
    "converted",
    "is_conversion",
    "conversion_value",
)

# Columns that hold text as landed and are stripped.
TEXT_COLUMNS = (
    "customer_id",
    "journey_id",
    "touchpoint_id",
    "touchpoint_order",
    "timestamp",
    "channel",
    "campaign",
    "device",
)

# Journey-level input rules, in the order they are checked.
QUARANTINE_RULES = (
    "missing_value",
    "bad_flag",
    "negative_value",
    "conversion_without_value",
    "value_without_conversion",
    "duplicate_touchpoint_id",
    "order_gap",
    "multiple_conversions",
    "inconsistent_status",
    "conversion_status_mismatch",
)

CLEAN_COLUMNS = SOURCE_COLUMNS + (
    "touchpoint_count",
    "first_touch_timestamp",
    "last_touch_timestamp",
    "hours_since_first_touch",
    "journey_duration_hours",
    "event_date",
    "event_month",
    "loaded_at",
)


class MissingColumnsError(ValueError):
    """Raised when required columns are absent."""


class EmptyInputError(ValueError):
    """Raised when an input that must have rows has none."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names, so headers bind by name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def check_required_columns(df: DataFrame, required=SOURCE_COLUMNS, what: str = "touchpoints") -> None:
    """Fail listing every required column that is missing, sorted."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")


# Positions of a journey that are cleaned together, so that a very long journey is spread over many tasks.
RUN_LENGTH = 64


def drop_exact_duplicates(df: DataFrame, slices: int | None = None) -> DataFrame:
    """Drop rows equal in every column, keeping one of each.

    Rows meet by journey and run of positions.  Nearly all rows differ, so combining them before
    the shuffle would only fill memory and spill; and as the touches of a journey stay
    together, later aggregates per journey combine them before they shuffle.
    ``slices`` is the number of partitions that the rows are dealt over (default: left to the session).
    """
    run = F.floor(F.trim("touchpoint_order").try_cast("double") / RUN_LENGTH)
    spread = F.when(F.col("journey_id").isNull(), F.xxhash64("touchpoint_id", "timestamp")).otherwise(run)
    dealt = df.withColumn("_run", spread).repartition(*([slices] if slices else []), "journey_id", "_run")
    return dealt.dropDuplicates().drop("_run")


def prepare_touchpoints(raw: DataFrame, slices: int | None = None) -> DataFrame:
    """Typed, stripped touchpoints with exact repeats removed and nothing set aside.

    Columns beyond the source columns (such as ``loaded_at``) pass through
    unchanged.  ``slices`` is as for :func:`drop_exact_duplicates`.  Each task's rows are
    sorted by journey: neighbours then share most of their ids, and take far less
    room in files and in the shuffles of later steps.
    """
    df = normalize_headers(raw)
    check_required_columns(df)
    df = drop_exact_duplicates(df, slices)
    # One step after the other: within one expression a text would be trimmed again wherever it is used.
    df = df.withColumns({c: trim_edges(c) for c in TEXT_COLUMNS}).withColumns({c: drop_null_tokens(c) for c in TEXT_COLUMNS})
    typed = {c: F.col(c) for c in TEXT_COLUMNS}
    typed["touchpoint_order"] = parse_order("touchpoint_order")
    typed["timestamp"] = parse_timestamp("timestamp")
    typed["converted"] = F.col("converted").try_cast("bigint")
    typed["is_conversion"] = F.col("is_conversion").try_cast("bigint")
    typed["conversion_value"] = nan_to_null("conversion_value")
    extra = [c for c in df.columns if c not in SOURCE_COLUMNS]
    return df.select(*[typed[c].alias(c) for c in SOURCE_COLUMNS], *extra).sortWithinPartitions("journey_id", "touchpoint_order")


def _any_missing() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in SOURCE_COLUMNS])


def duplicate_id_journeys(prepared: DataFrame) -> DataFrame:
    """Journeys holding a touchpoint_id that occurs on two or more prepared rows anywhere.

    Rows are counted per touchpoint_id and the repeated ids are written first.
    They are few as a rule, and then their journeys are found without a
    shuffle of all touches.  Rows without an id already break the
    missing-value rule and are left out.
    """
    repeated = prepared.where(F.col("touchpoint_id").isNotNull()).groupBy("touchpoint_id").count().where("count >= 2")
    return (
        prepared.join(materialize(repeated.select("touchpoint_id"), "repeated-ids"), "touchpoint_id", "left_semi")
        .select("journey_id")
        .distinct()
        .withColumn("has_duplicate_id", F.lit(True))
    )


def journey_facts(
    prepared: DataFrame, duplicates: DataFrame | None = None, key: Sequence[str] = ("journey_id",)
) -> DataFrame:
    """One row per journey_id of the prepared rows: rule counters and summary facts.

    A longer ``key`` keeps several states of a journey apart; ``duplicates``
    then names the keys that hold a repeated touchpoint_id.

    ``rule`` is the first input rule the journey breaks, null when it breaks none.
    All facts are numbers or times, so they add up in place, without sorting the touches by journey.
    """
    f = F.col
    agg = prepared.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_any_missing()).alias("rows_missing"),
        F.count_if(~f("converted").isin(0, 1) | ~f("is_conversion").isin(0, 1)).alias("rows_bad_flag"),
        F.count_if(f("conversion_value") < 0).alias("rows_negative"),
        F.count_if((f("is_conversion") == 1) & ~(f("conversion_value") > 0)).alias("rows_conv_no_value"),
        F.count_if((f("is_conversion") == 0) & (f("conversion_value") != 0)).alias("rows_value_no_conv"),
        F.min("touchpoint_order").alias("min_order"),
        F.max("touchpoint_order").alias("max_order"),
        F.sum("is_conversion").alias("conversion_events"),
        F.min("converted").alias("min_converted"),
        F.max("converted").alias("converted"),
        F.min("timestamp").alias("first_touch_timestamp"),
        F.max("timestamp").alias("last_touch_timestamp"),
        F.sum("conversion_value").alias("conversion_value"),
        F.max(F.when(f("is_conversion") == 1, f("timestamp"))).alias("conversion_timestamp"),
    )
    dup = duplicate_id_journeys(prepared) if duplicates is None else duplicates
    joined = agg.join(dup, list(key), "left")
    rule = (
        F.when(f("journey_id").isNull() | (f("rows_missing") > 0), "missing_value")
        .when(f("rows_bad_flag") > 0, "bad_flag")
        .when(f("rows_negative") > 0, "negative_value")
        .when(f("rows_conv_no_value") > 0, "conversion_without_value")
        .when(f("rows_value_no_conv") > 0, "value_without_conversion")
        .when(F.coalesce(f("has_duplicate_id"), F.lit(False)), "duplicate_touchpoint_id")
        .when((f("min_order") != 1) | (f("max_order") != f("rows")), "order_gap")
        .when(f("conversion_events") > 1, "multiple_conversions")
        .when(f("min_converted") != f("converted"), "inconsistent_status")
        .when(f("conversion_events") != f("converted"), "conversion_status_mismatch")
    )
    return joined.withColumn("rule", rule)


def quarantined_touchpoints(facts: DataFrame) -> DataFrame:
    """Journeys set aside by cleaning, with their prepared row count and first broken rule."""
    return facts.where(F.col("rule").isNotNull()).select("journey_id", "rows", "rule")


def quarantine_by_channel(prepared: DataFrame, facts: DataFrame) -> DataFrame:
    """Prepared rows and distinct journeys set aside, per channel and first broken rule."""
    broken = facts.where(F.col("rule").isNotNull() & F.col("journey_id").isNotNull()).select("journey_id", "rule")
    rows = prepared.select("channel", "journey_id")
    of_journeys = rows.join(broken, "journey_id").select("channel", "rule", "journey_id")
    without_id = rows.where(F.col("journey_id").isNull()).select("channel", F.lit("missing_value").alias("rule"), "journey_id")
    return (
        of_journeys.unionByName(without_id)
        .groupBy("channel", "rule", "journey_id").count()
        .groupBy("channel", "rule")
        .agg(F.sum("count").alias("rows"), F.count("journey_id").alias("journeys"))
    )


def valid_journeys(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("rule").isNull())


def clean_touchpoints(prepared: DataFrame, facts: DataFrame) -> DataFrame:
    """Touches of journeys that break no rule, with journey extents and calendar columns."""
    extents = valid_journeys(facts).select(
        F.col("journey_id").alias("_journey"),
        F.col("converted").alias("_converted"),
        F.col("rows").alias("touchpoint_count"),
        "first_touch_timestamp",
        "last_touch_timestamp",
    )
    # ``converted`` is constant within a kept journey, so it is taken from the
    # journey side: a filter on it then prunes journeys.  Journeys are hashed, and touches
    # pass by them unsorted, however many a journey has.
    joined = prepared.join(extents.hint("shuffle_hash"), prepared["journey_id"] == extents["_journey"])
    return joined.select(
        *[F.col("_converted").alias(c) if c == "converted" else F.col(c) for c in SOURCE_COLUMNS],
        "touchpoint_count",
        "first_touch_timestamp",
        "last_touch_timestamp",
        round_half_even(hours_between("first_touch_timestamp", "timestamp")).alias("hours_since_first_touch"),
        round_half_even(hours_between("first_touch_timestamp", "last_touch_timestamp")).alias(
            "journey_duration_hours"
        ),
        F.date_format("timestamp", "yyyy-MM-dd").alias("event_date"),
        F.date_format("timestamp", "yyyy-MM").alias("event_month"),
        *[c for c in prepared.columns if c not in SOURCE_COLUMNS],
    )


def cleaning_summary(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """One-row account of a cleaning run.

    ``facts`` covers every prepared row, so its row total is the number of rows
    left after exact repeats are dropped.  touchpoints + quarantined_rows +
    duplicates_removed equals the raw row count.
    """
    valid = F.col("rule").isNull()
    per_journey = facts.agg(
        F.sum(F.when(valid, F.col("rows")).otherwise(0)).alias("touchpoints"),
        F.count_if(valid).alias("journeys"),
        F.sum("rows").alias("distinct_rows"),
        F.sum(F.when(~valid, F.col("rows")).otherwise(0)).alias("quarantined_rows"),
        F.sum(F.when(valid, F.col("converted")).otherwise(0)).alias("conversions"),
        F.sum(F.when(valid, F.col("conversion_value"))).alias("revenue"),
        F.lit(0).cast("bigint").alias("raw_rows"),
    )
    landed = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    both = per_journey.unionByName(landed, allowMissingColumns=True)
    return both.agg(
        F.coalesce(F.sum("touchpoints"), F.lit(0)).cast("bigint").alias("touchpoints"),
        F.coalesce(F.sum("journeys"), F.lit(0)).cast("bigint").alias("journeys"),
        (F.sum("raw_rows") - F.coalesce(F.sum("distinct_rows"), F.lit(0))).cast("bigint").alias("duplicates_removed"),
        F.coalesce(F.sum("quarantined_rows"), F.lit(0)).cast("bigint").alias("quarantined_rows"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
