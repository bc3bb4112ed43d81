"""Cross-model comparison and dashboard selections over a channel credit summary.

A channel summary has one row per (model, channel), so these operators work
on small inputs; they still stay lazy and attach one-row aggregates with a
broadcast of that single row rather than collecting to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.functions.columns import currency_text, model_position, percent_text, round_half_even
from journey_credit.functions.vocab import MODEL_COLUMNS, MODEL_ORDER

SUMMARY_COLUMNS = (
    "model",
    "channel",
    "journeys_touched",
    "touchpoints",
    "attributed_conversions",
    "attributed_revenue",
    "conversion_share",
    "revenue_share",
    "channel_rank",
)


class EmptySelectionError(ValueError):
    """Raised when a dashboard selection has no channels or matches no rows."""


def distinct_summary_rows(summary: DataFrame) -> DataFrame:
    """A published summary with repeated (model, channel) rows counted once."""
    return summary.dropDuplicates(["model", "channel"]).select(*SUMMARY_COLUMNS)


def model_comparison(summary: DataFrame, models: Sequence[str] = MODEL_ORDER) -> DataFrame:
    """Channel-by-model revenue with mean, minimum, maximum and range; a missing pair counts as 0."""
    pivot = summary.groupBy("channel").pivot("model", list(models)).agg(F.sum("attributed_revenue"))
    names = [MODEL_COLUMNS.get(m, m.lower().replace(" ", "_")) for m in models]
    filled = pivot.select("channel", *[F.coalesce(F.col(f"`{m}`"), F.lit(0.0)).alias(n) for m, n in zip(models, names)])
    cols = [F.col(n) for n in names]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    out = filled.select(
        "channel",
        *names,
        (total / F.lit(float(len(names)))).alias("average_revenue"),
        F.least(*cols).alias("minimum_revenue"),
        F.greatest(*cols).alias("maximum_revenue"),
    ).withColumn("model_range", F.col("maximum_revenue") - F.col("minimum_revenue"))
    return out.orderBy(F.col("average_revenue").desc(), "channel")


def average_revenue_share(summary: DataFrame) -> DataFrame:
    """Mean revenue share per channel over the models it appears under, ascending."""
    return (
        summary.groupBy("channel")
        .agg(F.avg("revenue_share").alias("average_revenue_share"))
        .orderBy(F.col("average_revenue_share").asc(), "channel")
    )


def _one_row(df: DataFrame) -> DataFrame:
    return F.broadcast(df.withColumn("_one", F.lit(1)))


def leading_channels(summary: DataFrame, credited: DataFrame) -> DataFrame:
    """Every rank-1 channel per model (ties kept) and the number of credited journeys.

    ``credited`` holds the credited journeys, one ``journey_id`` per row or more.
    """
    journeys = credited.agg(F.count_distinct("journey_id").cast("bigint").alias("credited_journeys"))
    leaders = summary.where(F.col("channel_rank") == 1).withColumn("_one", F.lit(1))
    return leaders.join(_one_row(journeys), "_one").select(
        "model", "channel", "attributed_conversions", "attributed_revenue", "credited_journeys"
    )


def top_channel_per_model(summary: DataFrame) -> DataFrame:
    """One row per model: lowest rank, then highest revenue, then channel; in model order."""
    w = Window.partitionBy("model").orderBy(
        F.col("channel_rank").asc(), F.col("attributed_revenue").desc(), F.col("channel").asc()
    )
    top = summary.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1)
    return top.select(*SUMMARY_COLUMNS).orderBy(model_position("model"), "model")


def channel_highlights(comparison: DataFrame) -> DataFrame:
    """The channel with the highest mean revenue and the one with the smallest model range."""
    avg = F.col("average_revenue")
    return comparison.agg(
        F.min_by("channel", F.struct(-avg, F.col("channel"))).alias("top_average_channel"),
        F.max("average_revenue").alias("top_average_revenue"),
        F.min_by("channel", F.struct(F.col("model_range"), -avg, F.col("channel"))).alias(
            "most_consistent_channel"
        ),
        F.min("model_range").alias("smallest_range"),
    )


def select_channels(summary: DataFrame, model: str | None = None, channels: Sequence[str] | None = None) -> DataFrame:
    """Stored rows of one model for a list of channels; shares and ranks are not recomputed.

    The default model is Linear, or the first model present in model order.
    The default channel list is every channel present.
    """
    if channels is not None and len(channels) == 0:
        raise EmptySelectionError("no channels selected")
    rows = distinct_summary_rows(summary)
    if model is None:
        known = rows.where(model_position("model") > 0)
        priority = F.when(F.col("model") == "Linear", 0).otherwise(model_position("model"))
        choice = known.agg(F.min_by("model", priority).alias("_chosen"))
        picked = rows.join(F.broadcast(choice), rows["model"] == choice["_chosen"]).drop("_chosen")
    else:
        picked = rows.where(F.col("model") == model)
    if channels is not None:
        picked = picked.where(F.col("channel").isin(*channels))
    return picked.select(*SUMMARY_COLUMNS)


def selection_chart_order(selection: DataFrame) -> DataFrame:
    """The selection as two bar charts show it: by revenue ascending and by conversions descending."""
    charts = F.array(
        F.struct(F.lit("revenue").alias("chart"), F.col("attributed_revenue").alias("value")),
        F.struct(F.lit("conversions").alias("chart"), F.col("attributed_conversions").alias("value")),
    )
    ascending = F.when(F.col("chart") == "revenue", F.col("value")).otherwise(-F.col("value"))
    position = F.row_number().over(Window.partitionBy("chart").orderBy(ascending, "channel"))
    bars = selection.select("channel", F.inline(charts))
    return bars.select("chart", position.cast("bigint").alias("position"), "channel", "value").orderBy("chart", "position")


def require_rows(selection: DataFrame) -> DataFrame:
    """Fail when a selection matches nothing (one small action)."""
    if selection.isEmpty():
        raise EmptySelectionError("the selection matches no rows")
    return selection


def compare_selected_channels(summary: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """Rows of chosen channels under every known model, in model order then channel."""
    rows = distinct_summary_rows(summary).where(model_position("model") > 0)
    if channels is not None:
        rows = rows.where(F.col("channel").isin(*channels))
    return rows.orderBy(model_position("model"), "channel")


def top_selected_channel(selection: DataFrame) -> DataFrame:
    """The highest-revenue row of a selection (ties: channel ascending)."""
    return selection.orderBy(F.col("attributed_revenue").desc(), F.col("channel").asc()).limit(1)


def channel_display_table(selection: DataFrame) -> DataFrame:
    """Formatted table: rank, channel, conversions (2 dp), revenue as dollars, shares as percent."""
    return selection.select(
        F.col("channel_rank").cast("bigint").alias("rank"),
        "channel",
        round_half_even("attributed_conversions").alias("attributed_conversions"),
        currency_text("attributed_revenue").alias("attributed_revenue"),
        percent_text("conversion_share").alias("conversion_share"),
        percent_text("revenue_share").alias("revenue_share"),
    ).orderBy("rank", "channel")


def filter_options(summary: DataFrame) -> DataFrame:
    """Model choices present (model order) and channel choices (text order), numbered from 1."""
    models = (
        summary.where(model_position("model") > 0)
        .select(F.lit("model").alias("option_type"), F.col("model").alias("option"), model_position("model").alias("_key"))
        .distinct()
    )
    channels = summary.select(
        F.lit("channel").alias("option_type"), F.col("channel").alias("option"), F.lit(0).alias("_key")
    ).distinct()
    w = Window.partitionBy("option_type").orderBy("_key", "option")
    return (
        models.unionByName(channels)
        .withColumn("position", F.row_number().over(w).cast("bigint"))
        .select("option_type", "option", "position")
    )


def export_file_name(model: str) -> str:
    """File name of an exported selection: linear_attribution.csv for Linear."""
    return f"{model.lower().replace(' ', '_')}_attribution.csv"
