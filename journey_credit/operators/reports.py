"""Analytical reports over journey summaries, clean touches and channel credit.

Rates are ``100 * converted / journeys``; non-integer outputs are rounded to
2 dp with halves away from zero.  Top-k reports end in ``orderBy().limit()``,
which Spark plans as a per-partition top-k followed by a merge of k rows per
partition, never a full sort of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.functions.columns import rate_pct, round_half_up


def touchpoint_profile(raw: DataFrame) -> DataFrame:
    """Profile of touchpoints as stored: nothing trimmed or removed."""
    totals = raw.agg(
        F.count(F.lit(1)).alias("touchpoints"),
        F.count_distinct("journey_id").alias("journeys"),
        F.coalesce(F.sum("is_conversion"), F.lit(0)).alias("conversions"),
        F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("revenue"),
    )
    return totals.select(
        F.col("touchpoints").cast("bigint"),
        F.col("journeys").cast("bigint"),
        F.try_divide(F.col("touchpoints").cast("double"), F.col("journeys")).alias("touchpoints_per_journey"),
        F.col("conversions").cast("bigint"),
        F.try_divide(F.col("conversions").cast("double"), F.col("journeys")).alias("conversion_rate"),
        "revenue",
    )


def overall_performance(journeys: DataFrame) -> DataFrame:
    """Totals over all journeys: count, conversions, rate, revenue and mean length."""
    t = journeys.agg(
        F.count(F.lit(1)).alias("total_journeys"),
        F.coalesce(F.sum("converted"), F.lit(0)).alias("conversions"),
        F.sum("conversion_value").alias("total_revenue"),
        F.avg("touchpoint_count").alias("average_touchpoints"),
    )
    return t.select(
        F.col("total_journeys").cast("bigint"),
        F.col("conversions").cast("bigint"),
        rate_pct("conversions", "total_journeys").alias("conversion_rate_pct"),
        round_half_up("total_revenue").alias("total_revenue"),
        round_half_up("average_touchpoints").alias("average_touchpoints"),
    )


def converted_vs_not(journeys: DataFrame) -> DataFrame:
    """Average journey shape of converted journeys, then of the others."""
    status = F.when(F.col("converted") == 1, "Converted").otherwise("Not Converted")
    g = journeys.groupBy(status.alias("journey_status")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.avg("touchpoint_count").alias("average_touchpoints"),
        F.avg("unique_channels").alias("average_unique_channels"),
        F.avg("journey_duration_hours").alias("average_duration_hours"),
        F.avg("conversion_value").alias("average_revenue"),
    )
    return g.select(
        "journey_status",
        F.col("journeys").cast("bigint"),
        *[round_half_up(c).alias(c) for c in
          ("average_touchpoints", "average_unique_channels", "average_duration_hours", "average_revenue")],
    ).orderBy(F.when(F.col("journey_status") == "Converted", 0).otherwise(1))


def top_channel_report(summary: DataFrame) -> DataFrame:
    """One highest-revenue channel per model (ties: channel ascending), sorted by model name."""
    w = Window.partitionBy("model").orderBy(F.col("attributed_revenue").desc(), F.col("channel").asc())
    top = summary.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1)
    return top.select(
        "model",
        F.col("channel").alias("top_channel"),
        round_half_up("attributed_conversions").alias("attributed_conversions"),
        round_half_up("attributed_revenue").alias("attributed_revenue"),
        round_half_up(F.col("revenue_share") * 100.0).alias("revenue_share_pct"),
    ).orderBy("model")


def channel_ranking(summary: DataFrame) -> DataFrame:
    """Every summary row with shares in percent, by model name, rank and channel."""
    return summary.select(
        "model",
        "channel",
        F.col("channel_rank").cast("bigint"),
        round_half_up("attributed_conversions").alias("attributed_conversions"),
        round_half_up("attributed_revenue").alias("attributed_revenue"),
        round_half_up(F.col("conversion_share") * 100.0).alias("conversion_share_pct"),
        round_half_up(F.col("revenue_share") * 100.0).alias("revenue_share_pct"),
    ).orderBy("model", "channel_rank", "channel")


def _exposure_rate(clean: DataFrame, key: str, names: tuple[str, str, str, str]) -> DataFrame:
    """Journeys per value of ``key`` counted once per (journey, value), and the converted share."""
    exposures = clean.groupBy("journey_id", key).agg(F.max("converted").alias("converted"))
    per = exposures.groupBy(key).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("converted") == 1).alias("converted_journeys"),
    )
    out_key, n_name, c_name, r_name = names
    return per.select(
        F.col(key).alias(out_key),
        F.col("journeys").cast("bigint").alias(n_name),
        F.col("converted_journeys").cast("bigint").alias(c_name),
        rate_pct("converted_journeys", "journeys").alias(r_name),
    )


def assisted_conversion_rate(clean: DataFrame) -> DataFrame:
    """Per channel: journeys touching it anywhere, those converted, and the rate."""
    r = _exposure_rate(
        clean, "channel",
        ("channel", "journeys_touching_channel", "converted_journeys", "assisted_conversion_rate_pct"),
    )
    return r.orderBy(F.col("assisted_conversion_rate_pct").desc(), F.col("converted_journeys").desc(), "channel")


def device_performance(clean: DataFrame) -> DataFrame:
    """Per device: (journey, device) exposures, those converted, and the rate."""
    r = _exposure_rate(
        clean, "device", ("device", "journey_device_exposures", "converted_exposures", "conversion_rate_pct")
    )
    return r.orderBy(F.col("conversion_rate_pct").desc(), "device")


def top_paths(journeys: DataFrame, min_journeys: int = 5, top_k: int = 15) -> DataFrame:
    """Paths shared by at least ``min_journeys`` journeys; the first ``top_k`` by conversions."""
    g = journeys.groupBy("journey_path").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.coalesce(F.sum("converted"), F.lit(0)).alias("conversions"),
        F.sum("conversion_value").alias("revenue"),
    )
    kept = g.where(F.col("journeys") >= min_journeys).select(
        "journey_path",
        F.col("journeys").cast("bigint"),
        F.col("conversions").cast("bigint"),
        rate_pct("conversions", "journeys").alias("conversion_rate_pct"),
        round_half_up("revenue").alias("revenue"),
    )
    return kept.orderBy(
        F.col("conversions").desc(), F.col("revenue").desc(), F.col("journeys").desc(), F.col("journey_path").asc()
    ).limit(top_k)


def _opening_or_closing(journeys: DataFrame, key: str, prefix: str) -> DataFrame:
    g = journeys.groupBy(key).agg(
        F.count(F.lit(1)).alias("journeys"), F.coalesce(F.sum("converted"), F.lit(0)).alias("conversions")
    )
    return g.select(
        F.col(key).alias("channel"),
        F.col("journeys").cast("bigint").alias(f"{prefix}_journeys"),
        F.col("conversions").cast("bigint").alias(f"{prefix}_conversions"),
        rate_pct("conversions", "journeys").alias(f"{prefix}_conversion_rate_pct"),
    ).orderBy(F.col(f"{prefix}_conversion_rate_pct").desc(), "channel")


def first_channel_performance(journeys: DataFrame) -> DataFrame:
    """Conversion rate by the channel that opened each journey."""
    return _opening_or_closing(journeys, "first_channel", "first_touch")


def last_channel_performance(journeys: DataFrame) -> DataFrame:
    """Conversion rate by the channel of each journey's last touch."""
    return _opening_or_closing(journeys, "last_channel", "last_touch")


def campaign_performance(credits: DataFrame, top_k: int = 20) -> DataFrame:
    """Campaigns by credited revenue averaged over the models present, top ``top_k``."""
    g = credits.groupBy("channel", "campaign").agg(
        F.sum("attributed_conversions").alias("conversions"),
        F.sum("attributed_revenue").alias("revenue"),
        F.count_distinct("model").alias("models"),
    )
    out = g.select(
        "channel",
        "campaign",
        round_half_up(F.col("conversions") / F.col("models")).alias("average_attributed_conversions"),
        round_half_up(F.col("revenue") / F.col("models")).alias("average_attributed_revenue"),
    )
    return out.orderBy(F.col("average_attributed_revenue").desc(), "channel", "campaign").limit(top_k)


def distinct_journeys(archive: DataFrame) -> DataFrame:
    """An exported journey summary with repeated rows counted once.

    Rows sharing a journey_id are copies, so one row per journey_id is kept.
    """
    return archive.dropDuplicates(["journey_id"])


def headline_kpis(journeys: DataFrame) -> DataFrame:
    """Unrounded headline figures: journeys, conversions, rate, revenue, mean touches."""
    t = journeys.agg(
        F.count(F.lit(1)).alias("journeys"),
        F.coalesce(F.sum("converted"), F.lit(0)).alias("conversions"),
        F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("revenue"),
        F.avg("touchpoint_count").alias("average_touchpoints"),
    )
    return t.select(
        F.col("journeys").cast("bigint"),
        F.col("conversions").cast("bigint"),
        F.coalesce(F.try_divide(F.col("conversions").cast("double"), F.col("journeys")), F.lit(0.0)).alias(
            "conversion_rate"
        ),
        "revenue",
        F.coalesce(F.col("average_touchpoints"), F.lit(0.0)).alias("average_touchpoints"),
    )


def monthly_revenue(journeys: DataFrame) -> DataFrame:
    """Converted journeys with a conversion time, by conversion month; unrounded."""
    conv = journeys.where((F.col("converted") == 1) & F.col("conversion_timestamp").isNotNull())
    g = conv.groupBy(F.date_format("conversion_timestamp", "yyyy-MM").alias("conversion_month")).agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("conversion_value").alias("revenue")
    )
    return g.select("conversion_month", F.col("conversions").cast("bigint"), "revenue").orderBy("conversion_month")


def monthly_trend(journeys: DataFrame) -> DataFrame:
    """Converted journeys per conversion month (null month kept), with revenue and order value."""
    conv = journeys.where(F.col("converted") == 1)
    g = conv.groupBy(F.date_format("conversion_timestamp", "yyyy-MM").alias("conversion_month")).agg(
        F.count(F.lit(1)).alias("conversions"),
        F.sum("conversion_value").alias("revenue"),
        F.avg("conversion_value").alias("average_order_value"),
    )
    return g.select(
        "conversion_month",
        F.col("conversions").cast("bigint"),
        round_half_up("revenue").alias("revenue"),
        round_half_up("average_order_value").alias("average_order_value"),
    ).orderBy(F.col("conversion_month").asc_nulls_first())
