"""Multi-touch attribution: per-touch credit under rule-based models.

Only touches of converted journeys are credited.  For a touch at position
``i`` of ``n`` in its journey the built-in models give:

* First Touch: 1 at ``i = 1``, else 0.
* Last Touch: 1 at ``i = n``, else 0 (also when the conversion came earlier).
* Linear: ``1 / n``.
* Time Decay: ``0.5 ** (d / half_life)`` normalised over the journey, where
  ``d`` is the touch's age in fractional days before the journey's latest touch.
* Position Based: 1 for one touch, 0.5 each for two, otherwise 0.4 first,
  0.4 last and 0.2 shared by the middle touches.

A credit row carries ``attributed_conversions = weight`` and
``attributed_revenue = weight * journey revenue``; zero weights are kept.

Plan shape: one aggregate per journey (count, first and last position,
revenue, decay sums) and one join back on ``journey_id``; the model fan-out
(``inline``) comes last, after every shuffle.  Summaries aggregate one weight column per model
and fan out afterwards, so the distinct-journey counts shuffle each
(channel, journey) pair once rather than once per model.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.functions.columns import days_between
from journey_credit.functions.vocab import DEFAULT_HALF_LIFE_DAYS, MODEL_ORDER

TOUCH_COLUMNS = (
    "customer_id",
    "journey_id",
    "touchpoint_id",
    "touchpoint_order",
    "timestamp",
    "channel",
    "campaign",
    "device",
)

CREDIT_COLUMNS = TOUCH_COLUMNS + (
    "model",
    "attribution_weight",
    "attributed_conversions",
    "attributed_revenue",
)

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


class AttributionInputError(ValueError):
    """Raised when the touches cannot be credited."""


@dataclass(frozen=True)
class Touch:
    """Columns a weight rule may use for a touch of a converted journey."""

    n: Column
    is_first: Column
    is_last: Column
    age_days: Column
    order: Column
    revenue: Column


@dataclass(frozen=True)
class Normalized:
    """A rule that scores each touch; its weight is its share of the journey's scores.

    ``score`` may use the touch's own columns and ``_age_days``, the days from
    the touch to the journey's last one.  If a journey's scores sum to 0, its
    touches share equally.
    """

    score: Column


WeightRule = Callable[[Touch], Column] | Normalized


def first_touch(t: Touch) -> Column:
    return F.when(t.is_first, 1.0).otherwise(0.0)


def last_touch(t: Touch) -> Column:
    return F.when(t.is_last, 1.0).otherwise(0.0)


def linear(t: Touch) -> Column:
    return F.lit(1.0) / t.n


def time_decay(half_life_days: float = DEFAULT_HALF_LIFE_DAYS) -> WeightRule:
    return Normalized(F.pow(F.lit(0.5), F.col("_age_days") / F.lit(float(half_life_days))))


def by_channel(scores: Mapping[str, float]) -> WeightRule:
    """Scores each touch by its channel; channels that are not listed score 0."""
    score = F.lit(0.0)
    for channel, value in scores.items():
        score = F.when(F.col("channel") == channel, float(value)).otherwise(score)
    return Normalized(score)


def position_based(first_share: float = 0.4, last_share: float = 0.4) -> WeightRule:
    middle = round(1.0 - first_share - last_share, 12)

    def rule(t: Touch) -> Column:
        return (
            F.when(t.n == 1, 1.0)
            .when(t.n == 2, 0.5)
            .when(t.is_first, first_share)
            .when(t.is_last, last_share)
            .otherwise(F.lit(middle) / (t.n - 2))
        )

    return rule


def builtin_models(
    half_life_days: float = DEFAULT_HALF_LIFE_DAYS, first_share: float = 0.4, last_share: float = 0.4
) -> dict[str, WeightRule]:
    """The five built-in models, in model order."""
    return dict(
        zip(
            MODEL_ORDER,
            (first_touch, last_touch, linear, time_decay(half_life_days), position_based(first_share, last_share)),
        )
    )


def with_models(extra: Mapping[str, WeightRule], base: Mapping[str, WeightRule] | None = None) -> dict[str, WeightRule]:
    """Register user-supplied models by name after the built-in ones (a name replaces a model)."""
    models = dict(base if base is not None else builtin_models())
    models.update(extra)
    return models


def credited_touches(clean: DataFrame, scores: Sequence[Column] = ()) -> DataFrame:
    """Touches of converted journeys with the journey facts every model needs.

    Adds ``_n``, ``_is_first``, ``_is_last``, ``_age_days``, ``_revenue``,
    ``_conversion_timestamp`` and, for each of ``scores``, the touch's share
    ``_share_<k>`` of its journey's sum.
    Fails, when evaluated, on a converted journey without positive revenue.
    """
    key = F.struct("touchpoint_order", "timestamp", "touchpoint_id")
    conv = (
        clean.where(F.col("converted") == 1)
        .select(*TOUCH_COLUMNS, "is_conversion", "conversion_value", "last_touch_timestamp")
        .withColumn("_age_days", days_between("timestamp", "last_touch_timestamp"))
        .withColumn("_key", key)
    )
    stats = conv.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_key").alias("_first_key"),
        F.max("_key").alias("_last_key"),
        F.sum("conversion_value").alias("_value"),
        F.max(F.when(F.col("is_conversion") == 1, F.col("timestamp"))).alias("_conversion_timestamp"),
        *[F.sum(c).alias(f"_score_sum_{k}") for k, c in enumerate(scores)],
    )
    guarded = stats.withColumn(
        "_revenue",
        F.when(F.col("_value") > 0, F.col("_value")).otherwise(
            F.raise_error(F.concat(F.lit("converted journey without revenue: "), F.col("journey_id")))
        ),
    )
    # Touches pass by their hashed journeys unsorted, however many a journey has.
    joined = conv.join(guarded.hint("shuffle_hash"), "journey_id")
    return joined.select(
        *TOUCH_COLUMNS,
        "_n",
        (F.col("_key") == F.col("_first_key")).alias("_is_first"),
        (F.col("_key") == F.col("_last_key")).alias("_is_last"),
        "_age_days",
        F.col("_revenue").cast("double").alias("_revenue"),
        "_conversion_timestamp",
        *[
            F.when(F.col(f"_score_sum_{k}") == 0, F.lit(1.0) / F.col("_n"))
            .otherwise(F.try_divide(c, F.col(f"_score_sum_{k}")))
            .alias(f"_share_{k}")
            for k, c in enumerate(scores)
        ],
    )


_TOUCH = {
    "n": "_n",
    "is_first": "_is_first",
    "is_last": "_is_last",
    "age_days": "_age_days",
    "order": "touchpoint_order",
    "revenue": "_revenue",
}


def model_weights(clean: DataFrame, models: Mapping[str, WeightRule] | None = None) -> DataFrame:
    """Credited touches with one weight column ``_w<k>`` per model, in the order of ``models``."""
    rules = list((models if models is not None else builtin_models()).values())
    normalized = [rule for rule in rules if isinstance(rule, Normalized)]
    touches = credited_touches(clean, [rule.score for rule in normalized])
    touch = Touch(**{name: F.col(column) for name, column in _TOUCH.items()})
    shares = iter(F.col(f"_share_{k}") for k in range(len(normalized)))
    weights = [next(shares) if isinstance(rule, Normalized) else rule(touch) for rule in rules]
    return touches.select("*", *[w.cast("double").alias(f"_w{k}") for k, w in enumerate(weights)])


def _fan_out(models: Mapping[str, WeightRule], fields: Callable[[int], list[Column]]) -> Column:
    return F.inline(
        F.array(*[F.struct(F.lit(name).alias("model"), *fields(k)) for k, name in enumerate(models)])
    )


def touchpoint_credits(
    clean: DataFrame,
    models: Mapping[str, WeightRule] | None = None,
    half_life_days: float = DEFAULT_HALF_LIFE_DAYS,
) -> DataFrame:
    """One credit row per (touch, model) for every touch of a converted clean journey."""
    models = models if models is not None else builtin_models(half_life_days)
    return credits_from_weights(model_weights(clean, models), models)


def credits_from_weights(wide: DataFrame, models: Mapping[str, WeightRule]) -> DataFrame:
    """The credit rows of touches that have one weight column per model."""
    credits = wide.select(
        *TOUCH_COLUMNS,
        "_revenue",
        _fan_out(models, lambda k: [F.col(f"_w{k}").alias("attribution_weight")]),
    )
    return credits.select(
        *TOUCH_COLUMNS,
        "model",
        "attribution_weight",
        F.col("attribution_weight").alias("attributed_conversions"),
        (F.col("attribution_weight") * F.col("_revenue")).alias("attributed_revenue"),
    )


def _model_totals(keys: Sequence[str], per_model: DataFrame) -> DataFrame:
    by_model = Window.partitionBy("model")
    return per_model.withColumn(
        "conversion_share", F.try_divide(F.col("attributed_conversions"), F.sum("attributed_conversions").over(by_model))
    ).withColumn("revenue_share", F.try_divide(F.col("attributed_revenue"), F.sum("attributed_revenue").over(by_model)))


def summarize_weights(wide: DataFrame, models: Mapping[str, WeightRule], keys: Sequence[str]) -> DataFrame:
    """Credit per (model, *keys) from a weight frame: distinct journeys, touches, sums and shares.

    The group is aggregated once for all models and fanned out afterwards.
    """
    sums = []
    for k in range(len(models)):
        sums.append(F.sum(f"_w{k}").alias(f"_c{k}"))
        sums.append(F.sum(F.col(f"_w{k}") * F.col("_revenue")).alias(f"_r{k}"))
    grouped = wide.groupBy(*keys).agg(
        F.count_distinct("journey_id").alias("journeys_touched"),
        F.count(F.lit(1)).alias("touchpoints"),
        *sums,
    )
    per_model = grouped.select(
        *keys,
        "journeys_touched",
        "touchpoints",
        _fan_out(
            models,
            lambda k: [F.col(f"_c{k}").alias("attributed_conversions"), F.col(f"_r{k}").alias("attributed_revenue")],
        ),
    )
    return _model_totals(keys, per_model).select("model", *keys, "journeys_touched", "touchpoints",
                                                  "attributed_conversions", "attributed_revenue",
                                                  "conversion_share", "revenue_share")


def revenue_rank(df: DataFrame, within: str = "model", places: int = 6) -> Column:
    """Dense rank of attributed revenue rounded to ``places``, highest first."""
    w = Window.partitionBy(within).orderBy(F.round("attributed_revenue", places).desc())
    return F.dense_rank().over(w).cast("bigint")


def channel_summary_from_weights(wide: DataFrame, models: Mapping[str, WeightRule]) -> DataFrame:
    summary = summarize_weights(wide, models, ["channel"])
    return summary.withColumn("channel_rank", revenue_rank(summary)).select(*SUMMARY_COLUMNS)


def channel_summary(
    clean: DataFrame,
    models: Mapping[str, WeightRule] | None = None,
    half_life_days: float = DEFAULT_HALF_LIFE_DAYS,
) -> DataFrame:
    """Credit per (model, channel) with shares of the model total and a dense revenue rank."""
    models = models if models is not None else builtin_models(half_life_days)
    return channel_summary_from_weights(model_weights(clean, models), models)


def channel_totals(credits: DataFrame, *keys: str) -> DataFrame:
    """Distinct journeys, touches and credit per (*keys, model, channel) of long credit rows."""
    return credits.groupBy(*keys, "model", "channel").agg(
        F.count_distinct("journey_id").alias("journeys_touched"),
        F.count(F.lit(1)).alias("touchpoints"),
        F.sum("attributed_conversions").alias("attributed_conversions"),
        F.sum("attributed_revenue").alias("attributed_revenue"),
    )


def channel_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Shares and ranks for one row of totals per (model, channel)."""
    shared = _model_totals(["channel"], totals)
    return shared.withColumn("channel_rank", revenue_rank(shared)).select(*SUMMARY_COLUMNS)


def channel_summary_from_credits(credits: DataFrame) -> DataFrame:
    """The same summary computed from long credit rows (any model names)."""
    return channel_summary_from_totals(channel_totals(credits))


def campaign_credit_by_model(clean: DataFrame, models: Mapping[str, WeightRule] | None = None) -> DataFrame:
    """Credit per (model, channel, campaign) with the campaign's share of the model's revenue."""
    models = models if models is not None else builtin_models()
    s = summarize_weights(model_weights(clean, models), models, ["channel", "campaign"])
    return s.select("model", "channel", "campaign", "journeys_touched", "touchpoints",
                    "attributed_conversions", "attributed_revenue", "revenue_share")


def device_credit_by_model(clean: DataFrame, models: Mapping[str, WeightRule] | None = None) -> DataFrame:
    """Credit per (model, device) of the credited touches."""
    models = models if models is not None else builtin_models()
    s = summarize_weights(model_weights(clean, models), models, ["device"])
    return s.select("model", "device", "touchpoints", "journeys_touched",
                    "attributed_conversions", "attributed_revenue", "revenue_share")


def monthly_credit(
    clean: DataFrame, keys: Sequence[str] = ("channel",), models: Mapping[str, WeightRule] | None = None
) -> DataFrame:
    """Credit per conversion month of the journey, model and ``keys`` of the touch."""
    models = models if models is not None else builtin_models()
    wide = model_weights(clean, models).withColumn(
        "conversion_month", F.date_format("_conversion_timestamp", "yyyy-MM")
    )
    sums = []
    for k in range(len(models)):
        sums.append(F.sum(f"_w{k}").alias(f"_c{k}"))
        sums.append(F.sum(F.col(f"_w{k}") * F.col("_revenue")).alias(f"_r{k}"))
    grouped = wide.groupBy("conversion_month", *keys).agg(*sums)
    return grouped.select(
        "conversion_month",
        *keys,
        _fan_out(
            models,
            lambda k: [F.col(f"_c{k}").alias("attributed_conversions"), F.col(f"_r{k}").alias("attributed_revenue")],
        ),
    ).select("conversion_month", "model", *keys, "attributed_conversions", "attributed_revenue")


def half_life_sweep(clean: DataFrame, half_lives: Sequence[float] = (1.0, 3.0, 7.0, 14.0, 30.0)) -> DataFrame:
    """Channel credit under time decay for several half-lives, with a dense revenue rank per half-life."""
    hl = tuple(dict.fromkeys(float(h) for h in half_lives))
    wide = model_weights(clean, {f"{h}": time_decay(h) for h in hl})
    sums = []
    for k in range(len(hl)):
        sums.append(F.sum(f"_w{k}").alias(f"_c{k}"))
        sums.append(F.sum(F.col(f"_w{k}") * F.col("_revenue")).alias(f"_r{k}"))
    grouped = wide.groupBy("channel").agg(*sums)
    per = grouped.select(
        "channel",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(h).alias("half_life_days"),
                        F.col(f"_c{k}").alias("attributed_conversions"),
                        F.col(f"_r{k}").alias("attributed_revenue"),
                    )
                    for k, h in enumerate(hl)
                ]
            )
        ),
    )
    return per.select(
        "half_life_days",
        "channel",
        "attributed_conversions",
        "attributed_revenue",
        revenue_rank(per, within="half_life_days").alias("channel_rank"),
    )
