"""Conversion propensity learnt from journeys: penalised logistic regression, fitted by Spark aggregates."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_credit.functions.vocab import CHANNELS
from journey_credit.operators.attribution import AttributionInputError
from journey_credit.session import materialize

INTERCEPT, LENGTH = "intercept", "ln(touchpoint_count)"
TERMS = (INTERCEPT, LENGTH, *CHANNELS)
# The fit ends when no coefficient moves by more than this.
PRECISION = 1e-9


def journey_features(clean: DataFrame) -> DataFrame:
    """Per journey: its length, whether it converted, and the known channels it touched as bits."""
    bit = F.coalesce(*[F.when(F.col("channel") == c, F.lit(1 << i)) for i, c in enumerate(CHANNELS)], F.lit(0))
    return clean.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("touchpoint_count"), F.max("converted").alias("converted"), F.bit_or(bit).alias("channels")
    )


def _values() -> list[Column]:
    """The value of each term for a journey."""
    touched = [F.col("channels").bitwiseAND(F.lit(1 << i)).cast("boolean").cast("double") for i in range(len(CHANNELS))]
    return [F.lit(1.0), F.ln("touchpoint_count"), *touched]


def _log_odds(coefficients: Mapping[str, float]) -> Column:
    return sum((F.lit(float(coefficients[t])) * x for t, x in zip(TERMS, _values(), strict=True)), F.lit(0.0))


def fit(features: DataFrame) -> dict[str, float]:
    """The coefficient of each term, by Newton's method.

    Maximises the log-likelihood of all journeys minus half the sum of
    squared coefficients, the intercept's left out.  Journeys that look alike
    are counted once, as written rows; each step sums the slopes over them in
    one job, and only these sums reach the driver.  Fails unless some journeys
    converted and others didn't.
    """
    alike = features.groupBy("touchpoint_count", "channels").agg(
        F.count(F.lit(1)).alias("journeys"), F.sum("converted").alias("conversions")
    )
    alike = materialize(alike, "propensity-groups")
    total = alike.agg(F.sum("journeys").alias("n"), F.sum("conversions").alias("won")).first()
    if not total.n or not 0 < total.won < total.n:
        raise AttributionInputError("needs both converted and other journeys")
    penalty = np.array([0.0] + [1.0] * (len(TERMS) - 1))
    at = np.zeros(len(TERMS))
    at[0] = np.log(total.won / (total.n - total.won))
    height, slope, curve = _slopes(alike, at, penalty)
    while True:
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < PRECISION:
            return dict(zip(TERMS, (at + step).tolist(), strict=True))
        # A full step can overshoot far from the maximum.
        while (found := _slopes(alike, at + step, penalty))[0] < height - 1e-12 * abs(height):
            step = step / 2
        at, (height, slope, curve) = at + step, found


def _slopes(alike: DataFrame, at: np.ndarray, penalty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised log-likelihood at a point, its gradient and its negated second derivatives."""
    x, z = _values(), F.col("z")
    rows = alike.withColumn("z", _log_odds(dict(zip(TERMS, at, strict=True)))).withColumn("p", 1 / (1 + F.exp(-z)))
    left, spread = F.col("conversions") - F.col("journeys") * F.col("p"), F.col("journeys") * F.col("p") * (1 - F.col("p"))
    likelihood = F.col("conversions") * z - F.col("journeys") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = rows.agg(
        F.sum(likelihood), *[F.sum(left * v) for v in x], *[F.sum(spread * x[i] * x[j]) for i, j in pairs]
    ).first()
    slope, curve = np.array(sums[1 : len(x) + 1]) - penalty * at, np.diag(penalty)
    for (i, j), value in zip(pairs, sums[len(x) + 1 :], strict=True):
        curve[i, j] += value
        curve[j, i] = curve[i, j]
    return sums[0] - (penalty * at**2).sum() / 2, slope, curve


def score(features: DataFrame, coefficients: Mapping[str, float]) -> DataFrame:
    """``journey_id, score``: the chance that each journey converts."""
    return features.select("journey_id", (1 / (1 + F.exp(-_log_odds(coefficients)))).alias("score"))
