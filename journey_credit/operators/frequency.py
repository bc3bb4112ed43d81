"""How the conversion rate grows with the number of touches on a channel."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequency_response(clean: DataFrame) -> DataFrame:
    """Conversion rate per channel and number of touches, with the closest rates that never fall.

    Spark counts journeys per channel and number of touches; one channel's
    counts, which one task fits, are far fewer than its journeys, since each further number needs a longer journey.
    """
    per_journey = clean.groupBy("journey_id", "channel").agg(F.count(F.lit(1)).alias("touches"), F.max("converted").alias("converted"))
    counts = per_journey.groupBy("channel", "touches").agg(
        F.count(F.lit(1)).alias("journeys"), F.sum("converted").alias("converted_journeys")
    )
    rates = counts.withColumn("conversion_rate", F.col("converted_journeys") / F.col("journeys"))

    def fit(channel: pd.DataFrame) -> pd.DataFrame:
        channel = channel.sort_values("touches")
        return channel.assign(fitted_rate=never_falling(channel["converted_journeys"].to_numpy(), channel["journeys"].to_numpy()))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rates.schema)
    return rates.groupBy("channel").applyInPandas(fit, f"{columns}, fitted_rate double")


def never_falling(parts: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """The rates closest to ``parts / wholes``, weighted by ``wholes``, that never fall: neighbours that would are pooled."""
    pools: list[tuple[int, int, int]] = []
    for part, whole in zip(parts.tolist(), wholes.tolist(), strict=True):
        size = 1
        while pools and pools[-1][0] * whole >= part * pools[-1][1]:
            before = pools.pop()
            part, whole, size = part + before[0], whole + before[1], size + before[2]
        pools.append((part, whole, size))
    return np.repeat([part / whole for part, whole, _ in pools], [size for *_, size in pools])
