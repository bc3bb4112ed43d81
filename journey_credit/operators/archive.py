"""An exported archive of journey summaries against a fresh roll-up of everything landed since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_credit.operators.journeys import SUMMARY_COLUMNS

# Archived and current values may differ by this much and still count as equal.
VALUE_TOLERANCE = 0.005


def archive_drift(archive: DataFrame, journeys: DataFrame) -> DataFrame:
    """Journeys in both tables whose path, touch count, conversion or value differs.

    ``archive`` has one row per journey.  Journeys on one side only give no row.
    """
    compared = {
        "path": "journey_path",
        "touchpoints": "touchpoint_count",
        "converted": "converted",
        "value": "conversion_value",
    }
    sides = [
        table.select("journey_id", *[F.col(c).alias(f"{side}_{name}") for name, c in compared.items()])
        for side, table in (("archived", archive), ("current", journeys))
    ]
    changed = F.abs(F.col("archived_value") - F.col("current_value")) > VALUE_TOLERANCE
    for name in ("path", "touchpoints", "converted"):
        changed = changed | ~F.col(f"archived_{name}").eqNullSafe(F.col(f"current_{name}"))
    return (
        sides[0].join(sides[1], "journey_id").where(changed)
        .select("journey_id", *[f"{side}_{name}" for name in compared for side in ("archived", "current")])
    )


def refreshed_archive(archive: DataFrame, journeys: DataFrame) -> DataFrame:
    """``journeys``, with the rows of ``archive`` for every journey that it lacks."""
    untouched = archive.join(journeys.select("journey_id"), "journey_id", "left_anti")
    return journeys.select(*SUMMARY_COLUMNS).unionByName(untouched.select(*SUMMARY_COLUMNS))
