"""The batch job from landed touchpoints to published channel credit.

Order of work:

1. prepare the landed rows and check every journey against the input rules;
2. write the prepared rows, journey facts, clean touches and their weights under the
   cluster's checkpoint folder, so the checks and the writes read the same
   rows without recomputing them;
3. run every check (required columns, rows present, attribution input,
   weights, reconciliation) - a failing check raises before anything is written;
4. write each stage with its layout to a fresh folder of the warehouse, which
   outlives the checkpoint folder;
5. point the catalog names at the new folders.

Earlier published tables are untouched until step 5, so a failed run leaves
them as they were, and a rerun after a stop publishes complete tables again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_credit.operators import attribution, quality
from journey_credit.operators.attribution import WeightRule
from journey_credit.operators.cleaning import EmptyInputError
from journey_credit.plans.stages import TouchStages
from journey_credit.session import materialize
from journey_credit.sources import storage


class AttributionCheckError(quality.ValidationError):
    """Raised when a check of the attribution stage fails."""


@dataclass
class RunResult:
    run_folder: str
    paths: dict[str, str]
    source_rows: dict[str, int]
    counts: DataFrame | None
    channel_summary: DataFrame


QUARANTINE_FOLDER = "quarantined_touchpoints"


def check_attribution(
    clean: DataFrame, credits: DataFrame, weights: DataFrame | None = None, models: Sequence[str] = (),
    atol: float = 1e-8, rtol: float = 1e-5,
) -> None:
    """Eager gate: converted journeys with revenue exist, weights sum to 1, totals reconcile.

    Given the ``weights`` that the credits of ``models`` come from, sums them once per journey, not per model.
    """
    gate = quality.validate_attribution_input(clean).first()
    if gate is None or not gate["passes"]:
        raise AttributionCheckError(
            f"attribution input fails: converted journeys {gate['converted_journeys'] if gate else 0}, "
            f"without revenue {gate['journeys_without_revenue'] if gate else 0}"
        )
    sums = (
        quality.validate_weights(credits, atol, rtol) if weights is None
        else quality.validate_model_weights(weights, list(models), atol, rtol)
    )
    off = sums.where(~F.col("passes")).collect()
    if off:
        raise AttributionCheckError("weights do not sum to 1 for models: " + ", ".join(r["model"] for r in off))
    bad = quality.reconcile_totals(credits, clean).where(~(F.col("conversions_match") & F.col("revenue_match"))).collect()
    if bad:
        raise AttributionCheckError("credited totals do not reconcile for models: " + ", ".join(r["model"] for r in bad))


def write_credits(weights: DataFrame, models: Mapping[str, WeightRule], path: str) -> int:
    """Write the credit table; touches are moved once, and fan out over the models as they are written."""
    return storage.write_laid_out(
        weights, path, storage.LAYOUTS[storage.CREDITS_TABLE],
        expand=lambda touches: attribution.credits_from_weights(touches, models), times=len(models),
    )


def new_output_folder(spark: SparkSession) -> str:
    """A fresh folder in the warehouse for the tables of one run."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/attribution-runs/{uuid.uuid4().hex}"


def run_attribution(spark: SparkSession, landed: DataFrame | TouchStages, output_root: str | None = None,
                    models: dict | None = None, publish: bool = True) -> RunResult:
    """Clean, roll up, credit and summarise what landed; check everything, then write and publish.

    Given as stages, rows that another job has cleaned are not cleaned again.
    """
    models = models or attribution.builtin_models()
    stages = landed if isinstance(landed, TouchStages) else TouchStages(landed, (uuid.uuid4().hex,))
    if stages.raw.isEmpty():
        raise EmptyInputError("no landed touchpoints")
    clean, quarantine, summary_rows = stages.clean, stages.quarantine, stages.journeys
    weights = materialize(attribution.model_weights(clean, models), "touch-weights")
    credits = attribution.credits_from_weights(weights, models)
    channel = attribution.channel_summary_from_weights(weights, models)

    check_attribution(clean, credits, weights, list(models))

    folder = output_root.rstrip("/") if output_root else new_output_folder(spark)
    paths = {
        storage.CLEAN_TABLE: f"{folder}/{storage.CLEAN_TABLE}",
        storage.JOURNEY_TABLE: f"{folder}/{storage.JOURNEY_TABLE}",
        storage.CREDITS_TABLE: f"{folder}/{storage.CREDITS_TABLE}",
        storage.SUMMARY_TABLE: f"{folder}/{storage.SUMMARY_TABLE}",
    }
    frames = {
        storage.CLEAN_TABLE: clean,
        storage.JOURNEY_TABLE: summary_rows,
        storage.CREDITS_TABLE: credits,
        storage.SUMMARY_TABLE: channel,
    }
    source_rows = {
        name: write_credits(weights, models, paths[name]) if name == storage.CREDITS_TABLE
        else storage.write_laid_out(df, paths[name], storage.LAYOUTS[name])
        for name, df in frames.items()
    }
    quarantine.write.mode("overwrite").parquet(f"{folder}/{QUARANTINE_FOLDER}")
    schemas = {name: df.schema for name, df in frames.items()}
    counts = storage.publish_tables(spark, paths, schemas) if publish else None
    published_summary = spark.read.parquet(paths[storage.SUMMARY_TABLE])
    return RunResult(folder, paths, source_rows, counts, published_summary)
