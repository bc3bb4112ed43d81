"""One job per report or stage: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the Parquet tables ``touch_raw``, ``touch_relanded``,
``journey_archive`` and ``channel_credit_export``.  Building a job's result writes the stage tables it
needs unless an earlier job has; checks and writes that are a job's purpose
also happen before it returns.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_credit.functions.vocab import CHANNEL_EFFECTIVENESS
from journey_credit.operators import (
    approx,
    archive,
    attribution,
    cohorts,
    comparison,
    confidence,
    fitted_propensity,
    frequency,
    identities,
    overlap,
    propensity,
    quality,
    removal,
    reports,
    sequences,
    shapley,
    survival,
    visits,
)
from journey_credit.operators.cleaning import EmptyInputError, check_required_columns, normalize_headers
from journey_credit.plans import attribution_run as run
from journey_credit.plans.stages import TouchStages
from journey_credit.session import checkpoint_dir, materialize, run_dir
from journey_credit.sources import storage
from journey_credit.sources.summary_reader import read_channel_summary as validated_summary
from journey_credit.sources.tables import read_channel_credit_export, read_journey_archive, read_table


LOG = logging.getLogger(__name__)


def _stages(spark: SparkSession, data_dir: str) -> TouchStages:
    return TouchStages.load(spark, data_dir)


# Cleaning and journeys -------------------------------------------------------

def clean_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed touches of journeys that break no input rule, with journey extents."""
    s = _stages(spark, data_dir)
    check_required_columns(normalize_headers(s.raw))
    if s.raw.isEmpty():
        raise EmptyInputError("no landed touchpoints")
    for rule in quality.validate_raw(s.raw).collect():
        LOG.info("landed touchpoints: %s", rule)
    LOG.info("exact repeats removed: %d", s.raw.count() - s.prepared.count())
    return s.clean


def quarantined_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys set aside by cleaning, with their first broken rule and row count."""
    return _stages(spark, data_dir).quarantine


def quarantine_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and journeys that cleaning sets aside, per channel and first broken rule."""
    from journey_credit.operators.cleaning import quarantine_by_channel as by_channel

    s = _stages(spark, data_dir)
    return by_channel(s.prepared, s.facts)


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per clean journey, including the full channel path; published as a table."""
    return _published(storage.JOURNEY_TABLE, _stages(spark, data_dir).journeys)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row account of a cleaning run."""
    from journey_credit.operators.cleaning import cleaning_summary as account

    s = _stages(spark, data_dir)
    return account(s.raw, s.facts)


# Attribution ----------------------------------------------------------------

def touchpoint_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows per (touch, model) of every converted clean journey, published once the checks pass."""
    s, models = _stages(spark, data_dir), attribution.builtin_models()
    weights = materialize(s.weights, "touch-weights")
    return _published(
        storage.CREDITS_TABLE,
        attribution.credits_from_weights(weights, models),
        lambda written: run.check_attribution(s.clean, written),
        lambda path: run.write_credits(weights, models, path),
    )


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per (model, channel) with shares and a dense revenue rank, published as a table."""
    return _published(storage.SUMMARY_TABLE, _stages(spark, data_dir).channel_summary)


def campaign_credit_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.campaign_credit_by_model(_stages(spark, data_dir).clean)


def device_credit_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.device_credit_by_model(_stages(spark, data_dir).clean)


def monthly_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.monthly_credit(_stages(spark, data_dir).clean)


def campaign_monthly_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per model, channel and campaign for each month in which the credited journeys converted."""
    return attribution.monthly_credit(_stages(spark, data_dir).clean, ("channel", "campaign"))


def half_life_sweep(spark: SparkSession, data_dir: str, half_lives: Sequence[float] = (1.0, 3.0, 7.0, 14.0, 30.0)) -> DataFrame:
    return attribution.half_life_sweep(_stages(spark, data_dir).clean, half_lives)


def _closing_half(t: attribution.Touch):
    """Half the credit to the last touch, the rest shared equally by all touches."""
    return F.when(t.is_last, 0.5).otherwise(0.0) + F.lit(0.5) / t.n


def custom_model_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits under the five built-in models plus a user model registered by name.

    The example model ("Closing Half") gives half the credit to the last
    touch and shares the other half equally.
    """
    models = attribution.with_models({"Closing Half": _closing_half})
    return attribution.touchpoint_credits(_stages(spark, data_dir).clean, models)


def channel_strength_credits(spark: SparkSession, data_dir: str, scores: Mapping[str, float] = CHANNEL_EFFECTIVENESS) -> DataFrame:
    """Credits under a model that shares each conversion by the strength of the touched channels."""
    clean = _stages(spark, data_dir).clean
    credits = attribution.touchpoint_credits(clean, {"Channel Strength": attribution.by_channel(scores)})
    return _published("channel_strength_credits", credits, lambda written: run.check_attribution(clean, written))


# Checks ---------------------------------------------------------------------

def validate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_raw(_stages(spark, data_dir).raw)


def validate_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_touchpoints(_stages(spark, data_dir).prepared)


def validate_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_journeys(_stages(spark, data_dir).prepared)


def validate_attribution_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_attribution_input(_stages(spark, data_dir).clean)


def validate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_model_weights(_stages(spark, data_dir).weights, attribution.builtin_models())


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _stages(spark, data_dir)
    return quality.reconcile_totals(s.credits, s.clean)


# Reports over journeys, touches and credit ----------------------------------

def touchpoint_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.touchpoint_profile(_stages(spark, data_dir).raw)


def overall_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overall_performance(_stages(spark, data_dir).journeys)


def converted_vs_not(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.converted_vs_not(_stages(spark, data_dir).journeys)


def top_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_channel_report(_stages(spark, data_dir).channel_summary)


def channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_ranking(_stages(spark, data_dir).channel_summary)


def assisted_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.assisted_conversion_rate(_stages(spark, data_dir).clean)


def top_paths(spark: SparkSession, data_dir: str, min_journeys: int = 5, top_k: int = 15) -> DataFrame:
    return reports.top_paths(_stages(spark, data_dir).journeys, min_journeys, top_k)


def first_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_channel_performance(_stages(spark, data_dir).journeys)


def last_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.last_channel_performance(_stages(spark, data_dir).journeys)


def device_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.device_performance(_stages(spark, data_dir).clean)


def campaign_performance(spark: SparkSession, data_dir: str, top_k: int = 20) -> DataFrame:
    return reports.campaign_performance(_stages(spark, data_dir).credits, top_k)


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return propensity.conversion_propensity(_stages(spark, data_dir).clean)


def propensity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return propensity.propensity_calibration(_stages(spark, data_dir).clean)


def fitted_conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every journey by what all journeys show; publishes the coefficients as ``propensity_coefficients``."""
    features = materialize(fitted_propensity.journey_features(_stages(spark, data_dir).clean), "journey-features")
    coefficients = fitted_propensity.fit(features)
    _published("propensity_coefficients", spark.createDataFrame(list(coefficients.items()), "term string, coefficient double"))
    return fitted_propensity.score(features, coefficients)


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions and revenue of customers by the month and channel that first brought them in."""
    return cohorts.acquisition_cohorts(_stages(spark, data_dir).journeys)


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversion month's figures as known at month end and after everything landed."""
    s = _stages(spark, data_dir)
    return cohorts.monthly_restatement(s.prepared, s.journeys)


def markov_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per channel by the conversions that would be lost without it."""
    return removal.markov_channel_credit(_stages(spark, data_dir).clean)


def shapley_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per channel by what it adds, on average, to every combination of the other channels."""
    return shapley.shapley_channel_credit(_stages(spark, data_dir).clean)


def credit_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credit per model and channel with a 95% range, by redrawing whole journeys."""
    s = _stages(spark, data_dir)
    return confidence.credit_confidence(s.weights, attribution.builtin_models(), s.journeys.count())


def conversion_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of journeys still open after each day, per first channel."""
    return survival.conversion_survival(_stages(spark, data_dir).journeys)


def frequent_channel_sequences(spark: SparkSession, data_dir: str, max_length: int = 4, min_share: float = 0.01) -> DataFrame:
    """Channel sequences, with anything in between, that many journeys hold, and how often these convert."""
    return sequences.frequent_channel_sequences(_stages(spark, data_dir).clean, max_length, min_share=min_share)


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every customer id, by touches that were delivered under several ids."""
    return identities.customer_identities(_stages(spark, data_dir).raw)


def touch_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the customer last touched each channel before each conversion, in any journey."""
    return visits.touch_before_purchase(_stages(spark, data_dir).clean)


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate by number of touches on each channel, with the closest rates that never fall."""
    return frequency.frequency_response(_stages(spark, data_dir).clean)


def channel_overlap(spark: SparkSession, data_dir: str, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Journeys that pairs of channels share, answered from the published table ``channel_monthly_reach``."""
    reach = _published("channel_monthly_reach", overlap.monthly_reach(_stages(spark, data_dir).clean))
    return overlap.channel_overlap(reach, first_month, last_month)


def sessionized_events(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits in the site's event log ``events``."""
    return visits.sessionized_events(read_table(spark, data_dir, "events"), gap_minutes)


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_channel_reach(_stages(spark, data_dir).clean)


def approx_assisted_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_assisted_conversion_rate(_stages(spark, data_dir).clean)


# Cross-model comparison ------------------------------------------------------

def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed revenue of every channel under every model, published as a table."""
    return _published("attribution_model_comparison", comparison.model_comparison(_stages(spark, data_dir).channel_summary))


def average_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.average_revenue_share(_stages(spark, data_dir).channel_summary)


def leading_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _stages(spark, data_dir)
    return comparison.leading_channels(s.channel_summary, s.facts.where(F.col("rule").isNull() & (F.col("converted") == 1)))


def top_channel_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.top_channel_per_model(_stages(spark, data_dir).channel_summary)


def channel_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.channel_highlights(comparison.model_comparison(_stages(spark, data_dir).channel_summary))


# Exported journey summaries ---------------------------------------------------

def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_journeys(read_journey_archive(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_kpis(_archive(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(_archive(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_archive(spark, data_dir))


def archive_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived journeys that a fresh roll-up of all landed touches shows differently."""
    return archive.archive_drift(_archive(spark, data_dir), TouchStages.load_all(spark, data_dir).journeys)


def refresh_journey_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive with every journey landed since, published as the table ``journey_archive_refreshed``."""
    journeys = TouchStages.load_all(spark, data_dir).journeys
    return _published("journey_archive_refreshed", archive.refreshed_archive(_archive(spark, data_dir), journeys))


def _published(
    name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None, write: Callable[[str], object] | None = None
) -> DataFrame:
    """Write ``df`` to the warehouse and point the catalog name at it; the rows as written.

    ``check`` sees the written rows first.  If it raises, the name keeps its earlier table.
    ``write`` writes the rows to a path in a way of its own.
    """
    spark = df.sparkSession
    path = f"{run.new_output_folder(spark)}/{name}"
    if write:
        write(path)
    else:
        df.write.partitionBy(*storage.LAYOUTS.get(name, storage.Layout()).partition_by).parquet(path)
    if check:
        check(spark.read.parquet(path))
    storage.publish_tables(spark, {name: path}, {name: df.schema})
    return spark.table(name).select(df.columns)


# Dashboard over a published channel summary ----------------------------------

def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_channel_credit_export(spark, data_dir)


def select_channels(spark: SparkSession, data_dir: str, model: str | None = None,
                    channels: Sequence[str] | None = None) -> DataFrame:
    return comparison.require_rows(comparison.select_channels(_export(spark, data_dir), model, channels))


def compare_selected_channels(spark: SparkSession, data_dir: str, channels: Sequence[str] | None = None) -> DataFrame:
    return comparison.compare_selected_channels(_export(spark, data_dir), channels)


def selection_chart_order(spark: SparkSession, data_dir: str, model: str | None = None,
                          channels: Sequence[str] | None = None) -> DataFrame:
    """The selection in the order of its two bar charts."""
    return comparison.selection_chart_order(select_channels(spark, data_dir, model, channels))


def top_selected_channel(spark: SparkSession, data_dir: str, model: str | None = None,
                         channels: Sequence[str] | None = None) -> DataFrame:
    return comparison.top_selected_channel(select_channels(spark, data_dir, model, channels))


def channel_display_table(spark: SparkSession, data_dir: str, model: str | None = None,
                          channels: Sequence[str] | None = None) -> DataFrame:
    return comparison.channel_display_table(select_channels(spark, data_dir, model, channels))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.filter_options(_export(spark, data_dir))


def read_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated published summary; fails on missing columns, no rows or unknown models."""
    return validated_summary(_export(spark, data_dir))


def export_selection(spark: SparkSession, data_dir: str, model: str | None = None,
                     channels: Sequence[str] | None = None, folder: str | None = None) -> DataFrame:
    """Write the selection as ``<model>_attribution.csv`` and return the rows read back from it."""
    selection = select_channels(spark, data_dir, model, channels)
    chosen = model or selection.select("model").first()["model"]
    out = folder or f"{checkpoint_dir(spark)}/exports"
    name = comparison.export_file_name(chosen)
    path = storage.write_single_csv(selection, out, name, scratch=run_dir(spark, "export"))
    return storage.read_stage_csv(spark, path, selection.schema)


# Publishing -----------------------------------------------------------------

def attribution_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job; returns the published channel summary."""
    result = run.run_attribution(spark, _stages(spark, data_dir))
    return result.channel_summary


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four stage tables under their fixed names; ``table_name, row_count``."""
    return run.run_attribution(spark, _stages(spark, data_dir)).counts


def verify_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, then compare every published table's rows with its stage output."""
    result = run.run_attribution(spark, _stages(spark, data_dir))
    return storage.verify_row_counts(spark, result.source_rows)


def table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stage tables with their layouts; one row per table and access path with its files."""
    result = run.run_attribution(spark, _stages(spark, data_dir), publish=False)
    rows = []
    for name, path in result.paths.items():
        layout = storage.LAYOUTS[name]
        laid = spark.read.parquet(path).withColumn("_file", F.input_file_name())
        stats = laid.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_file").alias("files"))
        for access in layout.access_paths:
            rows.append(
                stats.select(
                    F.lit(name).alias("table_name"),
                    F.lit(access).alias("access_path"),
                    F.lit(",".join(layout.partition_by)).alias("partition_columns"),
                    F.lit(",".join(layout.range_by)).alias("cluster_columns"),
                    F.lit(",".join(layout.bloom)).alias("bloom_filter_columns"),
                    F.col("files").cast("bigint"),
                    F.col("row_count").cast("bigint"),
                )
            )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


__all__ = [n for n in dir() if not n.startswith("_")]


# Streaming ------------------------------------------------------------------

def _stream_tables(spark: SparkSession, landing_dir: str, root: str | None, files_per_batch: int):
    from journey_credit.streaming.journey_stream import read_touch_stream, run_touch_stream

    folder = root or run_dir(spark, "touch-stream")
    return run_touch_stream(spark, read_touch_stream(spark, landing_dir, files_per_batch), folder)


def stream_journey_summary(spark: SparkSession, landing_dir: str, root: str | None = None,
                           files_per_batch: int = 1000) -> DataFrame:
    """Stream landed touch files into the maintained journey summary; the table after all rows."""
    return _stream_tables(spark, landing_dir, root, files_per_batch).table("journey_summary")


def stream_touchpoint_credits(spark: SparkSession, landing_dir: str, root: str | None = None,
                              files_per_batch: int = 1000) -> DataFrame:
    """Stream landed touch files into the maintained credit table; the table after all rows."""
    return _stream_tables(spark, landing_dir, root, files_per_batch).table("touchpoint_credits")


def stream_channel_summary(spark: SparkSession, landing_dir: str, root: str | None = None,
                           files_per_batch: int = 1000) -> DataFrame:
    """Stream landed touch files and keep the channel summary current; the summary after all rows."""
    return _stream_tables(spark, landing_dir, root, files_per_batch).channel_summary()


def stream_dormant_journeys(spark: SparkSession, landing_dir: str, root: str | None = None,
                            files_per_batch: int = 1000, days: int = 30) -> DataFrame:
    """Stream landed touch files; unconverted journeys that have gone quiet, after all rows."""
    return _stream_tables(spark, landing_dir, root, files_per_batch).dormant_journeys(days)


def stream_monthly_trend(spark: SparkSession, landing_dir: str, root: str | None = None,
                         files_per_batch: int = 1000) -> DataFrame:
    """Stream landed touch files and keep the monthly trend current; the trend after all rows."""
    return _stream_tables(spark, landing_dir, root, files_per_batch).monthly_trend()
