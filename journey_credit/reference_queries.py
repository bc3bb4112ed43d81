"""Reference SQL per query name, for checking the Spark jobs against DuckDB.

Each statement reads the views ``touch_raw``, ``touch_relanded``,
``journey_archive``, ``channel_credit_export`` and ``events``.  Approximate queries and jobs whose result is a
write or a layout have no entry.
"""

from journey_credit.operators import archive_sql as h
from journey_credit.operators import attribution_sql as a
from journey_credit.operators import cleaning_sql as c
from journey_credit.operators import comparison_sql as d
from journey_credit.operators import insights_sql as i
from journey_credit.operators import reports_sql as r
from journey_credit.streaming import stream_sql as s

REFERENCE_SQL = {
    "clean_touchpoints": c.CLEAN_TOUCHPOINTS_SQL,
    "quarantined_touchpoints": c.QUARANTINED_TOUCHPOINTS_SQL,
    "journey_summary": c.JOURNEY_SUMMARY_SQL,
    "cleaning_summary": c.CLEANING_SUMMARY_SQL,
    "validate_raw": c.VALIDATE_RAW_SQL,
    "validate_touchpoints": c.VALIDATE_TOUCHPOINTS_SQL,
    "validate_journeys": c.VALIDATE_JOURNEYS_SQL,
    "touchpoint_profile": c.TOUCHPOINT_PROFILE_SQL,
    "touchpoint_credits": a.TOUCHPOINT_CREDITS_SQL,
    "channel_summary": a.CHANNEL_SUMMARY_SQL,
    "attribution_run": a.CHANNEL_SUMMARY_SQL,
    "campaign_credit_by_model": a.CAMPAIGN_CREDIT_BY_MODEL_SQL,
    "device_credit_by_model": a.DEVICE_CREDIT_BY_MODEL_SQL,
    "monthly_channel_credit": a.MONTHLY_CHANNEL_CREDIT_SQL,
    "half_life_sweep": a.HALF_LIFE_SWEEP_SQL,
    "validate_attribution_input": a.VALIDATE_ATTRIBUTION_INPUT_SQL,
    "validate_weights": a.VALIDATE_WEIGHTS_SQL,
    "reconcile_totals": a.RECONCILE_TOTALS_SQL,
    "leading_channels": a.LEADING_CHANNELS_SQL,
    "top_channel_per_model": a.TOP_CHANNEL_PER_MODEL_SQL,
    "model_comparison": a.MODEL_COMPARISON_SQL,
    "channel_highlights": a.CHANNEL_HIGHLIGHTS_SQL,
    "average_revenue_share": a.AVERAGE_REVENUE_SHARE_SQL,
    "overall_performance": r.OVERALL_PERFORMANCE_SQL,
    "converted_vs_not": r.CONVERTED_VS_NOT_SQL,
    "top_channel_report": r.TOP_CHANNEL_REPORT_SQL,
    "channel_ranking": r.CHANNEL_RANKING_SQL,
    "assisted_conversion_rate": r.ASSISTED_CONVERSION_RATE_SQL,
    "device_performance": r.DEVICE_PERFORMANCE_SQL,
    "top_paths": r.TOP_PATHS_SQL,
    "first_channel_performance": r.FIRST_CHANNEL_PERFORMANCE_SQL,
    "last_channel_performance": r.LAST_CHANNEL_PERFORMANCE_SQL,
    "campaign_performance": r.CAMPAIGN_PERFORMANCE_SQL,
    "conversion_propensity": r.CONVERSION_PROPENSITY_SQL,
    "propensity_calibration": r.PROPENSITY_CALIBRATION_SQL,
    "headline_kpis": r.HEADLINE_KPIS_SQL,
    "monthly_revenue": r.MONTHLY_REVENUE_SQL,
    "monthly_trend": r.MONTHLY_TREND_SQL,
    "archive_drift": h.ARCHIVE_DRIFT_SQL,
    "refresh_journey_archive": h.REFRESH_JOURNEY_ARCHIVE_SQL,
    "acquisition_cohorts": h.ACQUISITION_COHORTS_SQL,
    "monthly_restatement": h.MONTHLY_RESTATEMENT_SQL,
    "shapley_channel_credit": i.SHAPLEY_CHANNEL_CREDIT_SQL,
    "conversion_survival": i.CONVERSION_SURVIVAL_SQL,
    "customer_identities": i.CUSTOMER_IDENTITIES_SQL,
    "sessionized_events": i.SESSIONIZED_EVENTS_SQL,
    "touch_before_purchase": i.TOUCH_BEFORE_PURCHASE_SQL,
    "frequency_response": i.FREQUENCY_RESPONSE_SQL,
    "select_channels": d.SELECT_CHANNELS_SQL,
    "top_selected_channel": d.TOP_SELECTED_CHANNEL_SQL,
    "channel_display_table": d.CHANNEL_DISPLAY_TABLE_SQL,
    "export_selection": d.EXPORT_SELECTION_SQL,
    "compare_selected_channels": d.COMPARE_SELECTED_CHANNELS_SQL,
    "filter_options": d.FILTER_OPTIONS_SQL,
    "stream_journey_summary": c.JOURNEY_SUMMARY_SQL,
    "stream_touchpoint_credits": a.TOUCHPOINT_CREDITS_SQL,
    "stream_channel_summary": a.CHANNEL_SUMMARY_SQL,
    "stream_dormant_journeys": s.STREAM_DORMANT_JOURNEYS_SQL,
    "stream_monthly_trend": s.STREAM_MONTHLY_TREND_SQL,
}
