"""Reference SQL (DuckDB dialect) for the reports, propensity and archive queries."""

from journey_credit.operators.attribution_sql import CREDITS_CTE, SUMMARY_CTE, WEIGHTS_CTE
from journey_credit.operators.cleaning_sql import CLEAN_CTE, FACTS_CTE, JOURNEYS_CTE, PREPARED_CTE, with_ctes

_J = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE)
_C = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE)
_S = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, WEIGHTS_CTE, CREDITS_CTE, SUMMARY_CTE)


def _r(x: str) -> str:
    return f"round({x}, 2)"


OVERALL_PERFORMANCE_SQL = _J + f"""
SELECT CAST(count(*) AS BIGINT) AS total_journeys, CAST(sum(converted) AS BIGINT) AS conversions,
       {_r('100.0e0 * sum(converted) / count(*)')} AS conversion_rate_pct,
       {_r('sum(conversion_value)')} AS total_revenue, {_r('avg(touchpoint_count)')} AS average_touchpoints
FROM journeys"""

CONVERTED_VS_NOT_SQL = _J + f"""
SELECT CASE WHEN converted = 1 THEN 'Converted' ELSE 'Not Converted' END AS journey_status,
       CAST(count(*) AS BIGINT) AS journeys, {_r('avg(touchpoint_count)')} AS average_touchpoints,
       {_r('avg(unique_channels)')} AS average_unique_channels,
       {_r('avg(journey_duration_hours)')} AS average_duration_hours,
       {_r('avg(conversion_value)')} AS average_revenue
FROM journeys GROUP BY 1 ORDER BY CASE WHEN journey_status = 'Converted' THEN 0 ELSE 1 END"""

TOP_CHANNEL_REPORT_SQL = _S + f"""
SELECT model, channel AS top_channel, {_r('attributed_conversions')} AS attributed_conversions,
       {_r('attributed_revenue')} AS attributed_revenue, {_r('100.0e0 * revenue_share')} AS revenue_share_pct
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY attributed_revenue DESC, channel) AS p FROM summary)
WHERE p = 1 ORDER BY model"""

CHANNEL_RANKING_SQL = _S + f"""
SELECT model, channel, channel_rank, {_r('attributed_conversions')} AS attributed_conversions,
       {_r('attributed_revenue')} AS attributed_revenue,
       {_r('100.0e0 * conversion_share')} AS conversion_share_pct, {_r('100.0e0 * revenue_share')} AS revenue_share_pct
FROM summary ORDER BY model, channel_rank, channel"""

ASSISTED_CONVERSION_RATE_SQL = _C + f""",
ex AS (SELECT journey_id, channel, max(converted) AS converted FROM clean GROUP BY 1, 2)
SELECT channel, CAST(count(*) AS BIGINT) AS journeys_touching_channel,
       CAST(count_if(converted = 1) AS BIGINT) AS converted_journeys,
       {_r('100.0e0 * count_if(converted = 1) / count(*)')} AS assisted_conversion_rate_pct
FROM ex GROUP BY channel ORDER BY assisted_conversion_rate_pct DESC, converted_journeys DESC, channel"""

DEVICE_PERFORMANCE_SQL = _C + f""",
ex AS (SELECT journey_id, device, max(converted) AS converted FROM clean GROUP BY 1, 2)
SELECT device, CAST(count(*) AS BIGINT) AS journey_device_exposures,
       CAST(count_if(converted = 1) AS BIGINT) AS converted_exposures,
       {_r('100.0e0 * count_if(converted = 1) / count(*)')} AS conversion_rate_pct
FROM ex GROUP BY device ORDER BY conversion_rate_pct DESC, device"""

TOP_PATHS_SQL = _J + f"""
SELECT journey_path, CAST(count(*) AS BIGINT) AS journeys, CAST(sum(converted) AS BIGINT) AS conversions,
       {_r('100.0e0 * sum(converted) / count(*)')} AS conversion_rate_pct, {_r('sum(conversion_value)')} AS revenue
FROM journeys GROUP BY journey_path HAVING count(*) >= 5
ORDER BY conversions DESC, revenue DESC, journeys DESC, journey_path LIMIT 15"""

FIRST_CHANNEL_PERFORMANCE_SQL = _J + f"""
SELECT first_channel AS channel, CAST(count(*) AS BIGINT) AS first_touch_journeys,
       CAST(sum(converted) AS BIGINT) AS first_touch_conversions,
       {_r('100.0e0 * sum(converted) / count(*)')} AS first_touch_conversion_rate_pct
FROM journeys GROUP BY 1 ORDER BY first_touch_conversion_rate_pct DESC, channel"""

LAST_CHANNEL_PERFORMANCE_SQL = _J + f"""
SELECT last_channel AS channel, CAST(count(*) AS BIGINT) AS last_touch_journeys,
       CAST(sum(converted) AS BIGINT) AS last_touch_conversions,
       {_r('100.0e0 * sum(converted) / count(*)')} AS last_touch_conversion_rate_pct
FROM journeys GROUP BY 1 ORDER BY last_touch_conversion_rate_pct DESC, channel"""

CAMPAIGN_PERFORMANCE_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, WEIGHTS_CTE, CREDITS_CTE) + f"""
SELECT channel, campaign,
       {_r('sum(attributed_conversions) / count(DISTINCT model)')} AS average_attributed_conversions,
       {_r('sum(attributed_revenue) / count(DISTINCT model)')} AS average_attributed_revenue
FROM credits GROUP BY channel, campaign
ORDER BY average_attributed_revenue DESC, channel, campaign LIMIT 20"""

_SCORED = _C + """,
scored AS (
  SELECT journey_id, max(converted) AS converted,
    CASE WHEN count_if(e IS NULL) > 0 THEN NULL ELSE least(greatest(
      0.03e0 + 0.025e0 * count(*) + 0.14e0 * max(e) + 0.08e0 * avg(e)
      + CASE WHEN bool_or(channel = 'Email') THEN 0.04e0 ELSE 0.0e0 END
      + CASE WHEN bool_or(channel = 'Referral') THEN 0.03e0 ELSE 0.0e0 END
      + CASE WHEN last(channel ORDER BY touchpoint_order, timestamp, touchpoint_id)
                  IN ('Direct', 'Email', 'Paid Search') THEN 0.05e0 ELSE 0.0e0 END,
      0.03e0), 0.70e0) END AS score
  FROM (SELECT *, CASE channel WHEN 'Paid Search' THEN 0.35e0 WHEN 'Organic Search' THEN 0.28e0
                    WHEN 'Paid Social' THEN 0.20e0 WHEN 'Organic Social' THEN 0.12e0 WHEN 'Email' THEN 0.38e0
                    WHEN 'Display' THEN 0.10e0 WHEN 'Referral' THEN 0.32e0 WHEN 'Direct' THEN 0.40e0 END AS e
        FROM clean)
  GROUP BY journey_id)"""

CONVERSION_PROPENSITY_SQL = _SCORED + "\nSELECT journey_id, score FROM scored"

PROPENSITY_CALIBRATION_SQL = _SCORED + """
SELECT floor(score * 20) / 20 AS score_band_low, CAST(count(*) AS BIGINT) AS journeys,
       CAST(count_if(converted = 1) AS BIGINT) AS converted_journeys,
       count_if(converted = 1) / count(*) AS conversion_rate, avg(score) AS mean_score
FROM scored WHERE score IS NOT NULL GROUP BY 1 ORDER BY 1"""

_ARCHIVE = "WITH archive AS (SELECT DISTINCT * FROM journey_archive)"

HEADLINE_KPIS_SQL = _ARCHIVE + """
SELECT CAST(count(*) AS BIGINT) AS journeys, CAST(coalesce(sum(converted), 0) AS BIGINT) AS conversions,
       coalesce(sum(converted) / nullif(count(*), 0), 0.0e0) AS conversion_rate,
       coalesce(sum(conversion_value), 0.0e0) AS revenue, coalesce(avg(touchpoint_count), 0.0e0) AS average_touchpoints
FROM archive"""

MONTHLY_REVENUE_SQL = _ARCHIVE + """
SELECT strftime(conversion_timestamp, '%Y-%m') AS conversion_month, CAST(count(*) AS BIGINT) AS conversions,
       sum(conversion_value) AS revenue
FROM archive WHERE converted = 1 AND conversion_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1"""

MONTHLY_TREND_SQL = _ARCHIVE + """
SELECT strftime(conversion_timestamp, '%Y-%m') AS conversion_month, CAST(count(*) AS BIGINT) AS conversions,
       round(sum(conversion_value), 2) AS revenue, round(avg(conversion_value), 2) AS average_order_value
FROM archive WHERE converted = 1 GROUP BY 1 ORDER BY 1 NULLS FIRST"""
