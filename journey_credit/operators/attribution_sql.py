"""Reference SQL (DuckDB dialect) for attribution, written with journey windows and positions."""

from journey_credit.operators.cleaning_sql import CLEAN_CTE, FACTS_CTE, JOURNEYS_CTE, PREPARED_CTE, with_ctes

_MODELS = ("First Touch", "Last Touch", "Linear", "Time Decay", "Position Based")


def _weights_cte(half_lives: tuple[float, ...] = (7.0,)) -> str:
    decays = ", ".join(
        f"pow(0.5e0, age_days / {h}e0) / sum(pow(0.5e0, age_days / {h}e0)) OVER (PARTITION BY journey_id) AS td_{k}"
        for k, h in enumerate(half_lives)
    )
    return f"""
positioned AS (
  SELECT customer_id, journey_id, touchpoint_id, touchpoint_order, timestamp, channel, campaign, device,
    row_number() OVER (PARTITION BY journey_id ORDER BY touchpoint_order, timestamp, touchpoint_id) AS i,
    count(*) OVER (PARTITION BY journey_id) AS n,
    sum(conversion_value) OVER (PARTITION BY journey_id) AS revenue,
    max(CASE WHEN is_conversion = 1 THEN timestamp END) OVER (PARTITION BY journey_id) AS conversion_timestamp,
    date_diff('microsecond', timestamp, last_touch_timestamp) / 86400e6 AS age_days
  FROM clean WHERE converted = 1),
weighted AS (SELECT *, {decays} FROM positioned)"""


WEIGHTS_CTE = _weights_cte()

_TOUCH = "customer_id, journey_id, touchpoint_id, touchpoint_order, timestamp, channel, campaign, device"

CREDITS_CTE = f"""
credits_w AS (
  SELECT {_TOUCH}, revenue, conversion_timestamp, 'First Touch' AS model,
         CASE WHEN i = 1 THEN 1.0e0 ELSE 0.0e0 END AS w FROM weighted
  UNION ALL SELECT {_TOUCH}, revenue, conversion_timestamp, 'Last Touch',
         CASE WHEN i = n THEN 1.0e0 ELSE 0.0e0 END FROM weighted
  UNION ALL SELECT {_TOUCH}, revenue, conversion_timestamp, 'Linear', 1.0e0 / n FROM weighted
  UNION ALL SELECT {_TOUCH}, revenue, conversion_timestamp, 'Time Decay', td_0 FROM weighted
  UNION ALL SELECT {_TOUCH}, revenue, conversion_timestamp, 'Position Based',
         CASE WHEN n = 1 THEN 1.0e0 WHEN n = 2 THEN 0.5e0 WHEN i = 1 OR i = n THEN 0.4e0
              ELSE 0.2e0 / (n - 2) END FROM weighted),
credits AS (
  SELECT {_TOUCH}, model, w AS attribution_weight, w AS attributed_conversions,
         w * revenue AS attributed_revenue, conversion_timestamp
  FROM credits_w)"""

SUMMARY_CTE = """
per_channel AS (
  SELECT model, channel, CAST(count(DISTINCT journey_id) AS BIGINT) AS journeys_touched,
         CAST(count(*) AS BIGINT) AS touchpoints, sum(attributed_conversions) AS attributed_conversions,
         sum(attributed_revenue) AS attributed_revenue
  FROM credits GROUP BY model, channel),
summary AS (
  SELECT *, attributed_conversions / nullif(sum(attributed_conversions) OVER (PARTITION BY model), 0)
            AS conversion_share,
         attributed_revenue / nullif(sum(attributed_revenue) OVER (PARTITION BY model), 0) AS revenue_share,
         CAST(dense_rank() OVER (PARTITION BY model ORDER BY round(attributed_revenue, 6) DESC) AS BIGINT)
            AS channel_rank
  FROM per_channel)"""

_BASE = (PREPARED_CTE, FACTS_CTE, CLEAN_CTE, WEIGHTS_CTE, CREDITS_CTE)

TOUCHPOINT_CREDITS_SQL = with_ctes(*_BASE) + f"""
SELECT {_TOUCH}, model, attribution_weight, attributed_conversions, attributed_revenue FROM credits"""

CHANNEL_SUMMARY_SQL = with_ctes(*_BASE, SUMMARY_CTE) + """
SELECT model, channel, journeys_touched, touchpoints, attributed_conversions, attributed_revenue,
       conversion_share, revenue_share, channel_rank
FROM summary ORDER BY model, channel_rank, channel"""

_SHARE = "attributed_revenue / nullif(sum(attributed_revenue) OVER (PARTITION BY model), 0) AS revenue_share"

CAMPAIGN_CREDIT_BY_MODEL_SQL = with_ctes(*_BASE) + f"""
SELECT model, channel, campaign, journeys_touched, touchpoints, attributed_conversions, attributed_revenue, {_SHARE}
FROM (SELECT model, channel, campaign, CAST(count(DISTINCT journey_id) AS BIGINT) AS journeys_touched,
             CAST(count(*) AS BIGINT) AS touchpoints, sum(attributed_conversions) AS attributed_conversions,
             sum(attributed_revenue) AS attributed_revenue
      FROM credits GROUP BY model, channel, campaign)"""

DEVICE_CREDIT_BY_MODEL_SQL = with_ctes(*_BASE) + f"""
SELECT model, device, touchpoints, journeys_touched, attributed_conversions, attributed_revenue, {_SHARE}
FROM (SELECT model, device, CAST(count(*) AS BIGINT) AS touchpoints,
             CAST(count(DISTINCT journey_id) AS BIGINT) AS journeys_touched,
             sum(attributed_conversions) AS attributed_conversions, sum(attributed_revenue) AS attributed_revenue
      FROM credits GROUP BY model, device)"""

MONTHLY_CHANNEL_CREDIT_SQL = with_ctes(*_BASE) + """
SELECT strftime(conversion_timestamp, '%Y-%m') AS conversion_month, model, channel,
       sum(attributed_conversions) AS attributed_conversions, sum(attributed_revenue) AS attributed_revenue
FROM credits GROUP BY 1, 2, 3"""

_SWEEP = (1.0, 3.0, 7.0, 14.0, 30.0)
HALF_LIFE_SWEEP_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, _weights_cte(_SWEEP)) + """,
swept AS (""" + "\n  UNION ALL ".join(
    f"SELECT {h}e0 AS half_life_days, channel, td_{k} AS w, revenue FROM weighted" for k, h in enumerate(_SWEEP)
) + """),
per AS (SELECT half_life_days, channel, sum(w) AS attributed_conversions, sum(w * revenue) AS attributed_revenue
        FROM swept GROUP BY 1, 2)
SELECT half_life_days, channel, attributed_conversions, attributed_revenue,
       CAST(dense_rank() OVER (PARTITION BY half_life_days ORDER BY round(attributed_revenue, 6) DESC) AS BIGINT)
         AS channel_rank
FROM per"""

VALIDATE_ATTRIBUTION_INPUT_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE) + """,
per AS (SELECT journey_id, sum(conversion_value) AS revenue FROM clean WHERE converted = 1 GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS converted_journeys,
       CAST(count_if(NOT coalesce(revenue > 0, false)) AS BIGINT) AS journeys_without_revenue,
       count(*) > 0 AND count_if(NOT coalesce(revenue > 0, false)) = 0 AS passes
FROM per"""

VALIDATE_WEIGHTS_SQL = with_ctes(*_BASE) + """,
sums AS (SELECT model, journey_id, sum(attribution_weight) AS s FROM credits GROUP BY 1, 2)
SELECT model, CAST(count(*) AS BIGINT) AS journeys,
       CAST(count_if(NOT (abs(s - 1) <= 1e-8 + 1e-5)) AS BIGINT) AS journeys_off,
       count_if(NOT (abs(s - 1) <= 1e-8 + 1e-5)) = 0 AS passes
FROM sums GROUP BY model"""

RECONCILE_TOTALS_SQL = with_ctes(*_BASE) + """,
credited AS (SELECT model, sum(attributed_conversions) AS credited_conversions,
                    sum(attributed_revenue) AS credited_revenue FROM credits GROUP BY model),
source AS (SELECT CAST(count(DISTINCT journey_id) AS BIGINT) AS converted_journeys,
                  coalesce(sum(conversion_value), 0) AS source_revenue FROM clean WHERE converted = 1)
SELECT model, credited_conversions, converted_journeys, credited_revenue, source_revenue,
       abs(credited_conversions - converted_journeys) <= 1e-6 + 1e-5 * converted_journeys AS conversions_match,
       abs(credited_revenue - source_revenue) <= 0.01 + 1e-5 * abs(source_revenue) AS revenue_match
FROM credited, source"""

LEADING_CHANNELS_SQL = with_ctes(*_BASE, SUMMARY_CTE) + """
SELECT model, channel, attributed_conversions, attributed_revenue,
       (SELECT CAST(count(DISTINCT journey_id) AS BIGINT) FROM credits) AS credited_journeys
FROM summary WHERE channel_rank = 1"""

TOP_CHANNEL_PER_MODEL_SQL = with_ctes(*_BASE, SUMMARY_CTE) + """
SELECT model, channel, journeys_touched, touchpoints, attributed_conversions, attributed_revenue,
       conversion_share, revenue_share, channel_rank
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY channel_rank, attributed_revenue DESC, channel) AS p
      FROM summary) WHERE p = 1
ORDER BY list_position(['First Touch', 'Last Touch', 'Linear', 'Time Decay', 'Position Based'], model)"""

MODEL_COMPARISON_CTE = """
comparison AS (
  SELECT channel, ft AS first_touch, lt AS last_touch, li AS linear, td AS time_decay, pb AS position_based,
         (ft + lt + li + td + pb) / 5.0e0 AS average_revenue, least(ft, lt, li, td, pb) AS minimum_revenue,
         greatest(ft, lt, li, td, pb) AS maximum_revenue,
         greatest(ft, lt, li, td, pb) - least(ft, lt, li, td, pb) AS model_range
  FROM (SELECT channel,
          coalesce(sum(CASE WHEN model = 'First Touch' THEN attributed_revenue END), 0.0e0) AS ft,
          coalesce(sum(CASE WHEN model = 'Last Touch' THEN attributed_revenue END), 0.0e0) AS lt,
          coalesce(sum(CASE WHEN model = 'Linear' THEN attributed_revenue END), 0.0e0) AS li,
          coalesce(sum(CASE WHEN model = 'Time Decay' THEN attributed_revenue END), 0.0e0) AS td,
          coalesce(sum(CASE WHEN model = 'Position Based' THEN attributed_revenue END), 0.0e0) AS pb
        FROM summary GROUP BY channel))"""

MODEL_COMPARISON_SQL = with_ctes(*_BASE, SUMMARY_CTE, MODEL_COMPARISON_CTE) + """
SELECT * FROM comparison ORDER BY average_revenue DESC, channel"""

CHANNEL_HIGHLIGHTS_SQL = with_ctes(*_BASE, SUMMARY_CTE, MODEL_COMPARISON_CTE) + """
SELECT (SELECT channel FROM comparison ORDER BY average_revenue DESC, channel LIMIT 1) AS top_average_channel,
       (SELECT max(average_revenue) FROM comparison) AS top_average_revenue,
       (SELECT channel FROM comparison ORDER BY model_range, average_revenue DESC, channel LIMIT 1)
         AS most_consistent_channel,
       (SELECT min(model_range) FROM comparison) AS smallest_range"""

AVERAGE_REVENUE_SHARE_SQL = with_ctes(*_BASE, SUMMARY_CTE) + """
SELECT channel, avg(revenue_share) AS average_revenue_share FROM summary GROUP BY channel
ORDER BY average_revenue_share, channel"""

_RAW_JOURNEYS = (PREPARED_CTE, FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE)

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["WEIGHTS_CTE", "CREDITS_CTE", "SUMMARY_CTE", "_RAW_JOURNEYS"]
