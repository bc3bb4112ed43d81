"""Reference SQL (DuckDB dialect) for the journey archive, cohorts and month-end restatement."""

from journey_credit.operators.cleaning_sql import (
    CLEAN_CTE,
    FACTS_CTE,
    JOURNEYS_CTE,
    PREPARED_CTE,
    prepared_cte,
    with_ctes,
)

_LANDED = "(SELECT * FROM touch_raw UNION ALL SELECT * FROM touch_relanded)"
_ROLLED_UP = with_ctes(
    prepared_cte(_LANDED), FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE, "\narchive AS (SELECT DISTINCT * FROM journey_archive)"
)

ARCHIVE_DRIFT_SQL = _ROLLED_UP + """
SELECT journey_id, a.journey_path AS archived_path, j.journey_path AS current_path,
       a.touchpoint_count AS archived_touchpoints, j.touchpoint_count AS current_touchpoints,
       a.converted AS archived_converted, j.converted AS current_converted,
       a.conversion_value AS archived_value, j.conversion_value AS current_value
FROM archive a JOIN journeys j USING (journey_id)
WHERE a.journey_path <> j.journey_path OR a.touchpoint_count <> j.touchpoint_count OR a.converted <> j.converted
      OR abs(a.conversion_value - j.conversion_value) > 0.005"""

REFRESH_JOURNEY_ARCHIVE_SQL = _ROLLED_UP + """
SELECT * FROM journeys
UNION ALL BY NAME SELECT * FROM archive WHERE journey_id NOT IN (SELECT journey_id FROM journeys)"""

ACQUISITION_COHORTS_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE) + """,
acquired AS (
  SELECT customer_id, date_trunc('month', first_touch_timestamp) AS month, first_channel AS channel
  FROM journeys QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_touch_timestamp, journey_id) = 1),
cohorts AS (SELECT month, channel, count(*) AS customers FROM acquired GROUP BY ALL),
later AS (
  SELECT a.month, a.channel, date_diff('month', a.month, conversion_timestamp) AS months_after,
         count(DISTINCT customer_id) AS converting_customers, count(*) AS conversions, sum(conversion_value) AS revenue
  FROM journeys JOIN acquired a USING (customer_id) WHERE converted = 1 GROUP BY ALL),
cells AS (SELECT month, channel, months_after FROM later UNION SELECT month, channel, 0 FROM cohorts)
SELECT strftime(month, '%Y-%m') AS cohort_month, channel AS acquisition_channel, months_after, customers,
       coalesce(converting_customers, 0) AS converting_customers, coalesce(conversions, 0) AS conversions,
       coalesce(revenue, 0) AS revenue
FROM cells JOIN cohorts USING (month, channel) LEFT JOIN later USING (month, channel, months_after)"""

# The rows known at each month end, with ids that keep the months apart.
_MONTH_ENDS = """
month_ends AS (SELECT DISTINCT strftime(timestamp, '%Y-%m') AS month FROM landed WHERE timestamp IS NOT NULL),
prepared AS (
  SELECT landed.* REPLACE (month || ' ' || journey_id AS journey_id, month || ' ' || touchpoint_id AS touchpoint_id)
  FROM landed JOIN month_ends ON strftime(loaded_at, '%Y-%m') <= month
  UNION ALL SELECT landed.* REPLACE ('final   ' || journey_id AS journey_id, 'final   ' || touchpoint_id AS touchpoint_id)
  FROM landed)"""

MONTHLY_RESTATEMENT_SQL = with_ctes(prepared_cte(name="landed"), _MONTH_ENDS, FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE) + """,
states AS (
  SELECT strftime(conversion_timestamp, '%Y-%m') AS conversion_month, left(journey_id, 7) AS state, conversion_value
  FROM journeys WHERE converted = 1)
SELECT conversion_month, count_if(state = conversion_month) AS month_end_conversions,
       coalesce(sum(conversion_value) FILTER (state = conversion_month), 0) AS month_end_revenue,
       count_if(state = 'final  ') AS final_conversions,
       coalesce(sum(conversion_value) FILTER (state = 'final  '), 0) AS final_revenue
FROM states WHERE state IN (conversion_month, 'final  ') GROUP BY conversion_month"""
