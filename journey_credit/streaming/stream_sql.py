"""Reference SQL (DuckDB dialect) for the final state of the streamed tables.

After every landed row has arrived the maintained tables equal the batch
results, so the journey summary, credits and channel summary share the
batch statements; the streamed monthly trend is unrounded.
"""

from journey_credit.operators.cleaning_sql import CLEAN_CTE, FACTS_CTE, JOURNEYS_CTE, PREPARED_CTE, with_ctes

STREAM_MONTHLY_TREND_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE) + """
SELECT strftime(conversion_timestamp, '%Y-%m') AS conversion_month, CAST(count(*) AS BIGINT) AS conversions,
       sum(conversion_value) AS revenue, sum(conversion_value) / count(*) AS average_order_value
FROM journeys WHERE converted = 1 GROUP BY 1"""

STREAM_DORMANT_JOURNEYS_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE) + """
SELECT journey_id, customer_id, last_channel, last_touch_timestamp, touchpoint_count,
       last_touch_timestamp + INTERVAL 30 DAY AS dormant_since
FROM journeys WHERE converted = 0 AND last_touch_timestamp + INTERVAL 30 DAY <= (SELECT max(loaded_at) FROM touch_raw)"""
