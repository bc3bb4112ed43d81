"""Reference SQL (DuckDB dialect) for cleaning, stated independently of the Spark plan.

The views ``touch_raw``, ``journey_archive`` and ``channel_credit_export``
are the landed tables.  The fragments below are common table expressions
that later queries extend; each full query is a complete statement.
"""

_EDGE = r"'^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$'"
_NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'NaN', 'None', 'null')"


def _strip(c: str) -> str:
    t = f"regexp_replace(CAST({c} AS VARCHAR), {_EDGE}, '', 'g')"
    return f"CASE WHEN {t} IN {_NULL_TOKENS} THEN NULL ELSE {t} END"


_ORDER_TEXT = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_TIME_TEXT = r"'\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?'"

# Exact repeats dropped, text stripped, null tokens nulled, order and time parsed.
def prepared_cte(touches: str = "touch_raw", name: str = "prepared") -> str:
    return f"""
dedup AS (SELECT DISTINCT * FROM {touches}),
stripped AS (
  SELECT {_strip('customer_id')} AS customer_id, {_strip('journey_id')} AS journey_id,
         {_strip('touchpoint_id')} AS touchpoint_id, {_strip('touchpoint_order')} AS order_text,
         {_strip('timestamp')} AS time_text, {_strip('channel')} AS channel, {_strip('campaign')} AS campaign,
         {_strip('device')} AS device, converted, is_conversion, conversion_value, loaded_at
  FROM dedup),
{name} AS (
  SELECT customer_id, journey_id, touchpoint_id,
         CASE WHEN regexp_full_match(order_text, {_ORDER_TEXT})
              THEN CAST(trunc(TRY_CAST(order_text AS DOUBLE)) AS BIGINT) END AS touchpoint_order,
         CASE WHEN regexp_full_match(time_text, {_TIME_TEXT})
              THEN TRY_CAST(time_text AS TIMESTAMP) END AS timestamp,
         channel, campaign, device, converted, is_conversion,
         CASE WHEN isnan(conversion_value) THEN NULL ELSE conversion_value END AS conversion_value,
         loaded_at
  FROM stripped)"""


PREPARED_CTE = prepared_cte()

# One row per journey_id of the prepared rows with the first input rule broken.
FACTS_CTE = """
dup_ids AS (SELECT touchpoint_id FROM prepared GROUP BY touchpoint_id HAVING count(*) >= 2),
dup_journeys AS (SELECT DISTINCT journey_id FROM prepared WHERE touchpoint_id IN (SELECT touchpoint_id FROM dup_ids)),
agg AS (
  SELECT journey_id, count(*) AS rows,
    count_if(customer_id IS NULL OR journey_id IS NULL OR touchpoint_id IS NULL OR touchpoint_order IS NULL
             OR timestamp IS NULL OR channel IS NULL OR campaign IS NULL OR device IS NULL OR converted IS NULL
             OR is_conversion IS NULL OR conversion_value IS NULL) AS rows_missing,
    count_if(converted NOT IN (0, 1) OR is_conversion NOT IN (0, 1)) AS rows_bad_flag,
    count_if(conversion_value < 0) AS rows_negative,
    count_if(is_conversion = 1 AND NOT (conversion_value > 0)) AS rows_conv_no_value,
    count_if(is_conversion = 0 AND conversion_value <> 0) AS rows_value_no_conv,
    min(touchpoint_order) AS min_order, max(touchpoint_order) AS max_order,
    sum(is_conversion) AS conversion_events, min(converted) AS min_converted, max(converted) AS converted
  FROM prepared GROUP BY journey_id),
facts AS (
  SELECT a.*, CASE
    WHEN a.journey_id IS NULL OR rows_missing > 0 THEN 'missing_value'
    WHEN rows_bad_flag > 0 THEN 'bad_flag'
    WHEN rows_negative > 0 THEN 'negative_value'
    WHEN rows_conv_no_value > 0 THEN 'conversion_without_value'
    WHEN rows_value_no_conv > 0 THEN 'value_without_conversion'
    WHEN d.journey_id IS NOT NULL THEN 'duplicate_touchpoint_id'
    WHEN min_order <> 1 OR max_order <> rows THEN 'order_gap'
    WHEN conversion_events > 1 THEN 'multiple_conversions'
    WHEN min_converted <> converted THEN 'inconsistent_status'
    WHEN conversion_events <> converted THEN 'conversion_status_mismatch'
  END AS rule
  FROM agg a LEFT JOIN dup_journeys d ON a.journey_id = d.journey_id)"""

# Touches of journeys that break no rule, with journey extents.
CLEAN_CTE = """
extents AS (
  SELECT journey_id, count(*) AS touchpoint_count, min(timestamp) AS first_touch_timestamp,
         max(timestamp) AS last_touch_timestamp
  FROM prepared WHERE journey_id IN (SELECT journey_id FROM facts WHERE rule IS NULL) GROUP BY journey_id),
clean AS (
  SELECT p.customer_id, p.journey_id, p.touchpoint_id, p.touchpoint_order, p.timestamp, p.channel, p.campaign,
         p.device, p.converted, p.is_conversion, p.conversion_value, e.touchpoint_count,
         e.first_touch_timestamp, e.last_touch_timestamp,
         round_even(date_diff('microsecond', e.first_touch_timestamp, p.timestamp) / 3600e6 * 100, 0) / 100
           AS hours_since_first_touch,
         round_even(date_diff('microsecond', e.first_touch_timestamp, e.last_touch_timestamp) / 3600e6 * 100, 0) / 100
           AS journey_duration_hours,
         strftime(p.timestamp, '%Y-%m-%d') AS event_date, strftime(p.timestamp, '%Y-%m') AS event_month,
         p.loaded_at
  FROM prepared p JOIN extents e ON p.journey_id = e.journey_id)"""

# Clean touches, each journey in position order.
JOURNEYS_CTE = """
journeys AS (
  SELECT journey_id,
    first(customer_id ORDER BY touchpoint_order, timestamp, touchpoint_id) AS customer_id,
    min(timestamp) AS first_touch_timestamp, max(timestamp) AS last_touch_timestamp,
    first(channel ORDER BY touchpoint_order, timestamp, touchpoint_id) AS first_channel,
    last(channel ORDER BY touchpoint_order, timestamp, touchpoint_id) AS last_channel,
    first(campaign ORDER BY touchpoint_order, timestamp, touchpoint_id) AS first_campaign,
    last(campaign ORDER BY touchpoint_order, timestamp, touchpoint_id) AS last_campaign,
    CAST(count(*) AS BIGINT) AS touchpoint_count, CAST(count(DISTINCT channel) AS BIGINT) AS unique_channels,
    CAST(max(converted) AS BIGINT) AS converted, CAST(sum(is_conversion) AS BIGINT) AS conversion_events,
    sum(conversion_value) AS conversion_value,
    round_even(date_diff('microsecond', min(timestamp), max(timestamp)) / 3600e6 * 100, 0) / 100
      AS journey_duration_hours,
    max(CASE WHEN is_conversion = 1 THEN timestamp END) AS conversion_timestamp,
    round_even(date_diff('microsecond', min(timestamp), max(CASE WHEN is_conversion = 1 THEN timestamp END))
      / 86400e6 * 100, 0) / 100 AS days_to_conversion,
    string_agg(channel, ' > ' ORDER BY touchpoint_order, timestamp, touchpoint_id) AS journey_path
  FROM clean GROUP BY journey_id)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CLEAN_TOUCHPOINTS_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE) + "\nSELECT * FROM clean"

QUARANTINED_TOUCHPOINTS_SQL = (
    with_ctes(PREPARED_CTE, FACTS_CTE)
    + "\nSELECT journey_id, CAST(rows AS BIGINT) AS rows, rule FROM facts WHERE rule IS NOT NULL"
)

JOURNEY_SUMMARY_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE) + "\nSELECT * FROM journeys"

CLEANING_SUMMARY_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE) + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM clean) AS touchpoints,
       (SELECT CAST(count(*) AS BIGINT) FROM journeys) AS journeys,
       (SELECT CAST(count(*) AS BIGINT) FROM touch_raw) - (SELECT CAST(count(*) AS BIGINT) FROM dedup)
         AS duplicates_removed,
       (SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) FROM facts WHERE rule IS NOT NULL) AS quarantined_rows,
       (SELECT CAST(coalesce(sum(converted), 0) AS BIGINT) FROM journeys) AS conversions,
       (SELECT coalesce(sum(conversion_value), 0) FROM journeys) AS revenue"""

VALIDATE_RAW_SQL = """
WITH per_journey AS (SELECT journey_id, sum(is_conversion) AS c FROM touch_raw WHERE journey_id IS NOT NULL GROUP BY 1),
counts AS (
  SELECT 0 AS columns_present,
    CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS not_empty,
    count(*) - count(DISTINCT touchpoint_id) - CASE WHEN count_if(touchpoint_id IS NULL) > 0 THEN 1 ELSE 0 END
      AS touchpoint_id_unique,
    count_if(journey_id IS NULL) AS journey_id_not_null,
    count_if(channel IS NULL) AS channel_not_null,
    count_if(channel IS NOT NULL AND channel NOT IN ('Paid Search', 'Organic Search', 'Paid Social',
      'Organic Social', 'Email', 'Display', 'Referral', 'Direct')) AS channel_known,
    count_if(is_conversion = 1 AND NOT coalesce(conversion_value > 0, false)) AS conversion_value_positive,
    count_if(is_conversion = 0 AND NOT coalesce(conversion_value = 0, false)) AS non_conversion_value_zero,
    (SELECT count_if(c > 1) FROM per_journey) AS single_conversion_per_journey
  FROM touch_raw)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 1 AS k, 'columns_present' AS rule, columns_present AS violations FROM counts
  UNION ALL SELECT 2, 'not_empty', not_empty FROM counts
  UNION ALL SELECT 3, 'touchpoint_id_unique', touchpoint_id_unique FROM counts
  UNION ALL SELECT 4, 'journey_id_not_null', journey_id_not_null FROM counts
  UNION ALL SELECT 5, 'channel_not_null', channel_not_null FROM counts
  UNION ALL SELECT 6, 'channel_known', channel_known FROM counts
  UNION ALL SELECT 7, 'conversion_value_positive', conversion_value_positive FROM counts
  UNION ALL SELECT 8, 'non_conversion_value_zero', non_conversion_value_zero FROM counts
  UNION ALL SELECT 9, 'single_conversion_per_journey', single_conversion_per_journey FROM counts
) ORDER BY k"""

VALIDATE_TOUCHPOINTS_SQL = with_ctes(PREPARED_CTE) + """,
counts AS (
  SELECT count(*) - count(DISTINCT touchpoint_id) - CASE WHEN count_if(touchpoint_id IS NULL) > 0 THEN 1 ELSE 0 END
      AS touchpoint_id_unique,
    count_if(customer_id IS NULL OR journey_id IS NULL OR touchpoint_id IS NULL OR touchpoint_order IS NULL
             OR timestamp IS NULL OR channel IS NULL OR campaign IS NULL OR device IS NULL OR converted IS NULL
             OR is_conversion IS NULL OR conversion_value IS NULL) AS no_missing_values,
    count_if(converted IS NOT NULL AND converted NOT IN (0, 1)) AS converted_binary,
    count_if(is_conversion IS NOT NULL AND is_conversion NOT IN (0, 1)) AS is_conversion_binary,
    count_if(conversion_value < 0) AS value_not_negative,
    count_if(is_conversion = 1 AND NOT coalesce(conversion_value > 0, false)) AS conversion_value_positive,
    count_if(is_conversion = 0 AND NOT coalesce(conversion_value = 0, false)) AS non_conversion_value_zero
  FROM prepared)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 1 AS k, 'touchpoint_id_unique' AS rule, touchpoint_id_unique AS violations FROM counts
  UNION ALL SELECT 2, 'no_missing_values', no_missing_values FROM counts
  UNION ALL SELECT 3, 'converted_binary', converted_binary FROM counts
  UNION ALL SELECT 4, 'is_conversion_binary', is_conversion_binary FROM counts
  UNION ALL SELECT 5, 'value_not_negative', value_not_negative FROM counts
  UNION ALL SELECT 6, 'conversion_value_positive', conversion_value_positive FROM counts
  UNION ALL SELECT 7, 'non_conversion_value_zero', non_conversion_value_zero FROM counts
) ORDER BY k"""

VALIDATE_JOURNEYS_SQL = with_ctes(PREPARED_CTE) + """,
per AS (
  SELECT journey_id, count(*) AS rows, min(touchpoint_order) AS mn, max(touchpoint_order) AS mx,
         sum(is_conversion) AS c, min(converted) AS lo, max(converted) AS hi
  FROM prepared WHERE journey_id IS NOT NULL GROUP BY journey_id),
counts AS (
  SELECT count_if(mn IS NULL OR mn <> 1 OR mx <> rows) AS order_range, count_if(c > 1) AS multiple_conversions,
         count_if(lo <> hi) AS inconsistent_status, count_if(c <> hi) AS conversion_status_mismatch
  FROM per)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 1 AS k, 'order_range' AS rule, order_range AS violations FROM counts
  UNION ALL SELECT 2, 'multiple_conversions', multiple_conversions FROM counts
  UNION ALL SELECT 3, 'inconsistent_status', inconsistent_status FROM counts
  UNION ALL SELECT 4, 'conversion_status_mismatch', conversion_status_mismatch FROM counts
) ORDER BY k"""

TOUCHPOINT_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS touchpoints, CAST(count(DISTINCT journey_id) AS BIGINT) AS journeys,
       count(*) / nullif(count(DISTINCT journey_id), 0) AS touchpoints_per_journey,
       CAST(coalesce(sum(is_conversion), 0) AS BIGINT) AS conversions,
       coalesce(sum(is_conversion), 0) / nullif(count(DISTINCT journey_id), 0) AS conversion_rate,
       coalesce(sum(conversion_value), 0) AS revenue
FROM touch_raw"""
