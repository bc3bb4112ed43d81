"""Reference SQL (DuckDB dialect) for reports on how channels and customers work together over time."""

from journey_credit.functions.vocab import CHANNELS
from journey_credit.operators.cleaning_sql import CLEAN_CTE, FACTS_CTE, JOURNEYS_CTE, PREPARED_CTE, with_ctes

_ROLLED_UP = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE, JOURNEYS_CTE)

# Every channel joins every combination of the channels that are touched at all.
SHAPLEY_CHANNEL_CREDIT_SQL = with_ctes(PREPARED_CTE, FACTS_CTE, CLEAN_CTE) + f""",
journeys AS MATERIALIZED (
  SELECT bit_or(CAST(1 << coalesce(list_position({[*CHANNELS]}, channel), 0) AS BIGINT)) AS mask,
         max(converted) AS converted, sum(conversion_value) AS revenue
  FROM clean GROUP BY journey_id),
everyone AS (SELECT bit_or(mask) AS mask, CAST(bit_count(bit_or(mask)) AS INTEGER) AS n, count(*) AS journeys FROM journeys),
players AS (SELECT CAST(1 << range AS BIGINT) AS bit, {["Other", *CHANNELS]}[range + 1] AS channel
            FROM range({len(CHANNELS) + 1}), everyone WHERE mask & (1 << range) > 0),
worth AS (
  SELECT c.range AS mask, coalesce(avg(converted), 0) AS v, coalesce(avg(revenue), 0) AS w
  FROM range({2 ** (len(CHANNELS) + 1)}) c JOIN everyone e ON c.range & e.mask = c.range
  LEFT JOIN journeys j ON j.mask & c.range = j.mask GROUP BY c.range),
joined AS (
  SELECT channel, after.v - before.v AS v, after.w - before.w AS w, journeys,
         factorial(bit_count(before.mask)) * factorial(n - bit_count(before.mask) - 1) / factorial(n) AS share
  FROM everyone, players JOIN worth before ON before.mask & bit = 0 JOIN worth after ON after.mask = before.mask + bit)
SELECT channel, sum(share * v * journeys) AS attributed_conversions, sum(share * w * journeys) AS attributed_revenue
FROM joined GROUP BY channel"""

CONVERSION_SURVIVAL_SQL = _ROLLED_UP + """,
watched AS (
  SELECT first_channel, converted,
         date_diff('microsecond', first_touch_timestamp, coalesce(conversion_timestamp, max(last_touch_timestamp) OVER ()))
           // 86400000000 AS day
  FROM journeys),
days AS (SELECT DISTINCT first_channel, day FROM watched WHERE converted = 1),
risks AS (
  SELECT d.first_channel, d.day, count(*) AS at_risk, count_if(w.day = d.day AND converted = 1) AS conversions
  FROM days d JOIN watched w ON w.first_channel = d.first_channel AND w.day >= d.day GROUP BY ALL)
SELECT *, product(1 - conversions / at_risk) OVER (PARTITION BY first_channel ORDER BY day) AS still_open_share
FROM risks"""


# Everyone reachable over shared touches, from every id.
CUSTOMER_IDENTITIES_SQL = PREPARED_CTE.replace("\ndedup AS", "WITH RECURSIVE dedup AS", 1) + """,
touches AS (SELECT DISTINCT customer_id, touchpoint_id FROM prepared WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM touches a JOIN touches b USING (touchpoint_id)
          WHERE a.customer_id <> b.customer_id),
reached AS (SELECT DISTINCT customer_id, customer_id AS other FROM touches
            UNION SELECT customer_id, b FROM reached JOIN links ON a = other)
SELECT customer_id, min(other) AS person_id, count(*) AS linked_ids FROM reached GROUP BY customer_id"""

SESSIONIZED_EVENTS_SQL = """WITH known AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
starts AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS new FROM known WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
visits AS (SELECT *, count_if(new) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM starts)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS revenue
FROM visits GROUP BY user_id, visit"""

TOUCH_BEFORE_PURCHASE_SQL = _ROLLED_UP + """
SELECT c.touchpoint_id AS conversion_id, t.channel, max(t.timestamp) AS last_touch_timestamp,
       round_even(date_diff('microsecond', max(t.timestamp), c.timestamp) / 86400e6 * 100, 0) / 100 AS days_before
FROM clean c JOIN clean t ON t.customer_id = c.customer_id AND t.timestamp < c.timestamp
WHERE c.is_conversion = 1 GROUP BY c.touchpoint_id, c.timestamp, t.channel"""

# A rate that never falls is the greatest, over all starts up to a row, of the least mean from there to an end after it.
FREQUENCY_RESPONSE_SQL = _ROLLED_UP + """,
counts AS (SELECT channel, journey_id, count(*) AS touches, max(converted) AS converted FROM clean GROUP BY ALL),
rates AS (SELECT channel, touches, count(*) AS journeys, sum(converted) AS converted_journeys FROM counts GROUP BY channel, touches),
sums AS (SELECT *, sum(journeys) OVER w AS n, sum(converted_journeys) OVER w AS c FROM rates WINDOW w AS (PARTITION BY channel ORDER BY touches)),
means AS (
  SELECT r.channel, r.touches, a.touches AS first, min((b.c - a.c + a.converted_journeys) / (b.n - a.n + a.journeys)) AS least
  FROM sums r JOIN sums a ON a.channel = r.channel AND a.touches <= r.touches
  JOIN sums b ON b.channel = r.channel AND b.touches >= r.touches GROUP BY ALL)
SELECT channel, touches, journeys, CAST(converted_journeys AS BIGINT) AS converted_journeys, converted_journeys / journeys AS conversion_rate,
       (SELECT max(least) FROM means m WHERE m.channel = r.channel AND m.touches = r.touches) AS fitted_rate
FROM rates r"""
