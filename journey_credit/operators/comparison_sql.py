"""Reference SQL (DuckDB dialect) for the dashboard selections over a published summary."""

_ROWS = """WITH rows AS (
  SELECT model, channel, journeys_touched, touchpoints, attributed_conversions, attributed_revenue,
         conversion_share, revenue_share, channel_rank
  FROM (SELECT *, row_number() OVER (PARTITION BY model, channel) AS copy FROM channel_credit_export)
  WHERE copy = 1),
chosen AS (
  SELECT model FROM rows
  WHERE list_position(['First Touch', 'Last Touch', 'Linear', 'Time Decay', 'Position Based'], model) > 0
  ORDER BY CASE WHEN model = 'Linear' THEN 0
                ELSE list_position(['First Touch', 'Last Touch', 'Linear', 'Time Decay', 'Position Based'], model)
           END
  LIMIT 1),
selection AS (SELECT * FROM rows WHERE model = (SELECT model FROM chosen))"""

SELECT_CHANNELS_SQL = _ROWS + "\nSELECT * FROM selection"

TOP_SELECTED_CHANNEL_SQL = _ROWS + "\nSELECT * FROM selection ORDER BY attributed_revenue DESC, channel LIMIT 1"

CHANNEL_DISPLAY_TABLE_SQL = _ROWS + """
SELECT channel_rank AS rank, channel, round_even(attributed_conversions * 100, 0) / 100 AS attributed_conversions,
       '$' || format('{:,.2f}', attributed_revenue) AS attributed_revenue,
       format('{:.2f}', conversion_share * 100) || '%' AS conversion_share,
       format('{:.2f}', revenue_share * 100) || '%' AS revenue_share
FROM selection ORDER BY rank, channel"""

EXPORT_SELECTION_SQL = SELECT_CHANNELS_SQL

COMPARE_SELECTED_CHANNELS_SQL = _ROWS + """
SELECT * FROM rows
WHERE list_position(['First Touch', 'Last Touch', 'Linear', 'Time Decay', 'Position Based'], model) > 0
ORDER BY list_position(['First Touch', 'Last Touch', 'Linear', 'Time Decay', 'Position Based'], model), channel"""

FILTER_OPTIONS_SQL = """
SELECT 'model' AS option_type, model AS option,
       CAST(row_number() OVER (ORDER BY list_position(['First Touch', 'Last Touch', 'Linear', 'Time Decay',
            'Position Based'], model)) AS BIGINT) AS position
FROM (SELECT DISTINCT model FROM channel_credit_export
      WHERE model IN ('First Touch', 'Last Touch', 'Linear', 'Time Decay', 'Position Based'))
UNION ALL
SELECT 'channel', channel, CAST(row_number() OVER (ORDER BY channel) AS BIGINT)
FROM (SELECT DISTINCT channel FROM channel_credit_export)"""
