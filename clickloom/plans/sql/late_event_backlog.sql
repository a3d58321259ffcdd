-- Late events (delay over five minutes, or no event time) per hour of arrival and delay band.
WITH late AS (
  SELECT server_timestamp - ((server_timestamp % 3600000) + 3600000) % 3600000 AS hour_ms,
         server_timestamp - client_timestamp AS delay_ms
  FROM click_events
  WHERE client_timestamp IS NULL OR server_timestamp - client_timestamp > 300000
)
SELECT make_timestamp(hour_ms * 1000) AS window_start, make_timestamp((hour_ms + 3600000) * 1000) AS window_end,
       CASE WHEN delay_ms IS NULL THEN 'no-event-time' WHEN delay_ms <= 3600000 THEN '5m-1h'
            WHEN delay_ms <= 28800000 THEN '1h-8h' ELSE 'over-8h' END AS delay_band,
       count(*)::BIGINT AS late_events, max(delay_ms) AS max_delay_ms
FROM late GROUP BY 1, 2, 3
