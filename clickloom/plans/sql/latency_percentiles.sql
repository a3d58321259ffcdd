-- Exact interpolated percentiles of server minus client time per hour of arrival.
SELECT make_timestamp((server_timestamp - ((server_timestamp % 3600000) + 3600000) % 3600000) * 1000) AS window_start,
       make_timestamp((server_timestamp - ((server_timestamp % 3600000) + 3600000) % 3600000 + 3600000) * 1000) AS window_end,
       count(*)::BIGINT AS events,
       quantile_cont(server_timestamp - client_timestamp, 0.5)::DOUBLE AS p50_ms,
       quantile_cont(server_timestamp - client_timestamp, 0.95)::DOUBLE AS p95_ms,
       quantile_cont(server_timestamp - client_timestamp, 0.99)::DOUBLE AS p99_ms
FROM click_events WHERE client_timestamp IS NOT NULL GROUP BY 1, 2
