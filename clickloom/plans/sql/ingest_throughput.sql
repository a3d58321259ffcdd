-- Events received per minute of arrival time.
SELECT make_timestamp((server_timestamp - ((server_timestamp % 60000) + 60000) % 60000) * 1000) AS window_start,
       make_timestamp((server_timestamp - ((server_timestamp % 60000) + 60000) % 60000 + 60000) * 1000) AS window_end,
       count(*)::BIGINT AS events_received, count(*) / 60.0 AS events_per_second
FROM click_events GROUP BY 1, 2
