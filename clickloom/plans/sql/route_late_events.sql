-- Every event with its arrival delay; late when over five minutes or without event time.
SELECT event_id, user_id, session_id, event_type, client_timestamp, server_timestamp, ip_address, user_agent,
       page_url, payload, server_timestamp - client_timestamp AS delay_ms,
       CASE WHEN client_timestamp IS NULL OR server_timestamp - client_timestamp > 300000 THEN 'late' ELSE 'timely' END AS route
FROM click_events
