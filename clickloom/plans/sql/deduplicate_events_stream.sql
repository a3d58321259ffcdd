-- One row per event id among rows with an event time.
SELECT DISTINCT ON (event_id) event_id, user_id, session_id, event_type, client_timestamp, server_timestamp, ip_address, user_agent, page_url, payload FROM click_events WHERE client_timestamp IS NOT NULL
