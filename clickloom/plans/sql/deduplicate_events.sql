-- One row per event id (copies are identical).
SELECT DISTINCT ON (event_id) event_id, user_id, session_id, event_type, client_timestamp, server_timestamp,
       ip_address, user_agent, page_url, payload
FROM click_events
