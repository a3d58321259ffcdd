-- Rows the declared Avro record can hold: required fields and payload present, no null map values.
SELECT event_id, user_id, session_id, event_type, client_timestamp, server_timestamp, ip_address, user_agent, page_url, payload FROM click_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
  AND client_timestamp IS NOT NULL AND server_timestamp IS NOT NULL AND ip_address IS NOT NULL
  AND user_agent IS NOT NULL AND payload IS NOT NULL AND len(list_filter(map_values(payload), lambda x: x IS NULL)) = 0
