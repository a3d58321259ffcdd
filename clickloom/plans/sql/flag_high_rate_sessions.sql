-- (user, session, minute) with more than 30 events.
SELECT user_id, session_id,
       make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000) * 1000) AS window_start,
       make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000 + 60000) * 1000) AS window_end,
       count(*)::BIGINT AS event_count
FROM click_events WHERE session_id IS NOT NULL AND client_timestamp IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 30
