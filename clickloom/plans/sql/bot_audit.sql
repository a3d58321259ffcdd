-- Bot rows with the first matching agent token.
SELECT event_id, user_id, session_id, event_type, client_timestamp, server_timestamp, ip_address, user_agent,
       page_url, payload,
       CASE WHEN contains(lower(user_agent), 'bot') THEN 'bot'
            WHEN contains(lower(user_agent), 'crawler') THEN 'crawler'
            WHEN contains(lower(user_agent), 'spider') THEN 'spider'
            WHEN contains(lower(user_agent), 'scrape') THEN 'scrape'
            ELSE 'headless' END AS matched_token
FROM click_events
WHERE NOT (NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                   OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                   OR contains(lower(user_agent), 'headless'), false))
