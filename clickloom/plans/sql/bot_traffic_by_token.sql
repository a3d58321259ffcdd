-- Daily bot events per first matching token, with distinct agents, users and sessions.
WITH b AS (
  SELECT DATE '1970-01-01' + CAST(floor(client_timestamp / 86400000) AS INTEGER) AS event_date,
         CASE WHEN contains(lower(user_agent), 'bot') THEN 'bot'
              WHEN contains(lower(user_agent), 'crawler') THEN 'crawler'
              WHEN contains(lower(user_agent), 'spider') THEN 'spider'
              WHEN contains(lower(user_agent), 'scrape') THEN 'scrape'
              ELSE 'headless' END AS matched_token,
         user_id, session_id, user_agent
  FROM click_events
  WHERE client_timestamp IS NOT NULL
    AND coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                 OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                 OR contains(lower(user_agent), 'headless'), false)
)
SELECT event_date, matched_token, count(*)::BIGINT AS events, count(DISTINCT user_agent)::BIGINT AS agents,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT session_id)::BIGINT AS sessions
FROM b GROUP BY 1, 2
