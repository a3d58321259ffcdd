-- Visits over one row per event id.
WITH e AS (
  SELECT *, client_timestamp AS t FROM (SELECT DISTINCT ON (event_id) * FROM click_events) WHERE client_timestamp IS NOT NULL
), m AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id, session_id ORDER BY t, event_id) <= 1800000
                 THEN 0 ELSE 1 END AS brk
  FROM e
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id, session_id ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM m
), sessions AS (
  SELECT user_id, session_id, make_timestamp(min(t) * 1000) AS session_start_ts,
         ((max(t) - min(t)) // 1000)::INTEGER AS session_duration_sec, count(*)::INTEGER AS event_count,
         coalesce(bool_or(event_type = 'checkout'), false) AS is_purchased,
         coalesce(list(page_url ORDER BY t, event_id) FILTER (WHERE page_url IS NOT NULL), []::VARCHAR[]) AS page_history
  FROM s GROUP BY user_id, session_id, sid
)
SELECT * FROM sessions
