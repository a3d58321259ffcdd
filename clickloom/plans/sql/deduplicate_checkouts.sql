-- Checkouts not repeating the session's previous checkout value within ten seconds.
WITH c AS (
  SELECT DISTINCT ON (event_id) event_id, session_id, user_id, client_timestamp, payload['cart_value'] AS cart_value
  FROM click_events
  WHERE event_type = 'checkout' AND session_id IS NOT NULL AND client_timestamp IS NOT NULL
), l AS (
  SELECT *, lag(cart_value) OVER w AS prev_value, lag(client_timestamp) OVER w AS prev_ts
  FROM c WINDOW w AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
)
SELECT event_id, session_id, user_id, client_timestamp, cart_value FROM l
WHERE NOT coalesce(cart_value = prev_value AND client_timestamp - prev_ts <= 10000, false)
