-- Users with orders, graded in fifths; double-submitted and bot checkouts are no orders.
WITH c AS (
  SELECT DISTINCT ON (event_id) event_id, session_id, user_id, client_timestamp, user_agent, payload['cart_value'] AS cart_value
  FROM click_events
  WHERE event_type = 'checkout' AND session_id IS NOT NULL AND client_timestamp IS NOT NULL
), l AS (
  SELECT *, lag(cart_value) OVER w AS prev_value, lag(client_timestamp) OVER w AS prev_ts
  FROM c WINDOW w AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
), u AS (
  SELECT user_id, max(client_timestamp) AS t, count(*) AS orders,
         sum(CASE WHEN regexp_matches(cart_value, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                  THEN try_cast(trim(cart_value) AS DECIMAL(18, 2)) END)::DECIMAL(28, 2) AS revenue
  FROM l
  WHERE NOT coalesce(cart_value = prev_value AND client_timestamp - prev_ts <= 10000, false) AND user_id != ''
    AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                     OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                     OR contains(lower(user_agent), 'headless'), false)
  GROUP BY 1
)
SELECT user_id, make_timestamp(t * 1000) AS last_order_at, orders, revenue,
       (1 + 5 * (rank() OVER (ORDER BY t) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM u
