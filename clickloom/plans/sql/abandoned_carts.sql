-- Cart adds after the last checkout of sessions that were idle for over 30 minutes.
WITH e AS (
  SELECT DISTINCT ON (event_id) user_id, session_id, event_id, client_timestamp, event_type, payload['sku'] AS sku,
         CASE WHEN regexp_matches(payload['quantity'], '^\s*[+-]?[0-9]+\s*$') THEN try_cast(trim(payload['quantity']) AS BIGINT) END AS quantity,
         CASE WHEN regexp_matches(payload['price'], '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN try_cast(trim(payload['price']) AS DECIMAL(18, 2)) END AS price
  FROM click_events
  WHERE session_id IS NOT NULL AND client_timestamp IS NOT NULL
    AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                     OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                     OR contains(lower(user_agent), 'headless'), false)
), o AS (
  SELECT *, count(CASE WHEN event_type = 'checkout' THEN 1 END) OVER w AS before
  FROM e WINDOW w AS (PARTITION BY user_id, session_id ORDER BY client_timestamp, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), s AS (
  SELECT user_id, session_id, count(CASE WHEN event_type = 'checkout' THEN 1 END) AS before, max(client_timestamp) AS idle
  FROM e GROUP BY 1, 2 HAVING epoch_ms(TIMESTAMP '2026-03-09 00:00:00') - max(client_timestamp) > 1800000
)
SELECT user_id, session_id, sku AS product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
       make_timestamp(max(client_timestamp) * 1000) AS last_carted_at, make_timestamp(idle * 1000) AS idle_since
FROM o JOIN s USING (user_id, session_id, before)
WHERE event_type = 'add_to_cart' AND sku IS NOT NULL
GROUP BY user_id, session_id, sku, idle
