-- Cart adds summed per checkout and product, for the checkout that ends their part of the session.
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
), k AS (
  SELECT user_id, session_id, before, event_id, client_timestamp FROM o WHERE event_type = 'checkout'
)
SELECT k.event_id AS order_id, o.sku AS product_id, k.user_id, k.session_id,
       make_timestamp(k.client_timestamp * 1000) AS ordered_at,
       coalesce(sum(o.quantity), 0)::BIGINT AS units, sum(o.price * o.quantity)::DECIMAL(28, 2) AS line_value
FROM o JOIN k USING (user_id, session_id, before)
WHERE o.event_type = 'add_to_cart' AND o.sku IS NOT NULL
GROUP BY ALL
