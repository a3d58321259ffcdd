-- Pairs of products that share a session's cart, the ten most frequent of each product.
WITH b AS (
  SELECT DISTINCT user_id, session_id, payload['sku'] AS sku FROM click_events
  WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND payload['sku'] IS NOT NULL
    AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                     OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                     OR contains(lower(user_agent), 'headless'), false)
), p AS (
  SELECT x.sku AS product_id, y.sku AS other_product_id, count(*) AS sessions_together
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.session_id = y.session_id AND x.sku != y.sku GROUP BY 1, 2
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY sessions_together DESC, other_product_id))::INTEGER AS rank,
       other_product_id, sessions_together
FROM p QUALIFY rank <= 10
