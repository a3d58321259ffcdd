-- Products in stock that were most often carted together with what each user carted.
WITH b AS (
  SELECT DISTINCT user_id, session_id, payload['sku'] AS sku FROM click_events
  WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND payload['sku'] IS NOT NULL
    AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                     OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                     OR contains(lower(user_agent), 'headless'), false)
), p AS (
  SELECT x.sku AS product_id, y.sku AS other, count(*) AS together
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.session_id = y.session_id AND x.sku != y.sku GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other) <= 10
), o AS (SELECT DISTINCT user_id, sku FROM b WHERE user_id != ''),
s AS (
  SELECT user_id, other AS product_id, sum(together)::BIGINT AS score FROM o JOIN p ON sku = p.product_id
  WHERE other IN (SELECT product_id FROM product_catalog WHERE units_in_stock > 0) AND (user_id, other) NOT IN (SELECT (user_id, sku) FROM o)
  GROUP BY 1, 2
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id))::INTEGER AS rank, product_id, score
FROM s QUALIFY rank <= 10
