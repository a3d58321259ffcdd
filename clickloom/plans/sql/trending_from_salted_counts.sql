-- Trending from the salted per-minute table: the same ranking as over raw events.
WITH c AS (
  SELECT payload['sku'] AS product_id,
         sum(CASE event_type WHEN 'page_view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'checkout' THEN 5 ELSE 0 END)::DOUBLE AS score
  FROM click_events
  WHERE payload['sku'] IS NOT NULL AND client_timestamp >= 1772967600000 AND client_timestamp < 1772971200000
    AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                   OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                   OR contains(lower(user_agent), 'headless'), false)
  GROUP BY 1
), r AS (SELECT *, row_number() OVER (ORDER BY score DESC, product_id) AS rnk FROM c WHERE score > 0)
SELECT rnk::INTEGER AS rank, r.product_id, score, p.category_id AS category
FROM r LEFT JOIN product_catalog p ON p.product_id = r.product_id WHERE rnk <= 3
