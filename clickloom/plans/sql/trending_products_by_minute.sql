-- For every minute with a counted row, the top three products over the hour ending with that minute.
WITH pm AS (
  SELECT payload['sku'] AS product_id, floor(client_timestamp / 60000)::BIGINT AS minute,
         sum(CASE event_type WHEN 'page_view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'checkout' THEN 5 ELSE 0 END) AS score
  FROM click_events
  WHERE payload['sku'] IS NOT NULL AND client_timestamp IS NOT NULL AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                   OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                   OR contains(lower(user_agent), 'headless'), false)
  GROUP BY 1, 2
), act AS (SELECT DISTINCT minute FROM pm),
h AS (
  SELECT a.minute AS as_of_minute, pm.product_id, sum(pm.score)::DOUBLE AS score
  FROM act a JOIN pm ON pm.minute BETWEEN a.minute - 59 AND a.minute GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY as_of_minute ORDER BY score DESC, product_id) AS rnk FROM h WHERE score > 0
)
SELECT make_timestamp((as_of_minute + 1) * 60000 * 1000) AS as_of, rnk::INTEGER AS rank, r.product_id, score,
       p.category_id AS category
FROM r LEFT JOIN product_catalog p ON p.product_id = r.product_id WHERE rnk <= 3
