-- Human page views and purchases per category (payload, else catalog by exact sku) and UTC hour.
WITH e AS (
  SELECT coalesce(c.payload['category'], p.category_id) AS category_id,
         c.client_timestamp - ((c.client_timestamp % 3600000) + 3600000) % 3600000 AS slot,
         c.event_type
  FROM click_events c LEFT JOIN product_catalog p ON p.product_id = c.payload['sku']
  WHERE c.client_timestamp IS NOT NULL
    AND NOT coalesce(contains(lower(c.user_agent), 'bot') OR contains(lower(c.user_agent), 'crawler')
                     OR contains(lower(c.user_agent), 'spider') OR contains(lower(c.user_agent), 'scrape')
                     OR contains(lower(c.user_agent), 'headless'), false)
)
SELECT category_id,
       make_timestamp(slot * 1000) AS window_start,
       make_timestamp((slot + 3600000) * 1000) AS window_end,
       count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views_count,
       count(*) FILTER (WHERE event_type = 'checkout')::BIGINT AS purchases_count
FROM e GROUP BY 1, 2, 3
