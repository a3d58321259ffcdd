-- Conversion per category over 1-hour windows starting at every multiple of 5 minutes.
WITH e AS (
  SELECT coalesce(c.payload['category'], p.category_id) AS category_id,
         c.client_timestamp - ((c.client_timestamp % 300000) + 300000) % 300000 AS slot,
         c.event_type
  FROM click_events c LEFT JOIN product_catalog p ON p.product_id = c.payload['sku']
  WHERE c.client_timestamp IS NOT NULL
    AND NOT coalesce(contains(lower(c.user_agent), 'bot') OR contains(lower(c.user_agent), 'crawler')
                     OR contains(lower(c.user_agent), 'spider') OR contains(lower(c.user_agent), 'scrape')
                     OR contains(lower(c.user_agent), 'headless'), false)
), w AS (
  SELECT category_id, slot - k * 300000 AS s, event_type
  FROM e, range(0, 12) r(k)
)
SELECT category_id,
       make_timestamp(s * 1000) AS window_start,
       make_timestamp((s + 3600000) * 1000) AS window_end,
       count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views_count,
       count(*) FILTER (WHERE event_type = 'checkout')::BIGINT AS purchases_count,
       CASE WHEN count(*) FILTER (WHERE event_type = 'page_view') > 0
            THEN (count(*) FILTER (WHERE event_type = 'checkout'))::DOUBLE
                 / (count(*) FILTER (WHERE event_type = 'page_view'))::DOUBLE END AS conversion_rate
FROM w GROUP BY 1, 2, 3
