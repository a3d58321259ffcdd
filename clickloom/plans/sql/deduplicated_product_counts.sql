-- Per-minute product counts over one row per event id.
SELECT payload['sku'] AS product_id,
       make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000) * 1000) AS window_start,
       make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000 + 60000) * 1000) AS window_end,
       count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views_count,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS adds_to_cart_count,
       count(*) FILTER (WHERE event_type = 'checkout')::BIGINT AS purchases_count
FROM (SELECT DISTINCT ON (event_id) * FROM click_events) click_events
WHERE client_timestamp IS NOT NULL
  AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                   OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                   OR contains(lower(user_agent), 'headless'), false)
GROUP BY 1, 2, 3
