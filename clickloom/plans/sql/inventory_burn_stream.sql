-- Cart adds and carted units per sku and minute.
SELECT payload['sku'] AS product_id,
       make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000) * 1000) AS window_start,
       make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000 + 60000) * 1000) AS window_end,
       count(*)::BIGINT AS cart_adds,
       coalesce(sum(CASE WHEN regexp_matches(payload['quantity'], '^\s*[+-]?[0-9]+\s*$')
                         THEN try_cast(trim(payload['quantity']) AS INTEGER) END), 0)::BIGINT AS units_carted
FROM click_events
WHERE client_timestamp IS NOT NULL AND event_type = 'add_to_cart' AND payload['sku'] IS NOT NULL AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                   OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                   OR contains(lower(user_agent), 'headless'), false)
GROUP BY 1, 2, 3
