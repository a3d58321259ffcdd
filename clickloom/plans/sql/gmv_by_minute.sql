-- Human checkouts per minute with the sum of readable cart values.
SELECT make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000) * 1000) AS window_start,
       make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000 + 60000) * 1000) AS window_end,
       count(*)::BIGINT AS order_count,
       sum(CASE WHEN regexp_matches(payload['cart_value'], '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN try_cast(trim(payload['cart_value']) AS DECIMAL(18, 2)) END)::DECIMAL(28, 2) AS gmv
FROM click_events
WHERE client_timestamp IS NOT NULL AND event_type = 'checkout'
  AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                   OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                   OR contains(lower(user_agent), 'headless'), false)
GROUP BY 1, 2
