-- Payload keys as typed columns: decimals rounded half up to cents, integers, or null.
SELECT event_id, event_type, payload['sku'] AS product_id, payload['category'] AS category,
       payload['search_query'] AS search_query,
       CASE WHEN regexp_matches(payload['price'], '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
            THEN try_cast(trim(payload['price']) AS DECIMAL(18, 2)) END AS price,
       CASE WHEN regexp_matches(payload['quantity'], '^\s*[+-]?[0-9]+\s*$')
            THEN try_cast(trim(payload['quantity']) AS INTEGER) END AS quantity,
       CASE WHEN regexp_matches(payload['cart_value'], '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
            THEN try_cast(trim(payload['cart_value']) AS DECIMAL(18, 2)) END AS cart_value
FROM click_events
