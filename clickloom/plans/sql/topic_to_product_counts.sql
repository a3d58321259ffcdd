-- Per-minute human product counts from decoded topic messages (wrong JSON types read as null).
WITH j AS (
  SELECT CASE WHEN json_valid(decode(message_value)) AND json_type(decode(message_value)::JSON) = 'OBJECT'
              THEN decode(message_value)::JSON END AS doc
  FROM topic_records
), e AS (
  SELECT CASE WHEN json_type(doc, '$.user_agent') = 'VARCHAR' THEN doc ->> '$.user_agent' END AS user_agent,
         CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN doc ->> '$.event_type' END AS event_type,
         CASE WHEN json_type(doc, '$.client_timestamp') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(doc ->> '$.client_timestamp' AS BIGINT) END AS client_timestamp,
         CASE WHEN json_type(doc, '$.payload') = 'OBJECT' AND json_type(doc, '$.payload.sku') <> 'NULL'
              THEN doc ->> '$.payload.sku' END AS sku
  FROM j
)
SELECT sku AS product_id,
       make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000) * 1000) AS window_start,
       make_timestamp((client_timestamp - ((client_timestamp % 60000) + 60000) % 60000 + 60000) * 1000) AS window_end,
       count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views_count,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS adds_to_cart_count,
       count(*) FILTER (WHERE event_type = 'checkout')::BIGINT AS purchases_count
FROM e
WHERE client_timestamp IS NOT NULL
  AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                   OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                   OR contains(lower(user_agent), 'headless'), false)
GROUP BY 1, 2, 3
