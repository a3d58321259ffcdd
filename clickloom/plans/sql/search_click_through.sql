-- Searches per term, and how many were followed by a product view or a cart add before the next search.
WITH e AS (
  SELECT DISTINCT ON (event_id) user_id, session_id, event_id, client_timestamp, event_type,
         payload['sku'] AS sku, payload['search_query'] AS query
  FROM click_events
  WHERE session_id IS NOT NULL AND client_timestamp IS NOT NULL
    AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                     OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                     OR contains(lower(user_agent), 'headless'), false)
), n AS (
  SELECT *, count(CASE WHEN event_type = 'search' THEN 1 END) OVER (PARTITION BY user_id, session_id ORDER BY client_timestamp, event_id) AS span
  FROM e
), s AS (
  SELECT max(CASE WHEN event_type = 'search' THEN trim(regexp_replace(lower(query), '\s+', ' ', 'g')) END) AS search_term,
         bool_or(event_type = 'page_view' AND sku IS NOT NULL) AS viewed, bool_or(event_type = 'add_to_cart') AS carted
  FROM n WHERE span > 0 GROUP BY user_id, session_id, span
)
SELECT search_term, count(*) AS searches, count(CASE WHEN viewed THEN 1 END) AS searches_viewed,
       count(CASE WHEN carted THEN 1 END) AS searches_carted,
       count(CASE WHEN viewed THEN 1 END) / count(*) AS click_through_rate
FROM s WHERE search_term != '' GROUP BY 1
