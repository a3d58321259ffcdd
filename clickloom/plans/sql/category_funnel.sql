-- Per category: sessions that viewed it, then carted from it at or after the view, then checked out after that.
WITH e AS (
  SELECT c.session_id, coalesce(c.payload['category'], p.category_id) AS category_id,
         c.event_type, c.client_timestamp AS t
  FROM click_events c LEFT JOIN product_catalog p ON p.product_id = c.payload['sku']
  WHERE c.client_timestamp IS NOT NULL AND c.session_id IS NOT NULL
    AND NOT coalesce(contains(lower(c.user_agent), 'bot') OR contains(lower(c.user_agent), 'crawler')
                     OR contains(lower(c.user_agent), 'spider') OR contains(lower(c.user_agent), 'scrape')
                     OR contains(lower(c.user_agent), 'headless'), false)
), v AS (
  SELECT session_id, category_id, min(t) AS v FROM e
  WHERE event_type = 'page_view' AND category_id IS NOT NULL GROUP BY 1, 2
), a AS (
  SELECT v.session_id, v.category_id, v.v,
         (SELECT min(e.t) FROM e WHERE e.session_id = v.session_id AND e.category_id = v.category_id
            AND e.event_type = 'add_to_cart' AND e.t >= v.v) AS a
  FROM v
), k AS (
  SELECT a.*, (SELECT min(e.t) FROM e WHERE e.session_id = a.session_id
                 AND e.event_type = 'checkout' AND e.t >= a.a) AS k
  FROM a
)
SELECT category_id, count(*)::BIGINT AS sessions_viewed, count(a)::BIGINT AS sessions_added,
       count(k)::BIGINT AS sessions_checked_out
FROM k GROUP BY 1
