-- Features per session id; latest = greatest (client_timestamp, event_id).
WITH e AS (
  SELECT session_id, user_id, event_id, event_type, client_timestamp AS t,
         payload['category'] AS cat, payload['search_query'] AS q
  FROM click_events WHERE session_id IS NOT NULL AND client_timestamp IS NOT NULL
), aff AS (
  SELECT session_id, first(cat ORDER BY n DESC, cat) AS affinity_category
  FROM (SELECT session_id, cat, count(*) AS n FROM e WHERE cat IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), f AS (
  SELECT session_id,
         first(user_id ORDER BY t DESC, event_id DESC) AS user_id,
         count(*)::INTEGER AS event_count,
         coalesce(bool_or(event_type = 'checkout'), false) AS is_purchased,
         max(t) AS last_activity_timestamp,
         first(q ORDER BY t DESC, event_id DESC) FILTER (WHERE event_type = 'search') AS last_search,
         first(event_type ORDER BY t DESC, event_id DESC) FILTER (WHERE event_type IN ('add_to_cart', 'checkout')) AS cart
  FROM e GROUP BY 1
)
SELECT f.session_id, user_id, event_count, is_purchased, last_activity_timestamp, affinity_category, last_search,
       CASE cart WHEN 'checkout' THEN 'checked_out' WHEN 'add_to_cart' THEN 'active' ELSE 'empty' END AS cart_status
FROM f LEFT JOIN aff USING (session_id)
