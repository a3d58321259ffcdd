-- Session features over the session's events at or before each request, while idle under two hours.
WITH r AS (
  SELECT request_id, session_id, epoch_us(requested_at) AS rt FROM lookup_requests WHERE session_id IS NOT NULL
), e AS (
  SELECT session_id, user_id, event_id, event_type, client_timestamp AS t,
         payload['category'] AS cat, payload['search_query'] AS q
  FROM click_events WHERE session_id IS NOT NULL AND client_timestamp IS NOT NULL
), j AS (
  SELECT r.request_id, r.session_id, r.rt, e.user_id, e.event_id, e.event_type, e.t, e.cat, e.q
  FROM r JOIN e ON e.session_id = r.session_id AND e.t * 1000 <= r.rt
), aff AS (
  SELECT request_id, first(cat ORDER BY n DESC, cat) AS affinity_category
  FROM (SELECT request_id, cat, count(*) AS n FROM j WHERE cat IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), f AS (
  SELECT request_id, any_value(session_id) AS session_id, any_value(rt) AS rt,
         first(user_id ORDER BY t DESC, event_id DESC) AS user_id,
         count(*)::INTEGER AS event_count,
         coalesce(bool_or(event_type = 'checkout'), false) AS is_purchased,
         max(t) AS last_activity_timestamp,
         first(q ORDER BY t DESC, event_id DESC) FILTER (WHERE event_type = 'search') AS last_search,
         first(event_type ORDER BY t DESC, event_id DESC) FILTER (WHERE event_type IN ('add_to_cart', 'checkout')) AS cart
  FROM j GROUP BY 1
)
SELECT f.request_id, session_id, user_id, event_count, is_purchased, last_activity_timestamp, affinity_category,
       last_search,
       CASE cart WHEN 'checkout' THEN 'checked_out' WHEN 'add_to_cart' THEN 'active' ELSE 'empty' END AS cart_status
FROM f LEFT JOIN aff USING (request_id)
WHERE rt - last_activity_timestamp * 1000 < 7200000000
