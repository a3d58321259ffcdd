-- Cached sessions compared with the features of the events that had arrived by 2026-03-09.
WITH e AS (
  SELECT session_id, user_id, event_id, event_type, client_timestamp AS t,
         payload['category'] AS cat, payload['search_query'] AS q
  FROM click_events WHERE session_id IS NOT NULL AND client_timestamp IS NOT NULL
    AND server_timestamp < 1773014400000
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
), x AS (
  SELECT f.*, affinity_category, 1773014400000 - last_activity_timestamp < 7200000 AS live FROM f LEFT JOIN aff USING (session_id)
), c AS (SELECT substr(cache_key, 9) AS session_id, fields FROM session_cache WHERE starts_with(cache_key, 'session:')),
j AS (
  SELECT coalesce(c.session_id, x.session_id) AS session_id, c.session_id IS NOT NULL AS cached, x.session_id IS NOT NULL AS known, live,
    list_filter([
      CASE WHEN fields['affinity_category'] IS DISTINCT FROM affinity_category THEN 'affinity_category' END,
      CASE WHEN try_cast(regexp_extract(fields['event_count'], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS DISTINCT FROM event_count THEN 'event_count' END,
      CASE WHEN coalesce(lower(fields['is_purchased']) = 'true', false) != is_purchased THEN 'is_purchased' END,
      CASE WHEN try_cast(regexp_extract(fields['last_activity_timestamp'], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
                IS DISTINCT FROM last_activity_timestamp THEN 'last_activity_timestamp' END,
      CASE WHEN fields['user_id'] IS DISTINCT FROM user_id THEN 'user_id' END
    ], lambda n: n IS NOT NULL) AS differs
  FROM c FULL JOIN x ON c.session_id = x.session_id
), s AS (
  SELECT *, CASE WHEN NOT cached THEN 'missing' WHEN NOT known THEN 'orphan' WHEN NOT live THEN 'expired'
                 WHEN len(differs) > 0 THEN 'wrong' ELSE 'correct' END AS status
  FROM j WHERE cached OR live
)
SELECT session_id, status, CASE WHEN status = 'wrong' THEN differs ELSE [] END AS wrong_fields FROM s
