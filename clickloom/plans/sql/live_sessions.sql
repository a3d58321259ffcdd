-- Cache entries idle under two hours at 2026-03-09T00:00:00Z (1773014400000 ms).
WITH c AS (
  SELECT substr(cache_key, 9) AS session_id, fields,
         CASE WHEN regexp_matches(fields['last_activity_timestamp'], '^[+-]?[0-9]+$')
              THEN try_cast(fields['last_activity_timestamp'] AS BIGINT) END AS last_ts
  FROM session_cache WHERE starts_with(cache_key, 'session:')
)
SELECT session_id, coalesce(fields['user_id'], 'unknown') AS user_id,
       coalesce(CASE WHEN regexp_matches(fields['event_count'], '^[+-]?[0-9]+$')
                     THEN try_cast(fields['event_count'] AS INTEGER) END, 0) AS event_count,
       coalesce(lower(fields['is_purchased']) = 'true', false) AS is_purchased,
       last_ts AS last_activity_timestamp, fields['affinity_category'] AS affinity_category
FROM c WHERE 1773014400000 - last_ts < 7200000
