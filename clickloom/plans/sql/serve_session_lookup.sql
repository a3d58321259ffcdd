-- Cached profile per request with serving defaults (unknown user, zero counts, strict flags).
SELECT r.request_id, r.session_id,
       coalesce(c.fields['user_id'], 'unknown') AS user_id,
       coalesce(CASE WHEN regexp_matches(c.fields['event_count'], '^[+-]?[0-9]+$')
                     THEN try_cast(c.fields['event_count'] AS INTEGER) END, 0) AS event_count,
       coalesce(lower(c.fields['is_purchased']) = 'true', false) AS is_purchased,
       coalesce(CASE WHEN regexp_matches(c.fields['last_activity_timestamp'], '^[+-]?[0-9]+$')
                     THEN try_cast(c.fields['last_activity_timestamp'] AS BIGINT) END, 0)::BIGINT AS last_active
FROM lookup_requests r JOIN session_cache c ON c.cache_key = 'session:' || r.session_id
