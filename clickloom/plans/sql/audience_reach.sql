-- Distinct human users per country over the one, three and seven days that end with each day.
WITH e AS (
  SELECT user_id, session_id, event_type, (make_timestamp(client_timestamp * 1000))::DATE AS event_date,
         CASE WHEN contains(user_agent, 'iPad') THEN 'tablet'
              WHEN contains(user_agent, 'Mobile') OR contains(user_agent, 'iPhone') OR contains(user_agent, 'Android') THEN 'mobile'
              WHEN contains(user_agent, 'Windows') OR contains(user_agent, 'Macintosh') OR contains(user_agent, 'X11') THEN 'desktop'
              ELSE 'Other' END AS device,
         CASE WHEN regexp_matches(ip_address, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
              AND try_cast(split_part(ip_address, '.', 1) AS INTEGER) BETWEEN 0 AND 255
              AND try_cast(split_part(ip_address, '.', 2) AS INTEGER) BETWEEN 0 AND 255
              AND try_cast(split_part(ip_address, '.', 3) AS INTEGER) BETWEEN 0 AND 255
              AND try_cast(split_part(ip_address, '.', 4) AS INTEGER) BETWEEN 0 AND 255
         THEN split_part(ip_address, '.', 1)::BIGINT * 16777216 + split_part(ip_address, '.', 2)::BIGINT * 65536
              + split_part(ip_address, '.', 3)::BIGINT * 256 + split_part(ip_address, '.', 4)::BIGINT END AS n
  FROM click_events
  WHERE client_timestamp IS NOT NULL
    AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                     OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                     OR contains(lower(user_agent), 'headless'), false)
), v AS (
  SELECT DISTINCT event_date, coalesce(country_code, 'Unknown') AS country_code, user_id
  FROM e LEFT JOIN geo_ranges g ON n BETWEEN ip_start AND ip_end
), m AS (SELECT max(event_date) AS last FROM v), d AS (SELECT unnest([1, 3, 7]) AS days)
SELECT p.day::DATE AS period_end, days, country_code, count(DISTINCT user_id) AS users
FROM v, d, m, LATERAL (SELECT unnest(generate_series(event_date, least(event_date + days - 1, last), INTERVAL 1 DAY)) AS day) p
GROUP BY 1, 2, 3
