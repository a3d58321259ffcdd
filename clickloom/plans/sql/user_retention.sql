-- Distinct users of each first day who were seen again on each later day.
WITH d AS (
  SELECT DISTINCT user_id, (make_timestamp(client_timestamp * 1000))::DATE AS day FROM click_events
  WHERE client_timestamp IS NOT NULL AND user_id != ''
    AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                     OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'scrape')
                     OR contains(lower(user_agent), 'headless'), false)
), f AS (SELECT user_id, min(day) AS first_date FROM d GROUP BY 1),
c AS (SELECT first_date, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT first_date, (day - first_date)::INTEGER AS days_later, count(*) AS users, cohort_users,
       count(*)::DOUBLE / cohort_users AS retention
FROM d JOIN f USING (user_id) JOIN c USING (first_date) GROUP BY first_date, days_later, cohort_users
