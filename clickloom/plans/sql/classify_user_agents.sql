-- Ordered first-match device, OS and browser rules on the raw agent.
SELECT event_id, user_agent,
       CASE WHEN contains(user_agent, 'iPad') THEN 'tablet'
            WHEN contains(user_agent, 'Mobile') OR contains(user_agent, 'iPhone') OR contains(user_agent, 'Android') THEN 'mobile'
            WHEN contains(user_agent, 'Windows') OR contains(user_agent, 'Macintosh') OR contains(user_agent, 'X11') THEN 'desktop'
            ELSE 'Other' END AS device,
       CASE WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad') OR contains(user_agent, 'iOS') THEN 'iOS'
            WHEN contains(user_agent, 'Android') THEN 'Android'
            WHEN contains(user_agent, 'Windows') THEN 'Windows'
            WHEN contains(user_agent, 'Macintosh') OR contains(user_agent, 'Mac OS X') THEN 'macOS'
            WHEN contains(user_agent, 'Linux') THEN 'Linux'
            ELSE 'Other' END AS os,
       CASE WHEN contains(user_agent, 'Edg/') THEN 'Edge'
            WHEN contains(user_agent, 'Firefox/') THEN 'Firefox'
            WHEN contains(user_agent, 'Chrome/') THEN 'Chrome'
            WHEN contains(user_agent, 'Safari/') THEN 'Safari'
            ELSE 'Other' END AS browser
FROM click_events
