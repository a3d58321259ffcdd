-- Country of each valid IPv4 address from the inclusive range table, else Unknown.
WITH e AS (SELECT event_id, ip_address, CASE WHEN regexp_matches(ip_address, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
            AND try_cast(split_part(ip_address, '.', 1) AS INTEGER) BETWEEN 0 AND 255
            AND try_cast(split_part(ip_address, '.', 2) AS INTEGER) BETWEEN 0 AND 255
            AND try_cast(split_part(ip_address, '.', 3) AS INTEGER) BETWEEN 0 AND 255
            AND try_cast(split_part(ip_address, '.', 4) AS INTEGER) BETWEEN 0 AND 255
       THEN split_part(ip_address, '.', 1)::BIGINT * 16777216 + split_part(ip_address, '.', 2)::BIGINT * 65536
            + split_part(ip_address, '.', 3)::BIGINT * 256 + split_part(ip_address, '.', 4)::BIGINT END AS n FROM click_events)
SELECT e.event_id, e.ip_address, coalesce(g.country_code, 'Unknown') AS country_code
FROM e LEFT JOIN geo_ranges g ON e.n BETWEEN g.ip_start AND g.ip_end
