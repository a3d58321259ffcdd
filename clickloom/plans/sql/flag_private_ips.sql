-- Private (10/8, 172.16/12, 192.168/16) and loopback (127/8) flags of valid IPv4 addresses.
WITH e AS (SELECT event_id, ip_address, CASE WHEN regexp_matches(ip_address, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
            AND try_cast(split_part(ip_address, '.', 1) AS INTEGER) BETWEEN 0 AND 255
            AND try_cast(split_part(ip_address, '.', 2) AS INTEGER) BETWEEN 0 AND 255
            AND try_cast(split_part(ip_address, '.', 3) AS INTEGER) BETWEEN 0 AND 255
            AND try_cast(split_part(ip_address, '.', 4) AS INTEGER) BETWEEN 0 AND 255
       THEN split_part(ip_address, '.', 1)::BIGINT * 16777216 + split_part(ip_address, '.', 2)::BIGINT * 65536
            + split_part(ip_address, '.', 3)::BIGINT * 256 + split_part(ip_address, '.', 4)::BIGINT END AS n FROM click_events)
SELECT event_id, ip_address,
       CASE WHEN n IS NOT NULL THEN (n BETWEEN 167772160 AND 184549375) OR (n BETWEEN 2886729728 AND 2887778303)
                                    OR (n BETWEEN 3232235520 AND 3232301055) END AS is_private,
       CASE WHEN n IS NOT NULL THEN n BETWEEN 2130706432 AND 2147483647 END AS is_loopback
FROM e
