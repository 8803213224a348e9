-- Each service's MAC address in colon form.
WITH macs AS (
    SELECT login_id, mac AS typed,
        CASE
            WHEN coalesce(mac, '') IN ('', '0') THEN '00:00:00:00:00:00'
            WHEN regexp_matches(mac, '([0-9a-fA-F]{4}\.){2}[0-9a-fA-F]{4}') THEN array_to_string(
                regexp_extract_all(regexp_extract(mac, '([0-9a-fA-F]{4}\.){2}[0-9a-fA-F]{4}'), '[^.]{2}'), ':')
            WHEN regexp_full_match(mac, '[0-9a-fA-F]{10}') THEN '00:' || array_to_string(regexp_extract_all(mac, '..'), ':')
            WHEN regexp_matches(mac, '[0-9a-fA-F]{12}')
                THEN array_to_string(regexp_extract_all(regexp_extract(mac, '[0-9a-fA-F]{12}'), '..'), ':')
            ELSE replace(replace(mac, '.', ':'), '-', ':')
        END AS result
    FROM service_logins
)
SELECT login_id, result AS mac,
    CASE WHEN NOT regexp_full_match(result, '([0-9a-fA-F]{2}:){5}[0-9a-fA-F]{2}') THEN 'unparsed'
        WHEN result = typed THEN 'ok' ELSE 'changed' END AS status
FROM macs
