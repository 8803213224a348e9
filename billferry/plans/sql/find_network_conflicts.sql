-- The resources that live services of several accounts hold.
WITH live AS (
    SELECT *, lower(translate(mac, ':.-', '')) AS digits FROM service_logins WHERE archived = 0 AND uid IS NOT NULL
), held AS (
    SELECT uid, login_id, 'ip' AS kind,
        ((ip >> 24) & 255) || '.' || ((ip >> 16) & 255) || '.' || ((ip >> 8) & 255) || '.' || (ip & 255) AS resource
    FROM live WHERE ip & 4294967295 != 0
    UNION ALL
    SELECT uid, login_id, 'mac', digits FROM live WHERE regexp_full_match(digits, '[0-9a-f]{12}') AND digits != '000000000000'
    UNION ALL
    SELECT uid, login_id, 'port', device_id || '#' || port_name FROM live WHERE device_id IS NOT NULL AND port_name != ''
)
SELECT kind, resource, count(DISTINCT uid) AS owners, count(*) AS services,
    min(login_id) AS first_login_id, max(login_id) AS last_login_id
FROM held
GROUP BY kind, resource
HAVING owners > 1
