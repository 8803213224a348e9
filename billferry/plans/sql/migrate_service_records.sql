-- One record per live service, with colliding logins numbered.
WITH bill AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY bill_id) = 1
), services AS (
    SELECT login_id, uid, v.tariff_code,
        regexp_replace(if(acct_type = 1, v.login, lower(left(s.login, 20))), '[ \t\n\v\f\r]', '', 'g') AS name,
        if(acct_type = 1, v.passwd, coalesce(s.passwd, 'xxxx')) AS password,
        CASE WHEN octet_length(ip_bytes) = 16 THEN ('0x' || right(hex(ip_bytes), 8))::BIGINT END AS a,
        CASE WHEN octet_length(mask_bytes) = 16 THEN ('0x' || right(hex(mask_bytes), 8))::BIGINT END AS m,
        row_number() OVER (PARTITION BY name ORDER BY uid, login_id) AS n
    FROM service_logins v JOIN subscribers s USING (uid)
    WHERE archived = 0
)
SELECT login_id, uid, if(n = 1, name, name || '__' || n) AS record_key, name AS login, password,
    deposit AS balance, agreement, coalesce(signed_on, '0000-00-00') AS registered,
    ((a >> 24) & 255) || '.' || ((a >> 16) & 255) || '.' || ((a >> 8) & 255) || '.' || (a & 255) AS ip,
    ((m >> 24) & 255) || '.' || ((m >> 16) & 255) || '.' || ((m >> 8) & 255) || '.' || (m & 255) AS netmask,
    left(title, 60) AS tariff_name
FROM services LEFT JOIN bill USING (uid)
LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = tariff_code
WHERE name NOT IN ('', '0')
