-- Computers and modems as the target's Internet services.
WITH services AS (
    SELECT 'computer' AS source, login_id AS source_id, v.uid, ip_text AS ip, mac AS cid, port_name,
        if(s.uid IS NULL, NULL, coalesce(ref_code, 111)) AS plan, NULL::VARCHAR AS comments
    FROM service_logins v LEFT JOIN subscribers s ON s.uid = v.uid
    LEFT JOIN dictionaries p ON p.kind = 'target_plan' AND p.code = s.tariff_code
    UNION ALL
    SELECT 'modem', device_id, 2, ip, mac, NULL, 1, device_name || model FROM devices WHERE ip LIKE '172.17.%'
), split AS (
    SELECT *, CASE WHEN regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}') THEN string_split(ip, '.')::BIGINT[] END AS o
    FROM services
)
SELECT * EXCLUDE (o)
    REPLACE (CASE WHEN list_max(o) <= 255 THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END AS ip)
FROM split
