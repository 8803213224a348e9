-- Each address against every pool, keeping the most specific.
WITH sectors AS (
    SELECT device_id, sector,
        CASE WHEN regexp_full_match(subnet, '\d{1,3}(\.\d{1,3}){3}') THEN string_split(subnet, '.')::BIGINT[] END AS s,
        CASE WHEN regexp_full_match(netmask, '\d{1,3}(\.\d{1,3}){3}') THEN string_split(netmask, '.')::BIGINT[] END AS m,
        CASE WHEN list_max(s) <= 255 THEN ((s[1] * 256 + s[2]) * 256 + s[3]) * 256 + s[4] END AS base,
        CASE WHEN list_max(m) <= 255 THEN ((m[1] * 256 + m[2]) * 256 + m[3]) * 256 + m[4] END AS mask
    FROM devices WHERE sector IS NOT NULL
), pools AS (
    SELECT * FROM sectors JOIN range(33) lengths(n) ON mask = 4294967296 - (1::BIGINT << (32 - n))
)
SELECT login_id, ((v.ip >> 24) & 255) || '.' || ((v.ip >> 16) & 255) || '.' || ((v.ip >> 8) & 255) || '.' || (v.ip & 255) AS ip,
    p.device_id AS pool_id, sector AS pool_name, n AS prefix_length, count(n) OVER (PARTITION BY login_id) AS pools
FROM service_logins v LEFT JOIN pools p ON (v.ip & mask) = (base & mask)
WHERE v.ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY login_id ORDER BY n DESC, p.device_id) = 1
