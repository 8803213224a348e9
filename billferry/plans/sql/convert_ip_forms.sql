-- Each service's address and netmask from each of its stored forms.
WITH texts AS (
    SELECT login_id, string_split(nullif(regexp_extract(ip_text, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}'), ''), '.')::BIGINT[] AS o,
        TRY_CAST(regexp_extract(ip_text, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?:/(\d+))?', 1) AS INT) AS bits
    FROM service_logins WHERE ip_text IS NOT NULL
), forms AS (
    SELECT login_id, 'number' AS form, ip & 4294967295 AS a, NULL::BIGINT AS m FROM service_logins WHERE ip IS NOT NULL
    UNION ALL
    SELECT login_id, 'bytes', CASE WHEN octet_length(ip_bytes) = 16 THEN ('0x' || right(hex(ip_bytes), 8))::BIGINT END,
        CASE WHEN octet_length(mask_bytes) = 16 THEN ('0x' || right(hex(mask_bytes), 8))::BIGINT END
    FROM service_logins WHERE ip_bytes IS NOT NULL
    UNION ALL
    SELECT login_id, 'text', CASE WHEN list_max(o) <= 255 THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END,
        CASE WHEN list_max(o) <= 255 AND bits <= 32 THEN 4294967296 - (1::BIGINT << (32 - bits)) END
    FROM texts
)
SELECT login_id, form,
    ((a >> 24) & 255) || '.' || ((a >> 16) & 255) || '.' || ((a >> 8) & 255) || '.' || (a & 255) AS ip, a AS ip_number,
    ((m >> 24) & 255) || '.' || ((m >> 16) & 255) || '.' || ((m >> 8) & 255) || '.' || (m & 255) AS netmask
FROM forms
