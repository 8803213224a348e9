-- One static pool per sector.
WITH sectors AS (
    SELECT *,
        CASE WHEN regexp_full_match(subnet, '\d{1,3}(\.\d{1,3}){3}') THEN string_split(subnet, '.')::BIGINT[] END AS s,
        CASE WHEN regexp_full_match(netmask, '\d{1,3}(\.\d{1,3}){3}') THEN string_split(netmask, '.')::BIGINT[] END AS m,
        CASE WHEN regexp_full_match(gateway, '\d{1,3}(\.\d{1,3}){3}') THEN string_split(gateway, '.')::BIGINT[] END AS g
    FROM devices WHERE sector IS NOT NULL
)
SELECT device_id, sector AS pool_name,
    CASE WHEN list_max(s) <= 255 THEN ((s[1] * 256 + s[2]) * 256 + s[3]) * 256 + s[4] END AS ip,
    CASE WHEN list_max(m) <= 255 THEN ((m[1] * 256 + m[2]) * 256 + m[3]) * 256 + m[4] END AS netmask,
    CASE WHEN list_max(g) <= 255 THEN ((g[1] * 256 + g[2]) * 256 + g[3]) * 256 + g[4] END AS gateway,
    dns, vlan, iface || '/' || device_id AS comments, 1 AS is_static, 253 AS counts
FROM sectors
