-- Users with an undeleted bill, each with its oldest bill, link and service.
WITH bill AS (
    SELECT * FROM bills WHERE is_deleted = 0
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY bill_id) = 1
), link AS (
    SELECT * FROM tariff_links WHERE is_deleted = 0
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY link_id) = 1
), service AS (
    SELECT * FROM service_logins WHERE archived = 0
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY login_id) = 1
), owners AS (
    SELECT *, coalesce((SELECT min(group_code) FROM group_links g WHERE g.uid = s.uid), 0) AS gid
    FROM subscribers s WHERE uid IN (SELECT uid FROM bill)
), kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM owners)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid) = 1
)
SELECT k.login, uid, k.passwd AS password, deposit AS balance, if(is_blocked != 0, 1, 0) AS disabled,
    coalesce(make_timestamp(nullif(period_start, 0) * 1000000)::DATE::VARCHAR, '0000-00-00') AS activate,
    coalesce(make_timestamp(nullif(period_end, 0) * 1000000)::DATE::VARCHAR, '0000-00-00') AS expire,
    coalesce(l.tariff_code, 0) AS tariff_code, if(t.is_deleted != 1, t.title, NULL) AS tariff_name,
    gid AS group_code, g.title AS group_name,
    nullif(((ip >> 24) & 255) || '.' || ((ip >> 16) & 255) || '.' || ((ip >> 8) & 255) || '.' || (ip & 255), '0.0.0.0')
        AS ip,
    s.title AS street
FROM kept k JOIN bill USING (uid) LEFT JOIN link l USING (uid) LEFT JOIN service USING (uid)
LEFT JOIN houses h ON h.house_id = k.house_id
LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = coalesce(l.tariff_code, 0)
LEFT JOIN dictionaries g ON g.kind = 'group' AND g.code = gid
LEFT JOIN dictionaries s ON s.kind = 'street' AND s.code = street_code
