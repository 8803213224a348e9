-- Users with any bill, each with its newest bill and link.
WITH bill AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY bill_id DESC) = 1
), link AS (
    SELECT * FROM tariff_links WHERE is_deleted = 0
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY link_id DESC) = 1
), owners AS (
    SELECT * FROM subscribers WHERE uid IN (SELECT uid FROM bill)
), kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM owners)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
)
SELECT login, uid, passwd AS password, b.bill_id, deposit AS balance, b.credit,
    coalesce(make_timestamp(period_start * 1000000)::DATE::VARCHAR, '0000-00-00') AS activate,
    coalesce(make_timestamp(period_end * 1000000)::DATE::VARCHAR, '0000-00-00') AS expire,
    coalesce(l.tariff_code, 0) AS tariff_code,
    coalesce((SELECT max(group_code) FROM group_links g WHERE g.uid = k.uid), 0) AS group_code,
    coalesce(blocked, 0) AS disabled, address AS street
FROM kept k JOIN bill b USING (uid) LEFT JOIN link l USING (uid)
