-- Subscribers with the money of the company that pays for them.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), service AS (
    SELECT * FROM service_logins
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY login_id) = 1
)
SELECT k.login, k.uid, k.passwd AS password, c.uid IS NOT NULL AS has_company, deposit,
    CASE WHEN k.company_id = 0 THEN k.credit WHEN k.credit = 0 THEN c.credit ELSE k.credit END AS credit,
    s.tariff_code, mac,
    ((ip >> 24) & 255) || '.' || ((ip >> 16) & 255) || '.' || ((ip >> 8) & 255) || '.' || (ip & 255) AS ip
FROM kept k
LEFT JOIN subscribers c ON c.uid = k.company_id
LEFT JOIN bills b ON b.bill_id = if(c.uid IS NULL, k.bill_id, c.bill_id)
LEFT JOIN service s ON s.uid = k.uid
