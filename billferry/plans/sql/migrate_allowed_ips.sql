-- Users with their newest allowed address and the number of others.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), allowed AS (
    SELECT * FROM service_logins WHERE ip_text != ''
)
SELECT login, uid, passwd AS password,
    (SELECT ip_text FROM allowed a WHERE a.uid = k.uid ORDER BY login_id DESC LIMIT 1) AS ip,
    greatest((SELECT count(DISTINCT ip_text) FROM allowed a WHERE a.uid = k.uid) - 1, 0) AS ips_lost,
    tariff_code, credit, balance
FROM kept k
