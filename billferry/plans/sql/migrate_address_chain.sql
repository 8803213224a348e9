-- Clients with what their house, newest service and main bill lead to.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), service AS (
    SELECT * FROM service_logins
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY login_id DESC) = 1
)
SELECT k.login, k.uid, k.passwd AS password, c.title AS city, s.title AS street, building, k.flat,
    mac, ip_text AS ip, v.tariff_code, t.cost_month AS month_fee, deposit AS balance
FROM kept k LEFT JOIN houses USING (house_id) LEFT JOIN bills USING (bill_id) LEFT JOIN service v ON v.uid = k.uid
LEFT JOIN dictionaries s ON s.kind = 'street' AND s.code = street_code
LEFT JOIN dictionaries c ON c.kind = 'city' AND c.code = s.ref_code
LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = v.tariff_code
