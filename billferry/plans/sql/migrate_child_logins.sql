-- Contracts under their first Internet login.
WITH internet AS (
    SELECT * FROM service_logins WHERE ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY login_id) = 1
), television AS (
    SELECT * FROM service_logins WHERE ip IS NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY login_id) = 1
), attribute AS (
    SELECT * FROM attribute_values
    QUALIFY row_number() OVER (PARTITION BY uid, attr_code ORDER BY line_id DESC) = 1
), contracts AS (
    SELECT uid, i.login, i.passwd, ip, rest_e10::HUGEINT + debit_e10 - credit_e10 AS scaled
    FROM subscribers JOIN internet i USING (uid) LEFT JOIN (SELECT * EXCLUDE (uid) FROM bills) USING (bill_id)
), kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM contracts)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
)
SELECT k.login, uid, if(k.passwd != '0' AND replace(k.passwd, chr(0), '') != '', k.passwd, 'xxxx') AS password,
    ((k.ip >> 24) & 255) || '.' || ((k.ip >> 16) & 255) || '.' || ((k.ip >> 8) & 255) || '.' || (k.ip & 255) AS ip,
    t.login AS iptv_login, t.passwd AS iptv_password,
    (sign(scaled) * ((abs(scaled) + 50000000) // 100000000))::DECIMAL(20, 0) * 0.01 AS balance,
    (SELECT min(next_charge) FROM tariff_links l WHERE l.uid = k.uid AND next_charge > '2025-06-01')::DATE - 30
        AS activate,
    (SELECT field_value FROM attribute a WHERE a.uid = k.uid AND attr_code = 14)
        || (SELECT field_value FROM attribute a WHERE a.uid = k.uid AND attr_code = 13) AS passport
FROM kept k LEFT JOIN television t USING (uid)
WHERE NOT starts_with(k.login, chr(0)) AND NOT regexp_matches(k.login, '\d-\d')
