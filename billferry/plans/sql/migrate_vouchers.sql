-- Vouchers with the code of the tariff that they name.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
)
SELECT login, uid, passwd AS password, tariff_name,
    (SELECT max(code) FROM dictionaries WHERE kind = 'tariff' AND title = tariff_name) AS tariff_code,
    (SELECT max(code) FROM dictionaries WHERE kind = 'tariff' AND lower(title) = lower(tariff_name))
        AS tariff_code_nocase
FROM kept
