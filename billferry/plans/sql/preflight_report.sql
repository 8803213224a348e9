-- How many subscribers of each origin fail each check.
WITH named AS (
    SELECT *, lower(nullif(nullif(regexp_replace(login, '[ \t\n\v\f\r]', '', 'g'), ''), '0')) AS name FROM subscribers
), verdicts AS (
    SELECT origin,
        name IS NULL AS login_missing,
        count(name) OVER (PARTITION BY name) > 1 AS login_shared,
        coalesce(passwd, '') IN ('', '0') AS password_missing,
        regexp_matches(coalesce(passwd, ''), '[\t\r\n]') AS password_unsafe,
        t.code IS NULL AS tariff_unknown,
        b.bill_id IS NULL AS bill_missing,
        b.bill_id IS NOT NULL AND (b.uid IS NULL OR b.uid != s.uid) AS bill_foreign
    FROM named s LEFT JOIN bills b ON b.bill_id = s.bill_id
    LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = tariff_code
)
SELECT origin, check_name, count(*) AS checked, count(*) FILTER (fails) AS failed
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (origin)) INTO NAME check_name VALUE fails)
GROUP BY ALL
