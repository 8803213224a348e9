-- Each subscriber's planned tariff change.
WITH notes AS (
    SELECT * FROM ledger WHERE category = 431
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY paid_at DESC NULLS LAST, pay_id DESC) = 1
), changes AS (
    SELECT uid, 'column' AS source, '2025-07-01' AS change_on, next_tariff_code AS tariff_code
    FROM subscribers WHERE next_tariff_code > 0
    UNION ALL
    SELECT uid, 'ledger', p[1], CASE WHEN regexp_full_match(p[-1], ' *\d{1,18} *') THEN p[-1]::BIGINT END
    FROM subscribers JOIN (SELECT uid, string_split(reason, ':') AS p FROM notes) USING (uid)
    WHERE coalesce(next_tariff_code, 0) <= 0
)
SELECT changes.*, title AS tariff_name FROM changes LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = tariff_code
