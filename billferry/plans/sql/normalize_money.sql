-- Typed and fixed-point balances as decimals, and at the exchange rate.
WITH amounts AS (
    SELECT 'text' AS source, uid AS source_id, coalesce(balance_text, '') = '' AS is_missing,
        CASE WHEN regexp_full_match(sum, '-?\d{1,14}(\.\d{1,6})?') THEN sum::DECIMAL(20, 6) END AS amount
    FROM (SELECT *, replace(replace(balance_text, ' Грн.', ''), ',', '.') AS sum FROM subscribers)
    UNION ALL
    SELECT 'fixed', bill_id, scaled IS NULL,
        ((sign(scaled) * ((abs(scaled) + 50000000) // 100000000))::DECIMAL(20, 0) * 0.01)::DECIMAL(20, 6)
    FROM (SELECT *, rest_e10::HUGEINT + debit_e10 - credit_e10 AS scaled FROM bills)
)
SELECT source, source_id, amount, round(amount * 0.0375, 6) AS converted,
    CASE WHEN amount IS NOT NULL THEN 'ok' WHEN is_missing THEN 'missing' ELSE 'unparsed' END AS status
FROM amounts
