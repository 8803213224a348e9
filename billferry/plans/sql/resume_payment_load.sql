-- The payments by month, and by whether the first run reached them.
WITH payments AS (
    SELECT DISTINCT ledger.*, login
    FROM ledger JOIN subscribers USING (uid) JOIN dictionaries t ON t.kind = 'pay_type' AND t.code = type_code
    WHERE type_code NOT IN (1, 2, 9, 20, 21, 22) AND amount != 0
)
SELECT if(paid_at < '2024-01-15 12:00:00', 1, 2) AS run_no, coalesce(strftime(paid_at, '%Y-%m'), 'unknown') AS pay_month,
    count(*) AS payments, sum(amount) AS total
FROM payments
GROUP BY ALL
