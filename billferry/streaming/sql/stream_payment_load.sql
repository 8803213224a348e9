-- The payments by day, once the whole ledger has arrived.
WITH payments AS (
    SELECT DISTINCT ledger.*, login
    FROM ledger JOIN subscribers USING (uid) JOIN dictionaries t ON t.kind = 'pay_type' AND t.code = type_code
    WHERE type_code NOT IN (1, 2, 9, 20, 21, 22) AND amount != 0
)
SELECT coalesce(strftime(paid_at, '%Y-%m-%d'), 'unknown') AS pay_day, count(*) AS payments,
    count(*) - count(target_uid) AS unmatched, sum(amount) AS total
FROM payments LEFT JOIN target_users USING (login)
GROUP BY ALL
