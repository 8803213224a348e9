-- All ledger rows by month and outcome.
WITH judged AS (
    SELECT l.*, CASE
        WHEN row_number() OVER (PARTITION BY pay_id) > 1 THEN 'repeat'
        WHEN s.uid IS NULL THEN 'no_subscriber'
        WHEN t.code IS NULL THEN 'unknown_type'
        WHEN type_code IN (1, 2, 9, 20, 21, 22) THEN 'excluded_type'
        WHEN amount IS NULL OR amount = 0 THEN 'no_amount'
        WHEN login IN (SELECT login FROM target_users) THEN 'matched'
        ELSE 'no_target_user'
    END AS outcome
    FROM ledger l LEFT JOIN subscribers s ON s.uid = l.uid
    LEFT JOIN dictionaries t ON t.kind = 'pay_type' AND t.code = type_code
)
SELECT coalesce(strftime(paid_at, '%Y-%m'), 'unknown') AS pay_month, outcome, count(*) AS row_count,
    count(DISTINCT uid) AS accounts, coalesce(sum(amount), 0) AS total
FROM judged
GROUP BY ALL
