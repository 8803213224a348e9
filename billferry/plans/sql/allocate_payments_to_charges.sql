-- Payments and charges each cover a line of money, oldest first. A pair settles as much as its stretches overlap.
WITH entries AS (
    SELECT DISTINCT pay_id, uid, amount, paid_at FROM ledger WHERE uid IS NOT NULL AND amount != 0
), stretches AS (
    SELECT *,
        sum(abs(amount)) OVER (PARTITION BY uid, amount > 0 ORDER BY paid_at NULLS FIRST, pay_id) AS upto,
        sum(abs(amount)) OVER (PARTITION BY uid) - sum(abs(amount)) OVER (PARTITION BY uid, amount > 0) AS opposite
    FROM entries
)
SELECT p.uid, 'settled' AS state, p.pay_id AS payment_id, c.pay_id AS charge_id,
    CAST(least(p.upto, c.upto) - greatest(p.upto - p.amount, c.upto + c.amount) AS DECIMAL(20, 6)) AS amount,
    CAST(NULL AS INTEGER) AS age_days
FROM stretches p JOIN stretches c ON p.uid = c.uid AND p.upto - p.amount < c.upto AND c.upto + c.amount < p.upto
WHERE p.amount > 0 AND c.amount < 0
UNION ALL
SELECT uid, IF(amount > 0, 'prepaid', 'open'), IF(amount > 0, pay_id, 0), IF(amount < 0, pay_id, 0),
    CAST(least(abs(amount), upto - opposite) AS DECIMAL(20, 6)),
    CAST(DATE '2025-06-01' - CAST(paid_at AS DATE) AS INTEGER)
FROM stretches WHERE upto > opposite
