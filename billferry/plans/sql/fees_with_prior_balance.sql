-- Each fee with the sum of all the account's earlier rows.
WITH entries AS (SELECT DISTINCT * FROM ledger), running AS (
    SELECT *, sum(amount) OVER (PARTITION BY uid ORDER BY paid_at, pay_id) - amount AS last_deposit
    FROM entries WHERE uid IS NOT NULL AND amount IS NOT NULL AND paid_at IS NOT NULL
)
SELECT pay_id, uid, paid_at, -amount AS fee, last_deposit, last_deposit >= 0 AND last_deposit - fee < 0 AS overdrew
FROM running
WHERE type_code IN (1, 2, 9)
