-- Payments that follow an equal one within a minute.
WITH entries AS (SELECT DISTINCT * FROM ledger), paired AS (
    SELECT *, lag(pay_id) OVER alike AS previous_id, epoch_us(paid_at) - epoch_us(lag(paid_at) OVER alike) AS gap
    FROM entries
    WHERE uid IS NOT NULL AND paid_at IS NOT NULL AND amount > 0 AND type_code NOT IN (1, 2, 9, 20, 21, 22)
    WINDOW alike AS (PARTITION BY uid, type_code, amount ORDER BY paid_at, pay_id)
)
SELECT pay_id, previous_id, uid, amount, paid_at, gap // 1000000 AS gap_seconds FROM paired WHERE gap <= 60000000
