-- The gap between each subscriber's deposits and its history.
WITH entries AS (SELECT DISTINCT * FROM ledger), sums AS (
    SELECT uid,
        coalesce((SELECT sum(deposit) FROM bills b WHERE b.uid = s.uid AND is_deleted = 0), 0) AS deposit,
        coalesce((SELECT sum(amount) FROM entries e WHERE e.uid = s.uid AND amount > 0), 0) AS money_in,
        coalesce((SELECT sum(amount) FROM entries e WHERE e.uid = s.uid AND amount < 0), 0) AS money_out
    FROM subscribers s
)
SELECT *, deposit - money_in - money_out AS adjustment,
    (SELECT min(paid_at) FROM entries e WHERE e.uid = sums.uid AND amount != 0) AS first_at
FROM sums
