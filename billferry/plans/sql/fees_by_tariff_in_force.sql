-- Subscription fees by month and the tariff in force.
WITH listed AS (
    SELECT * FROM tariff_links WHERE tariff_code IN (SELECT code FROM dictionaries WHERE kind = 'tariff')
), history AS (
    SELECT * FROM listed WHERE assigned_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid, assigned_at ORDER BY link_id DESC) = 1
), fees AS (
    SELECT DISTINCT * FROM ledger
    WHERE type_code IN (1, 2) AND uid IS NOT NULL AND amount IS NOT NULL AND paid_at IS NOT NULL
)
SELECT strftime(paid_at, '%Y-%m') AS fee_month, coalesce(h.tariff_code, -1) AS tariff_code, title AS tariff_name,
    count(*) AS fees, count(DISTINCT f.uid) AS accounts, -sum(amount) AS total
FROM fees f ASOF LEFT JOIN history h ON h.uid = f.uid AND paid_at > assigned_at
LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = h.tariff_code
GROUP BY ALL
