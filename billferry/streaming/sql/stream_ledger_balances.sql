-- Each account's totals, once the whole ledger has arrived.
SELECT uid, count(*) AS entries, coalesce(sum(amount), 0) AS balance,
    coalesce(sum(amount) FILTER (type_code = 20 AND category = 1000), 0) AS credit,
    max(paid_at) FILTER (type_code = 20 AND category = 1000) AS credit_at, balance - credit AS opening
FROM (SELECT DISTINCT * FROM ledger WHERE uid IS NOT NULL)
GROUP BY uid
