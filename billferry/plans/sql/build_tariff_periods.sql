-- Each subscriber's unbroken runs of one tariff.
WITH counted AS (
    SELECT uid, l.tariff_code, title, assigned_at
    FROM tariff_links l JOIN subscribers USING (uid) JOIN dictionaries ON kind = 'tariff' AND code = l.tariff_code
    WHERE assigned_at IS NOT NULL
    QUALIFY link_id = max(link_id) OVER (PARTITION BY uid, assigned_at)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY assigned_at)
        - row_number() OVER (PARTITION BY uid, tariff_code ORDER BY assigned_at) AS run
    FROM counted
), periods AS (
    SELECT uid, tariff_code, title, min(assigned_at) AS valid_from, count(*) AS links
    FROM runs GROUP BY uid, tariff_code, title, run
)
SELECT uid, (row_number() OVER in_time)::INT AS period_no, tariff_code, title AS tariff_name, valid_from,
    lead(valid_from) OVER in_time AS valid_to, links,
    CASE WHEN valid_from >= '2025-06-01' THEN 'planned' WHEN valid_to < '2025-06-01' THEN 'past' ELSE 'current' END
        AS state
FROM periods
WINDOW in_time AS (PARTITION BY uid ORDER BY valid_from)
