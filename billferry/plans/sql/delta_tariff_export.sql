-- The subscribers whose tariff differs between the trial and the move.
WITH listed AS (
    SELECT * FROM tariff_links WHERE tariff_code IN (SELECT code FROM dictionaries WHERE kind = 'tariff')
), trial AS (
    SELECT * FROM listed WHERE assigned_at < '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY assigned_at DESC, link_id DESC) = 1
), moved AS (
    SELECT * FROM listed WHERE assigned_at < '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY assigned_at DESC, link_id DESC) = 1
)
SELECT uid, if(t.tariff_code IS NULL, 'insert', 'update') AS action, t.tariff_code AS old_code,
    m.tariff_code AS new_code, m.assigned_at AS changed_at
FROM subscribers JOIN moved m USING (uid) LEFT JOIN trial t USING (uid)
WHERE m.tariff_code IS DISTINCT FROM t.tariff_code
