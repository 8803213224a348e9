-- Live add-on subscriptions that no tariff is sure to include.
WITH doubtful AS (
    SELECT code FROM (SELECT code, unnest(bundled_in) AS tariff FROM dictionaries WHERE kind = 'service') b
    WHERE NOT EXISTS (SELECT 1 FROM dictionaries t WHERE t.kind = 'tariff' AND t.code = b.tariff)
)
SELECT link_id, uid, service_code, title AS service_name,
    (sign(price_e10::HUGEINT) * ((abs(price_e10::HUGEINT) + 50000000) // 100000000))::DECIMAL(20, 0) * 0.01 AS price,
    link_id = min(link_id) OVER (PARTITION BY uid) AS is_first
FROM tariff_links l JOIN dictionaries s ON s.kind = 'service' AND s.code = service_code
WHERE enabled = 1 AND l.is_deleted = 0 AND uid IS NOT NULL
    AND (coalesce(len(bundled_in), 0) = 0 OR service_code IN (SELECT code FROM doubtful))
