-- One row per subscriber and set bit.
WITH bits AS (
    SELECT uid, service_mask, unnest(range(1, 64)) AS service_code FROM subscribers WHERE service_mask > 0
)
SELECT uid, service_code, row_number() OVER (PARTITION BY uid ORDER BY service_code DESC) AS position,
    title AS service_name
FROM bits LEFT JOIN dictionaries s ON s.kind = 'service' AND s.code = service_code
WHERE (service_mask >> (service_code - 1)) & 1 = 1
