-- Billing periods in Helsinki time.
WITH periods AS (
    SELECT *,
        CASE WHEN period_start BETWEEN 0 AND 253402293599 THEN timezone('Europe/Helsinki', to_timestamp(period_start)) END AS s,
        CASE WHEN period_end BETWEEN 0 AND 253402293599 THEN timezone('Europe/Helsinki', to_timestamp(period_end)) END AS e
    FROM tariff_links
)
SELECT link_id, strftime(s, '%Y-%m-%d %H:%M:%S') AS starts_at,
    if(period_start != 0, s::DATE::VARCHAR, '0000-00-00') AS activate,
    if(period_end != 0, e::DATE::VARCHAR, '0000-00-00') AS expire,
    if(period_end IS NOT NULL, e::DATE::VARCHAR, '0000-00-00') AS expire_keep_zero
FROM periods
