-- How each table's first column would share its rows out among sixteen connections.
WITH numbers AS (
    SELECT 'subscribers' AS table_name, 'uid' AS key_column, uid AS number FROM subscribers
    UNION ALL SELECT 'bills', 'bill_id', bill_id FROM bills
    UNION ALL SELECT 'ledger', 'pay_id', pay_id FROM ledger
    UNION ALL SELECT 'attribute_values', 'line_id', line_id FROM attribute_values
    UNION ALL SELECT 'tariff_links', 'link_id', link_id FROM tariff_links
    UNION ALL SELECT 'service_logins', 'login_id', login_id FROM service_logins
    UNION ALL SELECT 'group_links', 'uid', uid FROM group_links
    UNION ALL SELECT 'houses', 'house_id', house_id FROM houses
    UNION ALL SELECT 'devices', 'device_id', device_id FROM devices
    UNION ALL SELECT 'target_users', 'target_uid', target_uid FROM target_users
), keys AS (
    SELECT table_name, key_column, CAST(number AS TEXT) AS key, coalesce(
        (CAST(number AS HUGEINT) - min(number) OVER own) * 16
            // (CAST(max(number) OVER own AS HUGEINT) - min(number) OVER own + 1), 0
    ) AS part
    FROM numbers WINDOW own AS (PARTITION BY table_name)
    UNION ALL SELECT 'dictionaries', 'kind', kind, 0 FROM dictionaries
    UNION ALL SELECT 'file_lines', 'file_name', file_name, 0 FROM file_lines
), sized AS (
    SELECT table_name, key_column,
        count(*) OVER (PARTITION BY table_name, part) AS in_range, count(*) OVER (PARTITION BY table_name, key) AS with_key
    FROM keys
)
SELECT table_name, key_column, count(*) AS row_count, max(in_range) AS largest_range, max(with_key) AS largest_key,
    CASE
        WHEN row_count <= 10000 THEN 'one_task'
        WHEN largest_range * 16 <= 2 * row_count THEN 'ranges'
        WHEN largest_key * 16 <= row_count THEN 'hash'
        ELSE 'hash_with_more_columns'
    END AS advice
FROM sized GROUP BY table_name, key_column
