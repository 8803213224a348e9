-- The measures of five source tables, which complete copies share.
SELECT 'subscribers' AS table_name, count(*) AS row_count, count(DISTINCT uid) AS distinct_ids,
    (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM subscribers)) AS null_cells
FROM subscribers
UNION ALL
SELECT 'bills' AS table_name, count(*) AS row_count, count(DISTINCT bill_id) AS distinct_ids,
    (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM bills)) AS null_cells
FROM bills
UNION ALL
SELECT 'attribute_values' AS table_name, count(*) AS row_count, count(DISTINCT line_id) AS distinct_ids,
    (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM attribute_values)) AS null_cells
FROM attribute_values
UNION ALL
SELECT 'devices' AS table_name, count(*) AS row_count, count(DISTINCT device_id) AS distinct_ids,
    (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM devices)) AS null_cells
FROM devices
UNION ALL
SELECT 'ledger' AS table_name, count(*) AS row_count, count(DISTINCT pay_id) AS distinct_ids,
    (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM ledger)) AS null_cells
FROM ledger
