-- Broken links and fan-out of each child table.
WITH children(child_table, uid) AS (
    SELECT 'bills', uid FROM bills
    UNION ALL SELECT 'ledger', uid FROM ledger
    UNION ALL SELECT 'attribute_values', uid FROM attribute_values
    UNION ALL SELECT 'tariff_links', uid FROM tariff_links
    UNION ALL SELECT 'service_logins', uid FROM service_logins
    UNION ALL SELECT 'group_links', uid FROM group_links
), counted AS (
    SELECT child_table, uid, count(*) AS n, uid IN (SELECT uid FROM subscribers) AS found
    FROM children GROUP BY child_table, uid
), names AS (
    SELECT unnest(['bills', 'ledger', 'attribute_values', 'tariff_links', 'service_logins', 'group_links']) AS child_table
)
SELECT child_table, coalesce(sum(n), 0) AS row_count, coalesce(sum(n) FILTER (uid IS NULL), 0) AS null_refs,
    coalesce(sum(n) FILTER (uid IS NOT NULL AND NOT found), 0) AS orphan_rows,
    count(uid) FILTER (NOT found) AS orphan_ids,
    (SELECT count(*) FROM subscribers) - count(uid) FILTER (found) AS childless,
    coalesce(max(n) FILTER (found), 0) AS max_fanout, first(uid ORDER BY n DESC, uid) FILTER (found) AS busiest_uid
FROM names LEFT JOIN counted USING (child_table)
GROUP BY child_table
