-- The row count and money total of each target table.
WITH places AS (
    SELECT DISTINCT title, building
    FROM subscribers JOIN houses USING (house_id) JOIN dictionaries s ON s.kind = 'street' AND s.code = street_code
    WHERE title IS NOT NULL
)
SELECT unnest(['bills', 'payments']) AS table_name, count(*) AS row_count, sum(balance) AS total FROM subscribers
UNION ALL SELECT unnest(['users', 'users_pi']), count(*), NULL FROM subscribers
UNION ALL SELECT 'groups', count(*), NULL FROM dictionaries WHERE kind = 'group'
UNION ALL SELECT 'internet_main', count(*) + (SELECT count(*) FROM devices WHERE ip LIKE '172.17.%'), NULL
    FROM service_logins
UNION ALL SELECT 'abon_tariffs', count(*), sum(if(billed_by = 'day', cost_day, cost_month))
    FROM dictionaries WHERE kind = 'tariff' AND code IN (154, 155, 156, 157, 163, 164, 165, 182, 183)
UNION ALL SELECT 'districts', 1, NULL
UNION ALL SELECT 'streets', count(DISTINCT title), NULL FROM places
UNION ALL SELECT 'builds', count(building), NULL FROM places
UNION ALL SELECT 'users_contacts', count(*), NULL
    FROM (SELECT unnest([phone, mobile]) AS contact FROM subscribers) WHERE replace(contact, ' ', '') != ''
UNION ALL SELECT 'fees', count(*), -sum(amount) FROM (SELECT DISTINCT * FROM ledger) WHERE type_code IN (1, 2, 9)
