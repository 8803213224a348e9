-- Single-valued attributes as columns, and the codes that have several rows.
WITH counted AS (
    SELECT uid, attr_code, count(*) AS n, if(n = 1, max(field_value), NULL) AS single
    FROM attribute_values WHERE attr_code IN (1, 13, 14, 16, 17) GROUP BY uid, attr_code
)
SELECT uid,
    max(single) FILTER (attr_code = 1) AS phone,
    max(single) FILTER (attr_code = 13) AS passport_no,
    max(single) FILTER (attr_code = 14) AS passport_series,
    max(single) FILTER (attr_code = 16) AS passport_issuer,
    max(single) FILTER (attr_code = 17) AS passport_date,
    string_agg(attr_code, ',' ORDER BY attr_code) FILTER (n > 1) AS conflicts
FROM subscribers LEFT JOIN counted USING (uid)
GROUP BY uid
