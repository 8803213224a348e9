-- The attribute fields that aren't junk in some record.
WITH newest AS (
    SELECT * FROM attribute_values WHERE attr_code IS NOT NULL AND uid IN (SELECT uid FROM subscribers)
    QUALIFY row_number() OVER (PARTITION BY uid, attr_code ORDER BY line_id DESC) = 1
), fields AS (
    SELECT CASE attr_code WHEN 4 THEN '4.CID' WHEN 9 THEN '3.PHONE' WHEN 19 THEN '3.EMAIL' WHEN 37 THEN '11.TP_NAME'
            ELSE '3._FIELD_' || attr_code END AS field,
        field_value IS NULL OR starts_with(field_value, chr(0)) OR NOT regexp_matches(field_value, '[\pL0-9_]') AS junk
    FROM newest
)
SELECT field, row_number() OVER (ORDER BY field) AS position, count(*) FILTER (NOT junk) AS records,
    count(*) FILTER (junk) AS suppressed
FROM fields
GROUP BY field
HAVING records > 0
