-- The current attribute values, once all versions have arrived.
SELECT uid, attr_code, line_id, field_value, count(*) OVER (PARTITION BY uid, attr_code) AS versions
FROM attribute_values
WHERE uid IS NOT NULL AND attr_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid, attr_code ORDER BY line_id DESC) = 1
