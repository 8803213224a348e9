-- Each subscriber's note and newest note attribute on one line.
WITH remark AS (
    SELECT * FROM attribute_values WHERE attr_code = 10
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY line_id DESC) = 1
), notes AS (
    SELECT uid, list_filter([note, field_value], lambda piece: piece != '') AS used,
        replace(regexp_replace(array_to_string(used, chr(10)), '[\r\n]+', ' ', 'g'), chr(9), ' ') AS text
    FROM subscribers LEFT JOIN remark USING (uid)
)
SELECT uid,
    nullif(nullif(array_to_string(list_filter(
        regexp_extract_all(text, '[\pL0-9_]+|[^\pL0-9_]+'), lambda word: word != 'NULL'
    ), ''), ''), '0') AS comments,
    len(used) AS pieces
FROM notes
