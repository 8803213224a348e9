-- The cells of the subscriber files, split at tabs and '#', under their declared names.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'subscribers'
), names(place, field) AS (
    VALUES (1, 'LOGIN'), (2, 'PASSWORD'), (4, '4.IP'), (5, '3.COMMENTS'), (6, '5.SUM'), (7, '3.COMMENTS'),
        (8, '4.NAS_IP'), (10, '3._rest')
), cells AS (
    SELECT file_name, line_no, unnest(c) AS cell, generate_subscripts(c, 1) AS place
    FROM (SELECT *, string_split(nullif(rtrim(replace(line, chr(9), '#'), '#'), ''), '#') AS c FROM lines)
)
SELECT file_name, line_no, field,
    string_agg(regexp_replace(regexp_replace(cell, '^[''"]', ''), '[''"]$', ''), '' ORDER BY place) AS field_value
FROM cells JOIN names USING (place)
GROUP BY ALL
