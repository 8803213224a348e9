-- The values in the compound cells of each subscriber line.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'subscribers'
), split AS (
    SELECT file_name, line_no,
        string_split(line, chr(9))
            .list_transform(lambda cell: regexp_replace(regexp_replace(cell, '^[''"]', ''), '[''"]$', ''))
            .list_transform(lambda cell: regexp_replace(cell, '^(\d\d)[.-](\d\d)[.-](\d{4})$', '\3-\2-\1')) AS c,
        nullif(nullif(strpos(c[9], '_'), 0), length(c[9])) AS cut
    FROM lines
)
SELECT file_name, line_no, nullif(replace(c[7], '-', ''), '') AS contract,
    nullif(string_split(c[8], '#')[1], '') AS nas_ip, nullif(string_split(c[8], '#')[2], '') AS nas_port,
    nullif(replace(coalesce(left(c[9], cut - 1), c[9]), ',', ''), '') AS phone, substr(c[9], cut + 1) AS mobile,
    if(c[10] NOT IN ('', '0'), concat(c[10], ' ', c[11], ' ', c[12]), NULL) AS fio
FROM split
