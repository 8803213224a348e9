-- The import line of each login's last line in the subscriber files.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'subscribers'
), split AS (
    SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS place,
        string_split(rtrim(line, chr(9)), chr(9))
            .list_transform(lambda cell: regexp_replace(regexp_replace(cell, '^[''"]', ''), '[''"]$', ''))
            .list_transform(lambda cell: regexp_replace(cell, '^(\d\d)[.-](\d\d)[.-](\d{4})$', '\3-\2-\1')) AS c
    FROM lines
), tariffs AS (
    SELECT c[5] AS name, 10 * row_number() OVER (ORDER BY min(place)) AS number
    FROM split WHERE c[5] IS NOT NULL GROUP BY name
), named AS (
    SELECT place, c, c[1] AS login, c[2] AS passwd,
        regexp_extract(c[3], '^(\d\d?)\.(\d\d?)\.(\d{4})', ['d', 'm', 'y']) AS dotted,
        CASE WHEN regexp_matches(c[3], '^\d{4}-\d\d-\d\d') THEN left(c[3], 10)
            WHEN dotted['y'] != '' THEN dotted['y'] || '-' || lpad(dotted['m'], 2, '0') || '-' || lpad(dotted['d'], 2, '0')
            ELSE c[3] END AS contract_date,
        TRY_CAST(regexp_extract(c[4], '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?:/(\d+))?', 1) AS INT) AS bits,
        CASE WHEN bits <= 32 THEN 4294967296 - (1::BIGINT << (32 - bits)) END AS mask
    FROM split
), kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM named)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY place DESC) = 1
), fields AS (
    SELECT login, contract_date AS "3.CONTRACT_DATE",
        regexp_extract(c[4], '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}') AS "4.IP",
        ((mask >> 24) & 255) || '.' || ((mask >> 16) & 255) || '.' || ((mask >> 8) & 255) || '.' || (mask & 255)
            AS "4.NETMASK",
        c[5] AS "4.TP", c[5] AS "4.TP_NAME", number::VARCHAR AS "4.TP_NUM",
        if(regexp_matches(c[6], '\d'), replace(c[6], ',', '.'), NULL) AS "5.SUM"
    FROM kept LEFT JOIN tariffs ON name = c[5]
), cleaned AS (
    SELECT login, field, array_to_string(list_filter(
        regexp_extract_all(text, '[\pL0-9_]+|[^\pL0-9_]+'),
        lambda word: word != 'NULL'
    ), '') AS text
    FROM (UNPIVOT fields ON COLUMNS(* EXCLUDE (login)) INTO NAME field VALUE text)
), printed AS (
    SELECT login, string_agg(field || '="' || text || '"' || chr(9), '' ORDER BY field) AS cells
    FROM cleaned WHERE text NOT IN ('', '0') GROUP BY login
)
SELECT login, concat(login, chr(9), if(passwd NOT IN ('', '0'), passwd, '-'), chr(9), cells) AS line
FROM kept LEFT JOIN printed USING (login)
