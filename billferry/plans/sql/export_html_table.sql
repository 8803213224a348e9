-- The header and one table row per login.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), dated AS (
    SELECT *,
        nullif(CASE
            WHEN regexp_matches(add_date, '^\d{4}-\d\d-\d\d') THEN left(add_date, 10)
            WHEN regexp_matches(add_date, '^\d\d?\.\d\d?\.\d{4}') THEN left(split_part(add_date, '.', 3), 4)
                || '-' || lpad(split_part(add_date, '.', 2), 2, '0') || '-' || lpad(split_part(add_date, '.', 1), 2, '0')
            ELSE add_date
        END, '0') AS registered
    FROM kept
), cells AS (
    SELECT login, [login, if(passwd NOT IN ('', '0'), passwd, 'xxxx')] || list_transform(
        [registered, note, fio, tariff_code::VARCHAR],
        lambda text: coalesce(array_to_string(list_filter(
            regexp_extract_all(text, '[\pL0-9_]+|[^\pL0-9_]+'), lambda word: word != 'NULL'
        ), ''), '')
    ) AS cells
    FROM dated
)
SELECT 0::BIGINT AS row_no,
    '<tr><th>LOGIN</th><th>PASSWORD</th><th>1.REGISTRATION</th><th>3.COMMENTS</th><th>3.FIO</th><th>4.TP_ID</th></tr>'
    AS html
UNION ALL
SELECT row_number() OVER (ORDER BY login), '<tr>' || array_to_string(list_transform(cells, lambda cell:
    '<td>' || replace(replace(replace(replace(cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;') || '</td>'
), '') || '</tr>'
FROM cells
