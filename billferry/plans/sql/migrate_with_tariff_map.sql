-- Subscribers with their tariff translated through the old=new file.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'tariff_map'
), pairs AS (
    SELECT split_part(line, '=', 1) AS old_id, regexp_extract(line, '=(.*)', 1) AS new_id FROM lines
    QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT login, uid, passwd AS password, coalesce(new_id, nullif(tariff_code, 0)::VARCHAR) AS tariff,
    new_id IS NOT NULL AS remapped, fio, framed_ip AS ip, credit, balance
FROM kept LEFT JOIN pairs ON old_id = nullif(tariff_code, 0)::VARCHAR AND new_id NOT IN ('', '0')
