-- Each tariff in use, and the id that the old=new file gives it.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'tariff_map'
), pairs AS (
    SELECT split_part(line, '=', 1) AS old_id, regexp_extract(line, '=(.*)', 1) AS new_id FROM lines
    QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY file_name DESC, line_no DESC) = 1
), used AS (
    SELECT tariff_code, count(*) AS subscribers FROM subscribers WHERE tariff_code != 0 GROUP BY tariff_code
)
SELECT tariff_code, title AS tariff_name, subscribers,
    if(new_id NOT IN ('', '0'), new_id, tariff_code::VARCHAR) AS exported_as,
    CASE WHEN new_id IS NULL THEN 'unmapped' WHEN new_id IN ('', '0') THEN 'blank' ELSE 'mapped' END AS state,
    count(*) OVER (PARTITION BY exported_as) > 1 AS merges
FROM used LEFT JOIN pairs ON old_id = tariff_code::VARCHAR
LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = tariff_code
