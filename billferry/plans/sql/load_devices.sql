-- The lines of the inventory files that add a device.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'devices'
), cells AS (
    SELECT *, string_split(line || chr(9) || chr(9), chr(9)) AS c, c[3] AS m FROM lines WHERE line != ''
), listed AS (
    SELECT file_name, line_no, c[1] AS device_name, if(c[2] NOT IN ('', '0'), c[2], '0.0.0.0') AS ip,
        CASE
            WHEN regexp_matches(m, '([0-9a-fA-F]{4}\.){2}[0-9a-fA-F]{4}') THEN array_to_string(
                regexp_extract_all(regexp_extract(m, '([0-9a-fA-F]{4}\.){2}[0-9a-fA-F]{4}'), '[^.]{2}'), ':')
            WHEN regexp_full_match(m, '[0-9a-fA-F]{10}') THEN '00:' || array_to_string(regexp_extract_all(m, '..'), ':')
            WHEN regexp_matches(m, '[0-9a-fA-F]{12}')
                THEN array_to_string(regexp_extract_all(regexp_extract(m, '[0-9a-fA-F]{12}'), '..'), ':')
            ELSE replace(replace(m, '.', ':'), '-', ':')
        END AS mac
    FROM cells
), known AS (
    SELECT coalesce(device_name, '') AS device_name, if(ip NOT IN ('', '0'), ip, '0.0.0.0') AS ip, coalesce(mac, '') AS mac
    FROM devices
), added AS (
    SELECT * FROM listed ANTI JOIN known USING (device_name, ip, mac)
    QUALIFY row_number() OVER (PARTITION BY device_name, ip, mac ORDER BY file_name, line_no) = 1
)
SELECT *, 'NAS_' || nullif(
    (SELECT count(*) FROM known WHERE known.ip = added.ip)
        + row_number() OVER (PARTITION BY ip ORDER BY file_name, line_no), 1) AS identifier
FROM added
