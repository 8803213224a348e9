-- One record per login of the database and the subscriber files.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'subscribers'
), split AS (
    SELECT *, list_transform(string_split(line, chr(9)),
        lambda cell: regexp_replace(regexp_replace(cell, '^[''"]', ''), '[''"]$', '')) AS c
    FROM lines
), filed AS (
    SELECT regexp_replace(c[1], '[ \t\n\v\f\r]', '', 'g') AS name, count(*) OVER (PARTITION BY name) AS n,
        nullif(nullif(c[2], ''), '0') AS password, nullif(nullif(c[5], ''), '0') AS tariff
    FROM split
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_name DESC, line_no DESC) = 1
), kept AS (
    SELECT regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS name, count(*) OVER (PARTITION BY name) AS n, uid,
        nullif(nullif(passwd, ''), '0') AS password, nullif(nullif(tariff_name, ''), '0') AS tariff
    FROM subscribers
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY uid DESC) = 1
)
SELECT name AS login, CASE WHEN f.n IS NULL THEN 'database' WHEN k.n IS NULL THEN 'file' ELSE 'both' END AS found_in,
    uid, coalesce(f.password, k.password) AS password, coalesce(f.tariff, k.tariff) AS tariff_name,
    coalesce(f.password != k.password, false) OR coalesce(f.tariff != k.tariff, false) AS conflict,
    coalesce(f.n, 0) + coalesce(k.n, 0) AS records
FROM kept k FULL JOIN filed f USING (name)
WHERE name NOT IN ('', '0')
