-- One-line addresses cut at the last fitting space and slash.
WITH addresses AS (
    SELECT uid, regexp_replace(address, '[\t\r\n]', ' ', 'g') AS whole,
        regexp_extract(whole, '^(.+) (.+)/(.{0,10})', ['street', 'building', 'flat']) AS p
    FROM subscribers WHERE address NOT IN ('', '0')
)
SELECT uid, if(p.street IN ('', '0'), whole, p.street) AS street, nullif(nullif(p.building, ''), '0') AS building,
    nullif(nullif(p.flat, ''), '0') AS flat, p.street != '' AS matched
FROM addresses
