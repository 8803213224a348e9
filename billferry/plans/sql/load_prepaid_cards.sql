-- One staged card per line of the card files.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'cards'
), cards AS (
    SELECT *, string_split(line || ',,,,,,,', ',') AS c, regexp_extract(c[6], '\d\d\.\d\d\.\d{4}') AS found
    FROM lines WHERE line != '' AND line_no != 1
)
SELECT file_name, line_no, c[1] AS card_number, c[3] AS pin,
    CASE WHEN regexp_full_match(c[4], '-?\d{1,14}(\.\d{1,6})?') THEN c[4]::DECIMAL(20, 6) END AS amount,
    if(found = '', '0000-00-00', found[7:10] || '-' || found[4:5] || '-' || found[1:2]) AS expire,
    (strlen(c[8]) > 6)::INT AS status, '' AS serial, 1 AS admin_id, TIMESTAMP '2025-06-01' AS created
FROM cards
