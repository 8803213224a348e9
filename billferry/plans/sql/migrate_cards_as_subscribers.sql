-- The last line of each card number, as a subscriber.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'cards'
), cards AS (
    SELECT *, string_split(line, ',') AS c, c[1] AS login FROM lines WHERE line_no != 1
), kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM cards)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT login, if(c[3] NOT IN ('', '0'), c[3], '-') AS password, c[2] AS serial, c[7] AS tariff,
    CASE WHEN regexp_full_match(c[4], '-?\d{1,14}(\.\d{1,6})?') THEN c[4]::DECIMAL(20, 6) END AS balance
FROM kept
