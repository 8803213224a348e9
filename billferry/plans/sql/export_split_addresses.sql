-- The import line of each subscriber, with its id and the pieces of its address.
WITH addresses AS (
    SELECT uid, passwd, regexp_replace(coalesce(login, ''), '[ \t\n\v\f\r]', '', 'g') AS login,
        array_to_string(list_filter(
            regexp_extract_all(regexp_replace(address, '[\t\r\n]', ' ', 'g'), '[\pL0-9_]+|[^\pL0-9_]+'),
            lambda word: word != 'NULL'
        ), '') AS whole
    FROM subscribers
    WHERE uid != 0 AND NOT regexp_matches(coalesce(passwd, ''), '[\t\r\n]')
), pieces AS (
    SELECT *, regexp_extract(whole, '^(.+) (.+)/(.{0,10})', ['street', 'building', 'flat']) AS p,
        if(p['street'] IN ('', '0'), whole, p['street']) AS street
    FROM addresses
)
SELECT login, concat_ws(chr(9),
    login, if(passwd NOT IN ('', '0'), passwd, '-'), '1.UID="' || uid || '"',
    '3.ADDRESS_STREET="' || nullif(nullif(street, ''), '0') || '"',
    '3.ADDRESS_BUILD="' || nullif(nullif(p.building, ''), '0') || '"',
    '3.ADDRESS_FLAT="' || nullif(nullif(p.flat, ''), '0') || '"', ''
) AS line
FROM pieces
