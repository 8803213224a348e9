-- Subscribers with their packed and localised columns read.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), split AS (
    SELECT *, string_split(otherinfo, '||') AS o, string_split(pinfo, '||') AS p,
        replace(replace(balance_text, ' Грн.', ''), ',', '.') AS sum, replace(stop_date, ' ', '') AS stop
    FROM kept
)
SELECT login, uid, passwd AS password, o[3] AS address, o[4] AS phone, o[5] AS email, o[7] AS mac, o[35] AS credit,
    p[29] AS company, concat(o[10], chr(10), o[26], chr(10), p[27]) AS comments,
    concat(p[22], ' ', p[23], ' ', p[24]) AS passport, replace(ip_list, ';', '') AS ip,
    CASE WHEN regexp_full_match(sum, '-?\d{1,14}(\.\d{1,6})?') THEN sum::DECIMAL(20, 6) END AS balance,
    replace(replace(string_split(speed_text, ' ')[1], ',', '.'), '-', '') AS speed,
    CASE WHEN regexp_full_match(stop, '\d\d\.\d\d\.\d{4}') AND try_strptime(stop, '%d.%m.%Y') > '0001-01-01'
        THEN try_strptime(stop, '%d.%m.%Y')::DATE END AS expire
FROM split
