-- The stored values of each field against what the import file's rules make of them.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), fields AS (
    SELECT login,
        left(credit::VARCHAR, -4) || rtrim(right(credit::VARCHAR, 4), '0') AS "1.CREDIT",
        if(blocked > 0, blocked::VARCHAR, NULL) AS "1.DISABLE",
        tariff_name AS "11.TP_NAME",
        regexp_replace(note, '[\r\n]+', ' ', 'g') AS "3.COMMENTS",
        CASE
            WHEN regexp_matches(add_date, '^\d{4}-\d\d-\d\d') THEN left(add_date, 10)
            WHEN regexp_matches(add_date, '^\d\d?\.\d\d?\.\d{4}') THEN left(split_part(add_date, '.', 3), 4)
                || '-' || lpad(split_part(add_date, '.', 2), 2, '0') || '-' || lpad(split_part(add_date, '.', 1), 2, '0')
            ELSE add_date
        END AS "3.CONTRACT_DATE",
        fio AS "3.FIO",
        left(balance::VARCHAR, -4) || rtrim(right(balance::VARCHAR, 4), '0') AS "5.SUM"
    FROM kept
), cleaned AS (
    SELECT login, field, array_to_string(list_filter(
        regexp_extract_all(regexp_replace(text, '[\t\r\n]', ' ', 'g'), '[\pL0-9_]+|[^\pL0-9_]+'),
        lambda word: word != 'NULL'
    ), '') AS text
    FROM (UNPIVOT fields ON COLUMNS(* EXCLUDE (login)) INTO NAME field VALUE text)
), stored AS (
    SELECT login, regexp_matches(coalesce(passwd, ''), '[\t\r\n]') AS rejected,
        left(credit::VARCHAR, -4) || rtrim(right(credit::VARCHAR, 4), '0') AS "1.CREDIT", blocked::VARCHAR AS "1.DISABLE",
        tariff_name AS "11.TP_NAME", note AS "3.COMMENTS", add_date AS "3.CONTRACT_DATE", fio AS "3.FIO",
        left(balance::VARCHAR, -4) || rtrim(right(balance::VARCHAR, 4), '0') AS "5.SUM"
    FROM kept
), compared AS (
    SELECT field, original, if(rejected OR text IN ('', '0'), NULL, text) AS printed
    FROM (UNPIVOT stored ON COLUMNS(* EXCLUDE (login, rejected)) INTO NAME field VALUE original)
    LEFT JOIN cleaned USING (login, field)
    WHERE original NOT IN ('', '0')
)
SELECT field, count(*) FILTER (printed = original) AS unchanged, count(*) FILTER (printed != original) AS rewritten,
    count(*) - count(printed) AS omitted
FROM compared
GROUP BY field
