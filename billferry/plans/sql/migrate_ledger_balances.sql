-- The import line of each customer, with the sum of its ledger.
WITH entries AS (SELECT DISTINCT * FROM ledger), customers AS (
    SELECT *, uid::VARCHAR AS id, coalesce((SELECT sum(amount) FROM entries e WHERE e.uid = s.uid), 0) AS total
    FROM subscribers s WHERE uid != 0
), fields AS (
    SELECT id,
        (SELECT min(group_code) FROM group_links g WHERE g.uid = c.uid)::VARCHAR AS "1.GID",
        CASE WHEN created BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(created * 1000000)::DATE::VARCHAR END
            AS "1.REGISTRATION",
        fio AS "3.FIO",
        (SELECT tariff_code FROM tariff_links t WHERE t.uid = c.uid ORDER BY link_id LIMIT 1)::VARCHAR AS "4.TP_ID",
        left(total::VARCHAR, -4) || rtrim(right(total::VARCHAR, 4), '0') AS "5.SUM"
    FROM customers c
), cleaned AS (
    SELECT id, field, array_to_string(list_filter(
        regexp_extract_all(regexp_replace(text, '[\t\r\n]', ' ', 'g'), '[\pL0-9_]+|[^\pL0-9_]+'),
        lambda word: word != 'NULL'
    ), '') AS text
    FROM (UNPIVOT fields ON COLUMNS(* EXCLUDE (id)) INTO NAME field VALUE text)
), printed AS (
    SELECT id, string_agg(field || '="' || text || '"' || chr(9), '' ORDER BY field) AS cells
    FROM cleaned WHERE text NOT IN ('', '0') GROUP BY id
)
SELECT id AS login, concat(id, chr(9), if(passwd NOT IN ('', '0'), passwd, '-'), chr(9), cells) AS line
FROM customers LEFT JOIN printed USING (id)
WHERE NOT regexp_matches(coalesce(passwd, ''), '[\t\r\n]')
