-- The fields of each login after the overrides and the skip list.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), fields AS (
    SELECT login, if(passwd NOT IN ('', '0'), passwd, '-') AS "PASSWORD", '1000' AS "1.GID", 'Basic' AS "11.TP_NAME",
        address AS "3.ADDRESS_STREET", email AS "3.EMAIL", fio AS "3.FIO", framed_ip AS "4.IP", tariff_name AS "4.TP_ID"
    FROM kept
)
SELECT * FROM (UNPIVOT fields ON COLUMNS(* EXCLUDE (login)) INTO NAME field VALUE field_value)
WHERE field_value NOT IN ('', '0')
