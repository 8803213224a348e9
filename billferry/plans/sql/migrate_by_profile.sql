-- The fields of each record under three profiles.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), records AS (
    SELECT 'by_login' AS profile, login AS record_key, MAP {
        'LOGIN': login, 'PASSWORD': passwd, '1.GID': group_code::VARCHAR,
        '1.DELETED': strftime(deleted_at, '%Y-%m-%d %H:%M:%S'), '4.DISABLE': status_code::VARCHAR,
        '4.IP': framed_ip, '4.TP_ID': tariff_code::VARCHAR
    } AS fields
    FROM kept
    UNION ALL
    SELECT 'by_id', uid::VARCHAR, MAP {
        'LOGIN': regexp_replace(login, '[ \t\n\v\f\r]', '', 'g'), 'PASSWORD': passwd, '3.CONTRACT_ID': contract,
        '3.FIO': concat_ws(' ', nullif(first_name, ''), nullif(surname, '')),
        '4.TP_ID': tariff_name, '4.TP_NUM': tariff_code::VARCHAR
    }
    FROM subscribers WHERE uid != 0
    UNION ALL
    SELECT 'custom', login, MAP {'LOGIN': login, 'PASSWORD': passwd, '3._cel_phone': mobile, '3._CEL_PHONE': phone}
    FROM kept
)
SELECT * FROM (
    SELECT profile, record_key, unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS field_value FROM records
)
WHERE field_value NOT IN ('', '0')
