-- The import line of each live service, with everything that is known of it.
WITH bill AS (
    SELECT * FROM bills QUALIFY row_number() OVER (PARTITION BY uid ORDER BY bill_id) = 1
), members AS (
    SELECT uid, list_sort(list(DISTINCT coalesce(g.group_code, 0))) AS codes
    FROM subscribers LEFT JOIN group_links g USING (uid) GROUP BY uid
), grouped AS (
    SELECT uid, codes, list_filter([2, 7, 5, 6], lambda gid: list_contains(codes, gid))[1] AS preferred, title
    FROM members LEFT JOIN dictionaries g ON g.kind = 'group' AND g.code = codes[1]
), places AS (
    SELECT house_id, c.title AS city, s.title AS street, building, zip
    FROM houses
    LEFT JOIN dictionaries s ON s.kind = 'street' AND s.code = street_code
    LEFT JOIN dictionaries c ON c.kind = 'city' AND c.code = s.ref_code
), settings AS (
    SELECT device_id AS nas_id, max(val) FILTER (setting = 'IP') AS nas_ip,
        max(val) FILTER (setting = 'Agent-Remote-Id') AS nas_mac, max(val) FILTER (setting = 'Community') AS community
    FROM (SELECT device_id, unnest(settings, recursive := true) FROM devices)
    GROUP BY device_id
), services AS (
    SELECT *,
        CASE WHEN octet_length(ip_bytes) = 16 THEN ('0x' || right(hex(ip_bytes), 8))::BIGINT END AS n,
        CASE WHEN octet_length(mask_bytes) = 16 THEN ('0x' || right(hex(mask_bytes), 8))::BIGINT END AS m
    FROM service_logins LEFT JOIN places USING (house_id) WHERE archived = 0
), records AS (
    SELECT login_id, uid,
        regexp_replace(if(acct_type = 1, v.login, lower(left(a.login, 20))), '[ \t\n\v\f\r]', '', 'g') AS name,
        if(acct_type = 1, coalesce(v.passwd, ''), coalesce(a.passwd, 'xxxx')) AS secret,
        concat_ws('__', name, nullif(row_number() OVER (PARTITION BY name ORDER BY uid, login_id), 1)) AS record_key,
        coalesce(signed_on, '0000-00-00') AS "1.ACTIVATE",
        regexp_extract(signed_on, '^(\d\d?)\.(\d\d?)\.(\d{4})', ['d', 'm', 'y']) AS typed,
        if(typed['y'] != '', concat_ws('-', typed['y'], lpad(typed['m'], 2, '0'), lpad(typed['d'], 2, '0')),
            regexp_replace("1.ACTIVATE", '(?s)^(\d{4}-\d\d-\d\d).*', '\1')) AS "1.REGISTRATION",
        "1.REGISTRATION" AS "3.CONTRACT_DATE", agreement AS "3.CONTRACT_ID",
        left(b.credit::VARCHAR, -4) || rtrim(right(b.credit::VARCHAR, 4), '0') AS "1.CREDIT",
        left(deposit::VARCHAR, -4) || rtrim(right(deposit::VARCHAR, 4), '0') AS "5.SUM",
        a.building AS "1.COMPANY_ADDRESS_BUILD", a.flat AS "1.COMPANY_ADDRESS_FLAT",
        a.street AS "1.COMPANY_ADDRESS_STREET", a.city AS "1.COMPANY_CITY", a.zip AS "1.COMPANY_ZIP",
        regexp_replace(a.note, '[\r\n]+', ' ', 'g') AS "1.COMPANY_COMMENTS",
        if(acct_type = 1, fio, NULL) AS "1.COMPANY_NAME", if(acct_type = 1, NULL, uid::VARCHAR) AS "1.UID",
        coalesce(preferred, codes[1])::VARCHAR AS "1.GID", coalesce(preferred::VARCHAR, g.title) AS "1.GID_NAME",
        array_to_string(codes, ',') AS "3._GIDS", acct_type::VARCHAR AS "3._COMPANY",
        if(acct_type = 1, v.building, a.building) AS "3.ADDRESS_BUILD",
        if(acct_type = 1, v.flat, a.flat) AS "3.ADDRESS_FLAT",
        if(acct_type = 1, v.street, a.street) AS "3.ADDRESS_STREET",
        if(acct_type = 1, v.city, a.city) AS "3.CITY", if(acct_type = 1, v.zip, a.zip) AS "3.ZIP",
        regexp_replace(replace(if(acct_type = 1, v.note, a.note), chr(10), ''), '\r+', ' ', 'g') AS "3.COMMENTS",
        email AS "3.EMAIL", left(fio, 120) AS "3.FIO", passport_series || '-' || passport_no AS "3.PASPORT_NUM",
        phone AS "3.PHONE", mobile AS "3._MOBILE_PHONE", v.login AS "4.LOGIN", v.passwd AS "4.PASSWORD",
        ((n >> 24) & 255) || '.' || ((n >> 16) & 255) || '.' || ((n >> 8) & 255) || '.' || (n & 255) AS "4.IP",
        ((m >> 24) & 255) || '.' || ((m >> 16) & 255) || '.' || ((m >> 8) & 255) || '.' || (m & 255) AS "4.NETMASK",
        nas_ip AS "4.NAS_IP", nas_mac AS "4.NAS_MAC", community AS "4.NAS_MNG_PASSWORD", nas_id::VARCHAR AS "4.NAS_NAME",
        port_name AS "4.PORT", coalesce(outer_vlan, 1)::VARCHAR AS "4.SERVER_VLAN",
        coalesce(inner_vlan, 1)::VARCHAR AS "4.VLAN", left(t.title, 60) AS "4.TP_NAME"
    FROM services v
    JOIN (SELECT * FROM subscribers LEFT JOIN places USING (house_id)) a USING (uid)
    JOIN grouped g USING (uid) LEFT JOIN bill b USING (uid) LEFT JOIN settings ON nas_id = device_id
    LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = v.tariff_code
), cleaned AS (
    SELECT login_id, uid, record_key, name, secret, field, array_to_string(list_filter(
        regexp_extract_all(regexp_replace(text, '[\t\r\n]', ' ', 'g'), '[\pL0-9_]+|[^\pL0-9_]+'),
        lambda word: word != 'NULL'
    ), '') AS text
    FROM (UNPIVOT records ON COLUMNS('^\d\.') INTO NAME field VALUE text)
)
SELECT login_id, uid, record_key, name AS login, concat(
    name, chr(9), if(secret NOT IN ('', '0'), secret, '-'), chr(9),
    string_agg(field || '="' || text || '"' || chr(9), '' ORDER BY field)
) AS line
FROM cleaned
WHERE text NOT IN ('', '0') AND name NOT IN ('', '0') AND NOT regexp_matches(secret, '[\t\r\n]')
GROUP BY login_id, uid, record_key, name, secret
