-- One record per origin and login, with derived states, address, tariff and speed.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY origin, login ORDER BY uid DESC) = 1
)
SELECT origin, login, uid, passwd AS password, balance,
    CASE WHEN blocked > 0 THEN 4 WHEN origin = 'frozen' THEN 3 ELSE 0 END AS service_state,
    (origin = 'deleted')::INT AS deleted, (origin = 'blocked')::INT AS disabled,
    if(real_ip = 1, framed_ip, local_ip) AS ip, if(s.title != '', s.title, address) AS street,
    d.title AS district, t.title AS tariff_name, t.cost_month AS month_fee,
    CASE WHEN speed_in > 0 THEN ((speed_in::HUGEINT * 10000 + 512) // 1024)::DECIMAL(24, 0) * 0.0001 END AS speed
FROM kept LEFT JOIN houses USING (house_id)
LEFT JOIN dictionaries s ON s.kind = 'street' AND s.code = street_code
LEFT JOIN dictionaries d ON d.kind = 'district' AND d.code = district_code
LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = tariff_code
