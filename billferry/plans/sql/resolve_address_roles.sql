-- The installation and account addresses of each live service.
WITH places AS (
    SELECT house_id, c.title AS city, s.title AS street, building, zip
    FROM houses
    LEFT JOIN dictionaries s ON s.kind = 'street' AND s.code = street_code
    LEFT JOIN dictionaries c ON c.kind = 'city' AND c.code = s.ref_code
)
SELECT login_id, uid,
    if(acct_type = 1, v.city, coalesce(a.city, '')) AS city,
    if(acct_type = 1, v.street, coalesce(a.street, '')) AS street,
    if(acct_type = 1, v.building, coalesce(a.building, '')) AS building,
    if(acct_type = 1, v.flat, coalesce(a.flat, '')) AS flat,
    if(acct_type = 1, v.zip, coalesce(a.zip, '')) AS zip,
    coalesce(a.city, '') AS company_city,
    coalesce(a.street, '') AS company_street,
    coalesce(a.building, '') AS company_building,
    coalesce(a.flat, '') AS company_flat,
    coalesce(a.zip, '') AS company_zip
FROM (SELECT * FROM service_logins LEFT JOIN places USING (house_id)) v
JOIN (SELECT * FROM subscribers LEFT JOIN places USING (house_id)) a USING (uid)
WHERE archived = 0
