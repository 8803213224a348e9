-- The state of each login of either side.
WITH sources AS (
    SELECT regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS name, count(*) AS n, max(uid) AS uid
    FROM subscribers WHERE name NOT IN ('', '0') GROUP BY name
)
SELECT coalesce(name, t.login) AS login,
    CASE
        WHEN name = t.login THEN 'both'
        WHEN lower(name) IN (SELECT lower(login) FROM target_users) THEN 'case_only'
        WHEN lower(t.login) IN (SELECT lower(name) FROM sources) THEN 'case_only'
        WHEN name IS NULL THEN 'target_only'
        ELSE 'source_only'
    END AS state,
    coalesce(n, 0) AS source_count, uid, target_uid
FROM sources FULL JOIN target_users t ON t.login = name
