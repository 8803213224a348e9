-- Every leftover source login against every leftover target user.
WITH sources AS (
    SELECT regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS name, count(*) AS n, max(uid) AS uid
    FROM subscribers WHERE name NOT IN ('', '0') GROUP BY name
), pairs AS (
    SELECT name, target_uid, login AS target_login, lower(name) AS a, lower(login) AS b
    FROM (SELECT * FROM sources WHERE name NOT IN (SELECT login FROM target_users))
    JOIN (SELECT * FROM target_users WHERE login NOT IN (SELECT name FROM sources))
        ON abs(length(name) - length(login)) <= 1
)
SELECT name AS login, target_uid, target_login, (a != b)::INT AS distance,
    count(*) OVER (PARTITION BY name) AS candidates
FROM pairs
-- levenshtein counts bytes, so it only narrows down the pairs that are compared by code point.
WHERE CASE WHEN levenshtein(a, b) <= 4 THEN list_bool_or(list_transform(range(length(a) + 1), lambda i:
    left(a, i) = left(b, i) AND (a[i + 2:] IN (b[i + 2:], b[i + 1:]) OR a[i + 1:] = b[i + 2:])
)) END
QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, target_uid) = 1
