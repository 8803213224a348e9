-- Each subscriber's groups and the main one.
WITH members AS (
    SELECT uid, list_sort(list(DISTINCT coalesce(g.group_code, 0))) AS codes
    FROM subscribers LEFT JOIN group_links g USING (uid) GROUP BY uid
), chosen AS (
    SELECT *, list_filter([2, 7, 5, 6], lambda code: list_contains(codes, code))[1] AS preferred FROM members
)
SELECT uid, array_to_string(codes, ',') AS gids, coalesce(preferred, codes[1]) AS gid,
    coalesce(preferred::VARCHAR, title) AS gid_name
FROM chosen LEFT JOIN dictionaries g ON g.kind = 'group' AND g.code = codes[1]
