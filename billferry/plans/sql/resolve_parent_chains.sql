-- Walk down from every top folder; whoever isn't reached is in or under a loop.
WITH RECURSIVE reached AS (
    SELECT uid, if(coalesce(parent_id, 0) = 0, 'rooted', 'orphaned') AS state, uid AS root_uid, 0 AS depth
    FROM subscribers WHERE coalesce(parent_id, 0) = 0 OR parent_id NOT IN (SELECT uid FROM subscribers)
    UNION ALL
    SELECT s.uid, state, root_uid, depth + 1 FROM reached r JOIN subscribers s ON s.parent_id = r.uid AND r.uid != 0
)
SELECT uid, coalesce(state, 'loop') AS state, root_uid, depth,
    nullif(count(root_uid) OVER (PARTITION BY root_uid), 0) AS tree_size
FROM subscribers LEFT JOIN reached USING (uid)
