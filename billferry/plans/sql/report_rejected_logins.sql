-- The subscribers that a strict export loses.
WITH judged AS (
    SELECT uid, login, regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS name,
        max(uid) OVER (PARTITION BY name) AS newest,
        CASE
            WHEN coalesce(name, '') IN ('', '0') THEN 'missing'
            WHEN starts_with(name, chr(0)) THEN 'nul'
            WHEN regexp_matches(name, '\d-\d') THEN 'range'
            WHEN uid < newest THEN 'superseded'
        END AS reason
    FROM subscribers
)
SELECT uid, login, reason, if(reason = 'superseded', newest, NULL) AS kept_uid FROM judged WHERE reason IS NOT NULL
