-- Each subscriber's id in the target, and the rows that move with it.
WITH cleaned AS (
    SELECT uid, parent_id, company_id, regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login FROM subscribers
), judged AS (
    SELECT *,
        CASE
            WHEN coalesce(login, '') IN ('', '0') THEN 'rejected'
            WHEN uid < max(uid) OVER (PARTITION BY login) THEN 'superseded'
            WHEN known IS NOT NULL THEN 'existing'
            ELSE 'new'
        END AS state
    FROM cleaned LEFT JOIN (SELECT login, min(target_uid) AS known FROM target_users GROUP BY login) USING (login)
), ids AS (
    SELECT *,
        CASE state
            WHEN 'existing' THEN known
            WHEN 'new' THEN (SELECT coalesce(max(target_uid), 0) FROM target_users)
                + row_number() OVER (PARTITION BY state ORDER BY login)
        END AS target_uid,
        IF(state IN ('existing', 'new'), uid, NULL) AS mover
    FROM judged
)
SELECT s.uid, s.login, s.state, s.target_uid, parent.target_uid AS target_parent, company.target_uid AS target_company,
    (SELECT count(*) FROM bills WHERE uid = s.mover) AS bills,
    (SELECT count(DISTINCT pay_id) FROM ledger WHERE uid = s.mover) AS entries,
    (SELECT count(*) FROM service_logins WHERE uid = s.mover) AS services,
    (SELECT count(*) FROM tariff_links WHERE uid = s.mover) AS links,
    (SELECT count(*) FROM attribute_values WHERE uid = s.mover) AS attributes,
    (SELECT count(*) FROM group_links WHERE uid = s.mover) AS memberships,
    (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT pay_id, uid, amount FROM ledger) WHERE uid = s.mover) AS total
FROM ids s
LEFT JOIN ids parent ON parent.uid = nullif(s.parent_id, 0)
LEFT JOIN ids company ON company.uid = nullif(s.company_id, 0)
