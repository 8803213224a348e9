-- Live subscribers with their tariff at the move and the next change.
WITH listed AS (
    SELECT * FROM tariff_links WHERE tariff_code IN (SELECT code FROM dictionaries WHERE kind = 'tariff')
), past AS (
    SELECT * FROM listed WHERE assigned_at < '2025-06-01'
), live AS (
    SELECT * FROM subscribers
    WHERE status_code IN (1, 4) AND deleted_at IS NULL AND uid IN (SELECT uid FROM past WHERE tariff_code != 28)
), kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM live)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), present AS (
    SELECT * FROM past
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY assigned_at DESC, link_id DESC) = 1
), coming AS (
    SELECT * FROM tariff_links WHERE assigned_at > '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY assigned_at, link_id) = 1
), service AS (
    SELECT * FROM service_logins
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY login_id DESC) = 1
)
SELECT k.login, uid, k.passwd AS password, balance, p.tariff_code, t.title AS tariff_name,
    c.assigned_at AS change_at, n.title AS change_name, ip_text AS ip
FROM kept k JOIN present p USING (uid) LEFT JOIN coming c USING (uid) LEFT JOIN service USING (uid)
LEFT JOIN dictionaries t ON t.kind = 'tariff' AND t.code = p.tariff_code
LEFT JOIN dictionaries n ON n.kind = 'tariff' AND n.code = c.tariff_code
