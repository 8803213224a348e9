-- The first hundred live services whose account login and tariff match.
SELECT row_number() OVER (ORDER BY uid, login_id) AS position, uid, login_id,
    s.login AS account_login, v.login AS service_login, v.tariff_code
FROM subscribers s JOIN service_logins v USING (uid)
WHERE archived = 0 AND s.login LIKE '%a_%' AND v.tariff_code IN (5, 7, 12)
ORDER BY position
LIMIT 100
