-- One row per person: the first account in rank, the best contact data, and the sums over all its accounts.
WITH RECURSIVE people AS (
    SELECT *, lower(trim(email, ' ')) AS mail, regexp_replace(mobile, '[^0-9]', '', 'g') AS digits,
        contains(mail, '@') AND mail != 'none@example.org' AS has_email,
        length(digits) >= 7 AND trim(digits, '0') != '' AS has_mobile,
        passport_series != '' AND regexp_matches(passport_no, '[1-9]') AS has_passport
    FROM subscribers
), marks AS (
    SELECT uid, ['email', mail] AS mark FROM people WHERE has_email
    UNION ALL
    SELECT uid, ['mobile', digits] FROM people WHERE has_mobile
    UNION ALL
    SELECT uid, ['passport', passport_series, passport_no] FROM people WHERE has_passport
), links AS (
    SELECT DISTINCT a.uid AS here, b.uid AS there FROM marks a JOIN marks b USING (mark)
), reached AS (
    SELECT uid, uid AS other FROM subscribers
    UNION
    SELECT uid, there FROM reached JOIN links ON here = other
), members AS (
    SELECT *,
        row_number() OVER (ORDER BY coalesce(status_code IN (1, 4) AND deleted_at IS NULL, false) DESC, uid DESC) AS place
    FROM people
    JOIN (SELECT uid, min(other) AS person FROM reached GROUP BY uid) USING (uid)
    LEFT JOIN (SELECT uid, count(*) AS own_bills, sum(deposit) AS own_deposit FROM bills GROUP BY uid) USING (uid)
    LEFT JOIN (SELECT uid, count(*) AS own_services FROM service_logins GROUP BY uid) USING (uid)
    LEFT JOIN (
        SELECT uid, count(*) AS own_entries, sum(amount) AS own_total
        FROM (SELECT DISTINCT pay_id, uid, amount FROM ledger) GROUP BY uid
    ) USING (uid)
)
SELECT first(uid ORDER BY place) AS uid, count(*) AS members,
    first(login ORDER BY place) AS login, first(fio ORDER BY place) AS fio,
    first(email ORDER BY place) FILTER (has_email) AS email,
    first(mobile ORDER BY place) FILTER (has_mobile) AS mobile,
    first(passport_series ORDER BY place) FILTER (has_passport) AS passport_series,
    first(passport_no ORDER BY place) FILTER (has_passport) AS passport_no,
    coalesce(sum(balance), 0) AS balance,
    CAST(coalesce(sum(own_bills), 0) AS BIGINT) AS bills,
    CAST(coalesce(sum(own_services), 0) AS BIGINT) AS services,
    CAST(coalesce(sum(own_entries), 0) AS BIGINT) AS entries,
    coalesce(sum(own_deposit), 0) AS deposit, coalesce(sum(own_total), 0) AS total
FROM members GROUP BY person
