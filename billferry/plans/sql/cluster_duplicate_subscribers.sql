-- The transitive closure of shared e-mails, mobiles and passports.
WITH RECURSIVE people AS (
    SELECT *, lower(trim(email, ' ')) AS mail, regexp_replace(mobile, '[^0-9]', '', 'g') AS digits FROM subscribers
), marks AS (
    SELECT uid, ['email', mail] AS mark FROM people WHERE contains(mail, '@') AND mail != 'none@example.org'
    UNION ALL
    SELECT uid, ['mobile', digits] FROM people WHERE length(digits) >= 7 AND trim(digits, '0') != ''
    UNION ALL
    SELECT uid, ['passport', passport_series, passport_no]
    FROM people WHERE passport_series != '' AND regexp_matches(passport_no, '[1-9]')
), links AS (
    SELECT DISTINCT a.uid AS here, b.uid AS there FROM marks a JOIN marks b USING (mark)
), reached AS (
    SELECT uid, uid AS other FROM subscribers
    UNION
    SELECT uid, there FROM reached JOIN links ON here = other
)
SELECT uid, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY uid
