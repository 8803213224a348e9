-- Subscribers with a mailbox each.
WITH kept AS (
    SELECT * FROM (SELECT * REPLACE (regexp_replace(login, '[ \t\n\v\f\r]', '', 'g') AS login) FROM subscribers)
    WHERE login NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY uid DESC) = 1
), addressed AS (
    SELECT *, list_filter(regexp_split_to_array(email, '[ \t\n\v\f\r]'), lambda run: contains(run[2:], '@'))[1] AS run
    FROM kept
)
SELECT login, uid, if(crypt_method = 1, email_pass, passwd) AS password,
    coalesce(regexp_replace(run, '@[^@]*$', ''), email) AS mailbox, 1 AS mail_domain, email_pass AS mail_password,
    speed_in AS speed, tariff_code, balance
FROM addressed
