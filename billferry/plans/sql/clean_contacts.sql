-- Each subscriber's phone, the mobile behind it and its mailbox name.
WITH marked AS (
    SELECT uid, phone AS typed, email, nullif(nullif(strpos(phone, '_'), 0), length(phone)) AS cut,
        list_filter(regexp_split_to_array(email, '[ \t\n\v\f\r]'), lambda run: contains(run[2:], '@'))[1] AS run
    FROM subscribers
)
SELECT uid, replace(coalesce(left(typed, cut - 1), typed), ',', '') AS phone, substr(typed, cut + 1) AS mobile,
    coalesce(regexp_replace(run, '@[^@]*$', ''), email) AS mailbox
FROM marked
