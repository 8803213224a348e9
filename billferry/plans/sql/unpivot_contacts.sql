-- One row per subscriber's phone and mobile.
SELECT * FROM (SELECT uid, unnest([2, 1]) AS type_id, unnest([phone, mobile]) AS contact FROM subscribers)
WHERE replace(contact, ' ', '') != ''
