-- Logins, names, contracts and passports in the target's formats.
SELECT uid, regexp_replace(s.login, '[ \t\n\v\f\r]', '', 'g') AS login,
    coalesce(lower(left(s.login, 20)), '') AS short_login,
    left(s.fio, 120) AS fio, coalesce(length(s.fio) > 120, false) AS fio_cut, replace(contract, '-', '') AS contract,
    coalesce(passport_series || '-' || passport_no, '') AS passport_strict,
    concat(passport_series, ' ', passport_no) AS passport_loose
FROM subscribers s
