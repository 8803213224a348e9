-- All subscribers, in text order of their id.
SELECT uid::VARCHAR AS record_key, row_number() OVER (ORDER BY uid::VARCHAR) AS position,
    CASE WHEN is_printed THEN count(*) FILTER (is_printed) OVER (ORDER BY uid::VARCHAR) END AS line_no,
    regexp_replace(coalesce(login, ''), '[ \t\n\v\f\r]', '', 'g') AS login, if(passwd NOT IN ('', '0'), passwd, '-') AS password,
    CASE WHEN created BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(created * 1000000)::DATE END AS registered,
    blocked AS disabled, framed_ip AS ip, tariff_code, balance
FROM (SELECT *, NOT regexp_matches(coalesce(passwd, ''), '[\t\r\n]') AS is_printed FROM subscribers)
WHERE uid != 0
