-- The complete two-line entries of the router listings.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'routers'
), pairs AS (
    SELECT a.file_name, a.line_no,
        regexp_extract(a.line, '^ *(\d{1,9}) +;;; +(.*[^ ]) *$', ['number', 'remark']) AS h,
        regexp_extract(b.line, '^ +(\w+) +(\w+) +(?:(.*?) +)?(\w+) +(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}) *$',
            ['login', 'service', 'password', 'profile', 'ip']) AS d
    FROM lines a JOIN lines b ON b.file_name = a.file_name AND b.line_no = a.line_no + 1
)
SELECT file_name, line_no, h.number::BIGINT AS entry_no, h.remark AS remark, unnest(d)
FROM pairs
WHERE h.number != '' AND d.login != ''
