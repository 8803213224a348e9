-- All bills after each login's last balance line.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM file_lines WHERE feed = 'balances'
), cells AS (
    SELECT file_name, line_no,
        regexp_replace(regexp_replace(split_part(line, chr(9), 1), '^[''"]', ''), '[''"]$', '') AS login,
        regexp_replace(regexp_replace(split_part(line, chr(9), 2), '^[''"]', ''), '[''"]$', '') AS sum
    FROM lines
), sums AS (
    SELECT *, CASE WHEN regexp_full_match(sum, '-?\d{1,14}(\.\d{1,6})?') THEN sum::DECIMAL(20, 6) END AS amount
    FROM cells WHERE login NOT IN ('', '0')
), newest AS (
    SELECT * FROM sums
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT b.bill_id, uid, coalesce(amount, b.deposit) AS deposit,
    coalesce(amount, b.deposit) IS DISTINCT FROM b.deposit AS changed
FROM bills b LEFT JOIN subscribers USING (uid) LEFT JOIN newest USING (login)
