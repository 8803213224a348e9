-- The deposits, once all balance files have arrived.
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
)
SELECT b.bill_id, uid, amount AS deposit, file_name, line_no
FROM bills b JOIN subscribers USING (uid) JOIN sums USING (login)
WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.bill_id ORDER BY file_name DESC, line_no DESC) = 1
