-- Each subscriber's stored and typed speed.
SELECT uid,
    CASE WHEN speed_in > 0 THEN ((speed_in::HUGEINT * 10000 + 512) // 1024)::DECIMAL(24, 0) * 0.0001 END AS megabits,
    nullif(replace(regexp_extract(speed_text, '^(\d{1,14}(?:[.,]\d{1,6})?)(?: \D*)?$', 1), ',', '.'), '') AS typed,
    CASE WHEN coalesce(trim(speed_text, ' '), '') = '' THEN 'missing' WHEN typed IS NULL THEN 'unparsed'
        WHEN typed = speed_text THEN 'ok' ELSE 'changed' END AS typed_status
FROM subscribers
