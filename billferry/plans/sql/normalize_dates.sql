-- Each sign-up date under the five date rules.
WITH dates AS (
    SELECT uid, add_date AS d, regexp_extract(d, '\d\d\.\d\d\.\d{4}') AS found, replace(d, ' ', '') AS tight
    FROM subscribers
), readings AS (
    SELECT uid, 'file' AS date_rule, d AS fallback,
        CASE WHEN regexp_full_match(d, '\d\d[.-]\d\d[.-]\d{4}') THEN d[7:10] || '-' || d[4:5] || '-' || d[1:2] END AS iso
    FROM dates
    UNION ALL
    SELECT uid, 'export', d,
        CASE
            WHEN regexp_matches(d, '^\d{4}-\d\d-\d\d') THEN left(d, 10)
            WHEN regexp_matches(d, '^\d\d?\.\d\d?\.\d{4}') THEN left(split_part(d, '.', 3), 4)
                || '-' || lpad(split_part(d, '.', 2), 2, '0') || '-' || lpad(split_part(d, '.', 1), 2, '0')
        END
    FROM dates
    UNION ALL
    SELECT uid, 'passport', d,
        CASE
            WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d') THEN d
            WHEN regexp_full_match(d, '\d\d\.\d\d\.\d{4}') THEN d[7:10] || '-' || d[4:5] || '-' || d[1:2]
            WHEN regexp_full_match(d, '\d\d\.\d\d\.\d\d')
                THEN if(d[7:8] > '30', '19', '20') || d[7:8] || '-' || d[4:5] || '-' || d[1:2]
        END
    FROM dates
    UNION ALL
    SELECT uid, 'card', '0000-00-00', if(found != '', found[7:10] || '-' || found[4:5] || '-' || found[1:2], NULL)
    FROM dates
    UNION ALL
    SELECT uid, 'expiry', NULL,
        CASE WHEN regexp_full_match(tight, '\d\d\.\d\d\.\d{4}') AND try_strptime(tight, '%d.%m.%Y') > '0001-01-01'
            THEN tight[7:10] || '-' || tight[4:5] || '-' || tight[1:2] END
    FROM dates
)
SELECT uid, date_rule, coalesce(iso, fallback) AS iso_date, iso IS NOT NULL AS recognised FROM readings
