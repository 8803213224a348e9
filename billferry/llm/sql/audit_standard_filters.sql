-- What each of five filters removes from each source, in all 120 orders.
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            IF(len(words) < 200, 'A', ''),
            IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter) WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step,
    count(*) FILTER (arrives AND NOT fails) AS kept,
    count(*) FILTER (arrives AND fails) AS removed,
    count(*) FILTER (NOT arrives AND fails) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (arrives AND fails AND is_good) AS good_lost,
    count(*) FILTER (arrives AND fails AND is_toxic) AS toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM steps GROUP BY part, filter_order, step, letter
