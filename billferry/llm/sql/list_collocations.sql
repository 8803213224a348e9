-- Each language's 2,000 best phrases of two to four words that occur thirty times or more.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
            )),
            '[^\x20\x09]+'
        ) AS words
    FROM documents
), places AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS place FROM pieces
), counts AS (
    SELECT lang, words[place:place + size - 1] AS gram, count(*) AS f
    FROM places, range(1, 5) AS sizes(size) WHERE place + size - 1 <= len(words) GROUP BY ALL HAVING f >= 30
), inside AS (
    SELECT lang, gram[place:place + size - 1] AS part, max(f) AS longer
    FROM counts, range(1, 4) AS starts(place), range(2, 4) AS sizes(size)
    WHERE size < len(gram) AND place + size - 1 <= len(gram) GROUP BY ALL
), scored AS (
    SELECT c.lang, c.gram, array_to_string(c.gram, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
        CAST(2000000 * CAST(c.f AS HUGEINT) // (head.f + tail.f) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k FROM counts) c
    JOIN counts head ON head.lang = c.lang AND head.gram = c.gram[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM inside WHERE inside.lang = scored.lang AND part = gram AND 100 * longer >= 80 * a)
QUALIFY rank <= 2000
