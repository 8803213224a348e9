-- Every filled position of the two packed columns.
WITH packed AS (
    SELECT uid, packed_column, string_split(text, '||') AS pieces
    FROM (UNPIVOT subscribers ON otherinfo, pinfo INTO NAME packed_column VALUE text)
)
SELECT * FROM (
    SELECT uid, packed_column, generate_subscripts(pieces, 1) - 1 AS position, unnest(pieces) AS piece FROM packed
)
WHERE piece != ''
