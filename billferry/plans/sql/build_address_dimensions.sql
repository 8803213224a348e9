-- Each subscriber's street and building, numbered in text order.
WITH places AS (
    SELECT uid, title AS street, building, title IS NULL OR building IS NULL AS incomplete
    FROM subscribers LEFT JOIN houses USING (house_id)
    LEFT JOIN dictionaries s ON s.kind = 'street' AND s.code = street_code
)
SELECT uid, street, building, if(street IS NULL, NULL, dense_rank() OVER (ORDER BY street NULLS LAST)) AS street_id,
    if(incomplete, 0, dense_rank() OVER (ORDER BY incomplete, street, building)) AS location_id
FROM places
