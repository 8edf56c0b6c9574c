-- Each current product's grams and price per kilogram.
WITH latest AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_ts DESC, row_id) = 1
),
pieces AS (
    SELECT *, [piece FOR piece IN string_split(weight, ' ') IF piece <> ''] AS parts FROM latest
)
SELECT url, marketplace, weight,
    CASE WHEN len(parts) <= 2 AND regexp_full_match(parts[1], '[0-9]+(\.[0-9]+)?')
         THEN parts[1]::DOUBLE * if(parts[2] = 'KILOGRAM', 1000, 1) END AS grams,
    if(price > 0 AND grams > 0, price::DOUBLE * 1000 / grams, NULL) AS price_per_kg
FROM pieces
