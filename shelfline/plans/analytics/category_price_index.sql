-- A chained index of the same products, per top category.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY marketplace ORDER BY run_ts) AS run FROM observed
),
links AS (
    SELECT later.marketplace, later.categories[1] AS top_category, later.run_ts,
        count(*) AS pairs, geomean(later.price / earlier.price) AS link
    FROM numbered AS later
    JOIN numbered AS earlier
        ON earlier.url = later.url AND earlier.marketplace = later.marketplace
        AND earlier.run = later.run - 1
    WHERE later.price > 0 AND earlier.price > 0 AND later.categories[1] IS NOT NULL
        AND later.price <= 10 * earlier.price::HUGEINT
        AND earlier.price <= 10 * later.price::HUGEINT
    GROUP BY ALL
)
SELECT *,
    100 * product(link) OVER (PARTITION BY marketplace, top_category ORDER BY run_ts) AS price_index
FROM links
