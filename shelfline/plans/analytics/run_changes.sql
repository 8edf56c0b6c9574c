-- Products added, removed or changed between successive runs.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY marketplace ORDER BY run_ts) AS run FROM observed
),
earlier AS (
    SELECT marketplace, run + 1 AS run, url, row_id, price, stock FROM numbered
)
SELECT marketplace, runs.run_ts, url,
    CASE WHEN earlier.row_id IS NULL THEN 'added'
         WHEN later.row_id IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    earlier.price AS old_price, later.price AS new_price,
    earlier.stock AS old_stock, later.stock AS new_stock
FROM earlier
FULL JOIN numbered AS later USING (marketplace, run, url)
JOIN (SELECT DISTINCT marketplace, run, run_ts FROM numbered) AS runs USING (marketplace, run)
WHERE run > 1 AND (
    change <> 'changed'
    OR earlier.price IS DISTINCT FROM later.price
    OR earlier.stock IS DISTINCT FROM later.stock
)
