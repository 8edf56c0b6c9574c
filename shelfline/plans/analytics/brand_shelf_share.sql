-- Each brand's share of a category in a run.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
),
shelved AS (
    SELECT *, lower(trim(brand, ' ')) AS brand_key,
        count(*) OVER (PARTITION BY marketplace, category_breadcrumb, run_ts) AS shelf_size
    FROM observed
    WHERE category_breadcrumb IS NOT NULL
)
SELECT marketplace, category_breadcrumb, run_ts, brand_key,
    count(*) AS product_count,
    count(DISTINCT shop_domain) AS shop_count,
    count(*) / shelf_size AS share,
    rank() OVER (PARTITION BY marketplace, category_breadcrumb, run_ts ORDER BY count(*) DESC)::INT
        AS place
FROM shelved
WHERE brand_key NOT IN ('', 'no brand')
GROUP BY marketplace, category_breadcrumb, run_ts, brand_key, shelf_size
