-- Prices over ten times above or below their category's median.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
),
medians AS (
    SELECT marketplace, category_breadcrumb, run_ts,
        list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM observed
    WHERE price > 0
    GROUP BY ALL
)
SELECT row_id, url, run_ts, price, median_price, if(price > median_price, 'high', 'low') AS side
FROM observed JOIN medians USING (marketplace, category_breadcrumb, run_ts)
WHERE price > 10 * median_price::HUGEINT OR 10 * price::HUGEINT < median_price
