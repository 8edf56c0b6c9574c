-- Price quartiles and discounts per category and run.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
),
shelves AS (
    SELECT marketplace, category_breadcrumb, run_ts,
        count(*) AS n,
        list(price ORDER BY price) AS prices,
        count(*) FILTER (strike_price > price) AS discounted,
        avg((strike_price - price) / strike_price) FILTER (strike_price > price) AS mean_discount
    FROM observed
    WHERE price > 0 AND category_breadcrumb IS NOT NULL
    GROUP BY ALL
)
SELECT marketplace, category_breadcrumb, run_ts, n,
    prices[(n + 3) // 4] AS p25, prices[(n + 1) // 2] AS p50, prices[(3 * n + 3) // 4] AS p75,
    discounted, mean_discount
FROM shelves
