-- Each category's ten fastest sellers.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
),
growth AS (
    SELECT url,
        last(marketplace ORDER BY run_ts) AS marketplace,
        last(category_breadcrumb ORDER BY run_ts) AS category_breadcrumb,
        last(sale_count ORDER BY run_ts) - first(sale_count ORDER BY run_ts) AS units,
        (epoch_us(max(run_ts)) - epoch_us(min(run_ts))) / 1e6 / 86400 AS days
    FROM observed
    WHERE sale_count > 0
    GROUP BY url
)
SELECT marketplace, category_breadcrumb,
    row_number() OVER (
        PARTITION BY marketplace, category_breadcrumb ORDER BY units / days DESC, url
    )::INT AS place,
    url, units, units / days AS units_per_day
FROM growth
WHERE units > 0 AND category_breadcrumb IS NOT NULL
QUALIFY place <= 10
