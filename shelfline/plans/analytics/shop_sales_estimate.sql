-- Units sold and turnover per shop and run.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
),
gains AS (
    SELECT *, sale_count - lag(sale_count) OVER (PARTITION BY url ORDER BY run_ts) AS gain
    FROM observed
    WHERE shop_domain IS NOT NULL AND price > 0 AND sale_count > 0
),
sold AS (
    SELECT marketplace, shop_domain, run_ts, min(gain) AS gain, min(price) AS price
    FROM gains
    WHERE gain > 0
    GROUP BY marketplace, shop_domain, run_ts, category_breadcrumb, sale_count, review_count,
        view_count
)
SELECT marketplace, shop_domain, run_ts,
    count(*) AS selling_products, sum(gain)::BIGINT AS units, sum(gain::DOUBLE * price) AS turnover
FROM sold
GROUP BY ALL
