-- Observations priced below the product's previous one.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
)
SELECT url, run_ts, price,
    lag(run_ts) OVER history AS previous_run_ts,
    lag(price) OVER history AS previous_price,
    (previous_price - price) / previous_price AS drop_share
FROM observed
WHERE price > 0
WINDOW history AS (PARTITION BY url ORDER BY run_ts)
QUALIFY price < previous_price
