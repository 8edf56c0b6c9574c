-- Each url's latest observation, with the number of runs that saw the url.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
)
SELECT row_id, run_ts, count(*) OVER (PARTITION BY url) AS runs, * EXCLUDE (row_id, run_ts)
FROM observed
QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_ts DESC) = 1
