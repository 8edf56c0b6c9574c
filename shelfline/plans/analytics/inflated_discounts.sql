-- Crossed-out prices above every earlier price of the product.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
)
SELECT now.url, now.run_ts, now.price, now.strike_price,
    max(earlier.price) AS highest_before,
    (now.strike_price - now.price) / now.strike_price AS claimed_discount,
    (max(earlier.price) - now.price) / max(earlier.price) AS real_discount
FROM observed AS now
JOIN observed AS earlier ON earlier.url = now.url AND earlier.run_ts < now.run_ts
WHERE now.price > 0 AND earlier.price > 0 AND now.strike_price > now.price
GROUP BY now.url, now.run_ts, now.price, now.strike_price
HAVING now.strike_price > max(earlier.price)
