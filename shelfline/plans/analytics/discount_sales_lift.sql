-- Units sold under discounts, against those that each product's regular pace would give.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
),
periods AS (
    SELECT url,
        first_value(marketplace) OVER latest AS marketplace,
        first_value(category_breadcrumb) OVER latest AS category_breadcrumb,
        sale_count - lag(sale_count) OVER history AS units,
        epoch_us(run_ts) - lag(epoch_us(run_ts)) OVER history AS micros,
        coalesce(strike_price > price, false) AS discounted
    FROM observed
    WHERE price > 0 AND sale_count > 0
    WINDOW history AS (PARTITION BY url ORDER BY run_ts),
        latest AS (PARTITION BY url ORDER BY run_ts DESC)
),
compared AS (
    SELECT url, marketplace, category_breadcrumb,
        sum(units) FILTER (discounted) AS sold,
        sum(units::DOUBLE) FILTER (NOT discounted) * sum(micros) FILTER (discounted)
            / sum(micros) FILTER (NOT discounted) AS expected
    FROM periods
    WHERE units >= 0
    GROUP BY ALL
)
SELECT marketplace, category_breadcrumb, count(*) AS urls, sum(sold)::BIGINT AS discounted_units,
    sum(expected) AS expected_units, sum(sold) / nullif(sum(expected), 0) AS lift
FROM compared
WHERE expected IS NOT NULL AND category_breadcrumb IS NOT NULL
GROUP BY ALL
