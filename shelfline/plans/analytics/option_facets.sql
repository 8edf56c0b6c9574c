-- Current products per category and option.
WITH latest AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_ts DESC, row_id) = 1
),
pairs AS (
    SELECT DISTINCT url, marketplace, category_breadcrumb, stock, price,
        lower(trim(option.key, ' ')) AS option_key, lower(trim(option.value, ' ')) AS option_value
    FROM (SELECT *, unnest(options) AS option FROM latest)
)
SELECT marketplace, category_breadcrumb, option_key, option_value,
    count(*) AS product_count,
    count(*) FILTER (stock > 0) AS in_stock,
    min(price) FILTER (price > 0) AS min_price
FROM pairs
WHERE category_breadcrumb IS NOT NULL AND option_key <> '' AND option_value <> ''
GROUP BY ALL
