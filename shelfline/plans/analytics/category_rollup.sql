-- The current assortment under each node of the category tree.
WITH latest AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_ts DESC, row_id) = 1
),
nodes AS (
    SELECT *, unnest(range(len(names) + 1))::INT AS depth
    FROM (SELECT *, coalesce([c FOR c IN categories IF c IS NOT NULL], []) AS names FROM latest)
)
SELECT marketplace, depth, coalesce(array_to_string(names[1:depth], ' > '), '') AS path,
    count(*) AS product_count,
    count(DISTINCT shop_domain) AS shop_count,
    count(*) FILTER (stock > 0) AS in_stock,
    min(price) FILTER (price > 0) AS min_price,
    max(price) FILTER (price > 0) AS max_price,
    avg(price) FILTER (price > 0) AS mean_price
FROM nodes
GROUP BY ALL
