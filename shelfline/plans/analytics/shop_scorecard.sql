-- One row per shop, from its current products.
WITH latest AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_ts DESC, row_id) = 1
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY marketplace, shop_domain, category_breadcrumb) AS size,
        if(rating BETWEEN 1 AND 5 AND review_count > 0, review_count, NULL) AS reviews
    FROM latest
    WHERE shop_domain IS NOT NULL
)
SELECT marketplace, shop_domain,
    any_value(shop_name ORDER BY run_ts DESC, row_id) AS shop_name,
    count(*) AS product_count,
    count(*) FILTER (stock > 0) AS in_stock,
    count(DISTINCT category_breadcrumb) AS category_count,
    any_value(category_breadcrumb ORDER BY size DESC, category_breadcrumb) AS main_category,
    sum(rating * reviews) / sum(reviews) AS rating
FROM sized
GROUP BY marketplace, shop_domain
