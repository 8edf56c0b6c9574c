-- The first row loaded for each url.
SELECT row_id, run_ts, count(*) OVER (PARTITION BY url) AS copies,
    name, description, options, url, marketplace, category_breadcrumb, price, strike_price,
    weight, brand, stock, shop_name, shop_domain, image_urls, rating, review_count, view_count,
    sale_count, categories
FROM products
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY row_id) = 1
