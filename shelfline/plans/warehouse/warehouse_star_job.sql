-- Every product row, with the lowest row id of its shop, category and listing version.
SELECT row_id, run_ts,
    min(row_id) OVER (PARTITION BY marketplace, shop_domain, shop_name) AS shop_id,
    min(row_id) OVER (PARTITION BY marketplace, category_breadcrumb, categories) AS category_id,
    min(row_id) OVER (
        PARTITION BY marketplace, url, name, description, options, weight, brand, image_urls
    ) AS listing_id,
    * EXCLUDE (row_id, run_ts)
FROM products
