-- Each product row with the folder of its feed.
SELECT
    concat('feeds/', lower(marketplace), '_products/',
        strftime(make_timestamp(epoch_us(run_ts)), '%Y%m%d-%H%M%S'), '/') AS folder,
    name, description, options, url, marketplace, category_breadcrumb, price, strike_price,
    weight, brand, stock, shop_name, shop_domain, image_urls, rating, review_count, view_count,
    sale_count, categories
FROM products
