-- The share of rows that fill each product field.
WITH flags AS (
    SELECT marketplace AS site, run_ts,
        coalesce(trim(COLUMNS([
            'name', 'description', 'url', 'marketplace', 'category_breadcrumb', 'weight', 'brand',
            'shop_name', 'shop_domain'
        ]), E' \t\r\n'), '') = '' AS '\0',
        coalesce(len(COLUMNS(['options', 'image_urls', 'categories'])), 0) = 0 AS '\0',
        COLUMNS([
            'price', 'strike_price', 'stock', 'rating', 'review_count', 'view_count', 'sale_count'
        ]) IS NULL AS '\0'
    FROM products
),
counts AS (
    SELECT site AS marketplace, run_ts, field_name,
        count(*) AS row_count,
        count(*) FILTER (is_missing) AS missing,
        count(*) FILTER (NOT is_missing) / count(*) AS filled_share
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (site, run_ts)) INTO NAME field_name VALUE is_missing)
    GROUP BY ALL
)
SELECT *,
    lag(filled_share) OVER (PARTITION BY marketplace, field_name ORDER BY run_ts) AS previous_share
FROM counts
