-- What each run holds once the feed files without a bad line are added to the products.
WITH judged AS (
    SELECT file_path, record,
        timezone('UTC', try_strptime(
            regexp_extract(file_path, '(?:^|/)(\d{8}-\d{6})/[^/]*$', 1), '%Y%m%d-%H%M%S'
        )) AS run_ts,
        coalesce(trim(line, E' \t\r\n'), '') <> '' AS has_content,
        json_type(record) IS DISTINCT FROM 'OBJECT'
        OR list_has_any(
            json_type(record, ['name', 'description', 'url', 'marketplace', 'category_breadcrumb',
                               'weight', 'brand', 'shop_name', 'shop_domain']),
            ['BOOLEAN', 'ARRAY', 'OBJECT'])
        OR list_has_any(
            json_type(record, ['options', 'image_urls', 'categories']),
            ['BOOLEAN', 'OBJECT', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'])
        OR list_has_any(json_type(record, ['rating']), ['BOOLEAN', 'ARRAY', 'OBJECT', 'VARCHAR'])
        OR len(list_filter(
            json_extract(record, ['price', 'strike_price', 'stock', 'review_count', 'view_count',
                                  'sale_count']),
            lambda value: json_type(value) <> 'NULL' AND (
                json_type(value) NOT LIKE '%BIGINT' OR try_cast(value::VARCHAR AS BIGINT) IS NULL)
        )) > 0 AS is_bad
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS record FROM feed_lines)
),
sound AS (
    SELECT * FROM judged
    WHERE has_content
    QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_path)
),
stored AS (
    SELECT run_ts, marketplace, NULL AS file_path, url, len(options) AS options, price FROM products
    UNION ALL
    SELECT run_ts, record ->> 'marketplace', file_path, record ->> 'url',
        json_array_length(record, 'options'), (record ->> 'price')::BIGINT
    FROM sound
)
SELECT run_ts, marketplace, count(*) AS row_count, count(file_path) AS loaded_rows,
    count(DISTINCT file_path) AS files, count(*) AS unique_ids, count(DISTINCT url) AS urls,
    count(*) FILTER (options > 0) AS with_options, avg(price) FILTER (price > 0) AS mean_price
FROM stored
GROUP BY run_ts, marketplace
