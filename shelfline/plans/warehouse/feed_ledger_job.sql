-- Every feed file and its fate: one line that is no object of the product's types rejects it.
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
)
SELECT file_path, run_ts,
    CASE WHEN bool_or(has_content AND is_bad) THEN 'rejected' ELSE 'loaded' END AS status,
    count(*) FILTER (has_content) AS lines,
    count(*) FILTER (has_content AND is_bad) AS bad_lines
FROM judged
GROUP BY file_path, run_ts
