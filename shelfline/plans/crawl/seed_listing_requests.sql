-- The two opening listing requests of each queued category.
WITH trimmed AS (
    SELECT DISTINCT *, trim(payload, E' \t\r\n') AS text FROM queue_messages
),
parsed AS (
    SELECT *, if(text LIKE '{%' AND json_valid(text), text, NULL)::JSON AS doc FROM trimmed
),
decoded AS (
    SELECT *,
        if(text NOT LIKE '{%', nullif(text, ''), NULL) AS plain,
        if(json_type(doc, 'url') = 'VARCHAR', nullif(doc ->> 'url', ''), NULL) AS url,
        if(json_type(doc, 'category_slug') = 'VARCHAR', nullif(doc ->> 'category_slug', ''), NULL)
            AS slug
    FROM parsed
),
ranges AS (
    SELECT message_id, upper(queue_name[1]) AS marketplace,
        if(marketplace = 'T', coalesce(plain, url), string_split(coalesce(plain, url), '/')[-1])
            AS category,
        unnest([0, 10000000])::BIGINT AS lo, unnest([10000000, NULL])::BIGINT AS hi
    FROM decoded
    WHERE queue_name IN ('t_discovery:start_urls', 'b_discovery:start_urls')
)
SELECT message_id, lo, hi, marketplace, category,
    if(
        marketplace = 'T',
        concat('https://t.example/p/', category, '?page=1&pmin=', lo, '&pmax=', hi),
        concat('https://b.example/backend/search/products?category=', category,
            '&minPrice=', lo, '&maxPrice=', hi, '&page=1&start=0')
    ) AS url
FROM ranges
WHERE category <> ''
