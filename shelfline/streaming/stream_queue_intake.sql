-- The deliveries, messages and usable messages of each queue.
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
)
SELECT queue_name,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (coalesce(plain, url, slug) IS NOT NULL) AS usable,
    min(pushed_at) AS first_pushed_at,
    max(pushed_at) AS last_pushed_at
FROM queue_messages JOIN decoded USING (message_id, queue_name, pushed_at)
GROUP BY queue_name
