-- The queue store once T's category slugs are its discovery's start queue.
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
SELECT queue_name, message_id, payload
FROM decoded
WHERE NOT starts_with(queue_name, 't_discovery:start_urls')
UNION ALL
SELECT 't_discovery:start_urls', message_id, slug
FROM decoded
WHERE queue_name = 't_categories:items' AND slug IS NOT NULL
