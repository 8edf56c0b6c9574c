-- The form and work value of each queue message.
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
SELECT message_id, queue_name,
    CASE WHEN coalesce(text, '') = '' THEN 'blank'
         WHEN plain IS NOT NULL THEN 'plain'
         WHEN coalesce(url, slug) IS NOT NULL THEN 'json'
         ELSE 'broken' END AS form,
    coalesce(plain, url, slug) AS work_value
FROM decoded
