-- The leaves of each T menu in depth-first order, which is the order of the paths to them.
WITH RECURSIVE states AS (
    SELECT DISTINCT capture_id, run_ts,
        regexp_extract(body, '(?s)window\.__cache=(.*?\}\});', 1) AS state
    FROM category_pages
    WHERE marketplace = 'T' AND status BETWEEN 200 AND 299
),
entries AS (
    SELECT capture_id, run_ts, key, min(id) AS place, last(value ORDER BY id) AS entry
    FROM states, json_each(CASE WHEN json_valid(state) THEN state END)
    GROUP BY capture_id, run_ts, key
),
lists AS (
    SELECT capture_id, place AS parent, entry -> 'child' AS list FROM entries
    UNION ALL
    SELECT capture_id, 0, first(entry ORDER BY place) -> 'categories' FROM entries
    WHERE contains(key, '$ROOT_QUERY.categoryAllList')
    GROUP BY capture_id
),
links AS (
    SELECT capture_id, parent, turn, place AS node
    FROM (
        SELECT lists.*, id AS turn, value ->> 'id' AS key FROM lists, json_each(list)
        WHERE json_type(value, 'id') = 'VARCHAR'
    )
    JOIN entries USING (capture_id, key)
),
levels AS (
    SELECT capture_id, node, 1 AS depth FROM links WHERE parent = 0
    UNION
    SELECT capture_id, links.node, depth + 1
    FROM levels JOIN links USING (capture_id)
    WHERE parent = levels.node AND depth <= 50
),
paths AS (
    SELECT capture_id, node, [turn] AS path FROM links
    WHERE parent = 0 AND capture_id NOT IN (SELECT capture_id FROM levels WHERE depth > 50)
    UNION ALL
    SELECT capture_id, links.node, list_append(path, turn)
    FROM paths JOIN links USING (capture_id)
    WHERE parent = paths.node
)
SELECT capture_id, (row_number() OVER (PARTITION BY capture_id ORDER BY path) - 1)::INT AS pos,
    run_ts, replace(entry ->> 'url', 'https://t.example/p/', '') AS category_slug,
    len(path)::INT AS depth
FROM paths JOIN entries USING (capture_id)
WHERE node = place AND (entry ->> 'child') IS NULL AND category_slug IS NOT NULL
