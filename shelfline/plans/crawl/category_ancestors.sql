-- Each run's pairs of T categories that links within one page connect, by a breadth-first search.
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
nodes AS (SELECT *, replace(entry ->> 'url', 'https://t.example/p/', '') AS slug FROM entries),
links AS (
    SELECT DISTINCT capture_id, parent, slug AS child
    FROM (SELECT capture_id, slug AS parent, unnest(entry -> '$.child[*].id') AS id FROM nodes)
    JOIN nodes USING (capture_id)
    WHERE id = to_json(key) AND parent <> slug
),
reached(capture_id, ancestor, descendant, distance)
USING KEY (capture_id, ancestor, descendant) AS (
    SELECT capture_id, parent, child, 1 FROM links
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT capture_id, ancestor, child AS descendant, distance + 1
        FROM reached JOIN links USING (capture_id)
        WHERE parent = reached.descendant AND child <> ancestor
    ) ANTI JOIN recurring.reached USING (capture_id, ancestor, descendant)
)
SELECT run_ts, ancestor, descendant, min(distance) AS distance
FROM reached JOIN states USING (capture_id)
GROUP BY run_ts, ancestor, descendant
