-- The first of each request, and every exempt one.
WITH pieces AS (
    SELECT *, string_split(split_part(url, '#', 1), '?') AS halves FROM request_log
),
canonical AS (
    SELECT *, coalesce(dont_filter, false) AS exempt,
        concat_ws('?', halves[1], nullif(array_to_string(list_sort(
            [piece FOR piece IN string_split(array_to_string(halves[2:], '?'), '&') IF piece <> '']
        ), '&'), '')) AS canonical_url
    FROM pieces
)
SELECT min(request_id) AS request_id, stage, http_method, canonical_url, exempt, count(*) AS copies
FROM canonical
GROUP BY stage, http_method, canonical_url, coalesce(body, ''), exempt, if(exempt, request_id, 0)
