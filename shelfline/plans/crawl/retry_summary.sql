-- Requests that worked at once, after a retry, or never.
WITH captures AS (
    SELECT DISTINCT 'category' AS stage, * FROM category_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'listing' AS stage, * FROM listing_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'detail' AS stage, * FROM detail_replies
),
attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY stage, run_ts, marketplace, url, request_body ORDER BY captured_at, capture_id
    ) AS attempt
    FROM captures
),
requests AS (
    SELECT stage, run_ts, marketplace, count(*) AS tries,
        min(attempt) FILTER (status BETWEEN 200 AND 299 OR status = 422) AS worked
    FROM attempts
    GROUP BY stage, run_ts, marketplace, url, request_body
)
SELECT stage, run_ts, marketplace,
    count(*) AS requests,
    sum(tries)::BIGINT AS attempts,
    count(*) FILTER (worked = 1) AS first_try,
    count(*) FILTER (worked > 1) AS recovered,
    count(*) FILTER (worked IS NULL) AS lost,
    coalesce(sum(tries - worked), 0)::BIGINT AS wasted
FROM requests
GROUP BY ALL
