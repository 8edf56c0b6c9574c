-- Each worker's load and failures, beside those of its peers in the same stage and run.
WITH captures AS (
    SELECT DISTINCT 'category' AS stage, * FROM category_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'listing' AS stage, * FROM listing_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'detail' AS stage, * FROM detail_replies
),
workers AS (
    SELECT stage, run_ts, marketplace, worker,
        count(*) AS responses,
        count(*) - count(*) FILTER (status BETWEEN 200 AND 299 OR status = 422) AS errors,
        count(*) FILTER (status = 429) AS throttled,
        min(captured_at) AS first_at,
        max(captured_at) AS last_at
    FROM captures
    GROUP BY ALL
)
SELECT *,
    responses / avg(responses) OVER crawl AS relative_load,
    errors / responses AS error_share,
    (sum(errors) OVER crawl - errors) / nullif(sum(responses) OVER crawl - responses, 0)
        AS peer_error_share
FROM workers
WINDOW crawl AS (PARTITION BY stage, run_ts, marketplace)
