-- Responses by stage, run, marketplace and outcome.
WITH captures AS (
    SELECT DISTINCT 'category' AS stage, * FROM category_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'listing' AS stage, * FROM listing_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'detail' AS stage, * FROM detail_replies
)
SELECT stage, run_ts, marketplace,
    CASE WHEN status BETWEEN 200 AND 299 THEN 'ok' WHEN status = 422 THEN 'empty' ELSE 'error' END
        AS outcome,
    count(*) AS responses,
    count(DISTINCT url) AS urls,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY stage, run_ts, marketplace) AS share
FROM captures
GROUP BY stage, run_ts, marketplace, outcome
