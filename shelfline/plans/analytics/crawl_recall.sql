-- The share of each category's products that a run caught, among those seen before and after it.
WITH listed AS (SELECT * FROM products WHERE url IS NOT NULL),
sightings AS (SELECT DISTINCT marketplace, url, run_ts, true AS is_seen FROM listed),
lives AS (
    SELECT marketplace, url, min(run_ts) AS first_ts, max(run_ts) AS last_ts,
        first(category_breadcrumb ORDER BY run_ts DESC, row_id)
            FILTER (category_breadcrumb IS NOT NULL) AS category_breadcrumb
    FROM listed
    GROUP BY marketplace, url
),
counted AS (
    SELECT marketplace, category_breadcrumb, run_ts, count(is_seen) AS seen,
        count(*) FILTER (first_ts < run_ts AND run_ts < last_ts) AS spanning,
        count(*) FILTER (first_ts < run_ts AND run_ts < last_ts AND is_seen IS NULL) AS missed
    FROM lives
    JOIN (SELECT DISTINCT marketplace, run_ts FROM listed) USING (marketplace)
    LEFT JOIN sightings USING (marketplace, url, run_ts)
    WHERE category_breadcrumb IS NOT NULL
    GROUP BY ALL
)
SELECT *, (spanning - missed) / nullif(spanning, 0) AS recall,
    seen / nullif(recall, 0) AS estimated_size
FROM counted
