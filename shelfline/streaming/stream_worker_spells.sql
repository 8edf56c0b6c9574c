-- Each worker's captures, cut wherever it idles for over seven seconds.
WITH gaps AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (
        PARTITION BY marketplace, worker ORDER BY captured_at
    ) AS gap
    FROM (SELECT DISTINCT * FROM detail_replies)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7000000) OVER (
        PARTITION BY marketplace, worker ORDER BY captured_at
    ) AS spell
    FROM gaps
)
SELECT marketplace, worker, min(captured_at) AS started_at, max(captured_at) AS ended_at,
    count(*) AS responses,
    count(*) - count(*) FILTER (status BETWEEN 200 AND 299 OR status = 422) AS errors
FROM numbered
GROUP BY marketplace, worker, spell
