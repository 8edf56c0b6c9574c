-- The open price ranges, doubled on B while they are over the cap.
WITH known AS (
    SELECT *, if(marketplace = 'T', 6000, 800) AS cap
    FROM offers
    WHERE marketplace IN ('T', 'B') AND category IS NOT NULL AND price >= 0
),
doubled AS (
    SELECT marketplace, category, cap, step::INT AS step, 10000000 * (1::BIGINT << step) AS lo,
        count(*) FILTER (price >= 10000000 * (1::BIGINT << step)) AS n
    FROM (SELECT *, unnest(range(40)) AS step FROM known WHERE price >= 10000000)
    GROUP BY marketplace, category, cap, step
),
widened AS (
    SELECT * FROM doubled
    QUALIFY step = 0
        OR marketplace = 'B'
        AND lag(n) OVER (PARTITION BY marketplace, category ORDER BY step) > cap
)
SELECT marketplace, category, step, lo, n, n > cap AS overflow FROM widened
