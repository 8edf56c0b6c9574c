-- Every page of every closed and open price range.
WITH RECURSIVE known AS (
    SELECT *, if(marketplace = 'T', 6000, 800) AS cap
    FROM offers
    WHERE marketplace IN ('T', 'B') AND category IS NOT NULL AND price >= 0
),
-- Each offer follows its price down the halves for as long as its range is over the cap.
descent AS (
    SELECT offer_id, marketplace, category, price, cap, 0 AS depth,
        0::BIGINT AS lo, 10000000::BIGINT AS hi,
        count(*) OVER (PARTITION BY marketplace, category) AS n
    FROM known
    WHERE price <= 10000000
    UNION ALL
    SELECT offer_id, marketplace, category, price, cap, depth + 1,
        if(price <= (lo + hi) // 2, lo, (lo + hi) // 2 + 1),
        if(price <= (lo + hi) // 2, (lo + hi) // 2, hi),
        count(*) OVER (PARTITION BY marketplace, category, lo, price <= (lo + hi) // 2)
    FROM descent
    WHERE n > cap AND lo < hi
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
),
ranges AS (
    SELECT DISTINCT marketplace, category, cap, lo, hi, n FROM descent WHERE n <= cap OR lo = hi
    UNION ALL
    SELECT marketplace, category, cap, lo, NULL, n FROM widened
),
pages AS (
    SELECT *, if(marketplace = 'T', 60, 40) AS size, unnest(range(0, n, size)) AS start FROM ranges
)
SELECT
    if(
        marketplace = 'T',
        concat('https://t.example/p/', category, '?page=', start // size + 1,
            '&pmin=', lo, '&pmax=', hi),
        concat('https://b.example/backend/search/products?category=', category,
            '&minPrice=', lo, '&maxPrice=', hi, '&page=', start // size + 1, '&start=', start)
    ) AS url,
    marketplace, category, lo, hi, (start // size + 1)::INT AS page, start,
    least(size, n - start)::INT AS expected, start >= cap AS beyond_cap
FROM pages
