-- The requests that each category takes, and the offers that the cap hides.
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
ranges AS (
    SELECT marketplace, category, cap, n, n > cap AND lo < hi AS split
    FROM (SELECT DISTINCT marketplace, category, cap, lo, hi, n FROM descent)
    UNION ALL
    SELECT marketplace, category, cap, count(*), false
    FROM known
    WHERE price > 10000000
    GROUP BY ALL
),
shown AS (
    SELECT *, if(split, 0, least(n, cap)) AS visible FROM ranges
)
SELECT marketplace, category,
    sum(n) FILTER (NOT split)::BIGINT AS offer_count,
    count(*) FILTER (split) AS split_requests,
    2 + 2 * count(*) FILTER (split) - count(*) AS empty_requests,
    sum(ceil(visible / if(marketplace = 'T', 60, 40)))::BIGINT AS page_requests,
    sum(n - visible) FILTER (NOT split)::BIGINT AS hidden_offers,
    ceil(sum(visible) / if(marketplace = 'T', 3, 1))::BIGINT AS detail_requests
FROM shown
GROUP BY marketplace, category
