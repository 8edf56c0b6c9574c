-- Each offer with the final price range that holds it.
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
)
SELECT offer_id, marketplace, category, price, lo, hi, n AS range_offers, n > cap AS at_risk
FROM descent
WHERE n <= cap OR lo = hi
UNION ALL
SELECT offer_id, marketplace, category, price, 10000001, NULL,
    count(*) OVER above, count(*) OVER above > cap
FROM known
WHERE price > 10000000
WINDOW above AS (PARTITION BY marketplace, category)
