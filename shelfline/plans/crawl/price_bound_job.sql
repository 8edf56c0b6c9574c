-- The price bound that each category needs, and its plan under the old and the new bound.
WITH RECURSIVE known AS (
    SELECT *, if(marketplace = 'T', 6000, 800) AS cap,
        row_number() OVER (PARTITION BY marketplace, category ORDER BY price DESC) AS place
    FROM offers
    WHERE marketplace IN ('T', 'B') AND category IS NOT NULL AND price >= 0
),
needs AS (
    SELECT marketplace, category,
        greatest(10000000, max(least(price, 9223372036854775806) + 1) FILTER (place > cap))
            AS needed_bound
    FROM known
    GROUP BY ALL
),
bounded AS (
    SELECT *, max(needed_bound) OVER (PARTITION BY marketplace) AS price_bound
    FROM known JOIN needs USING (marketplace, category)
),
descent AS (
    SELECT marketplace, category, price, cap, is_new,
        0::HUGEINT AS lo, if(is_new, price_bound, 10000000)::HUGEINT AS hi,
        count(*) OVER (PARTITION BY marketplace, category, is_new) AS n
    FROM bounded, (VALUES (false), (true)) AS plans(is_new)
    WHERE price <= if(is_new, price_bound, 10000000)
    UNION ALL
    SELECT marketplace, category, price, cap, is_new,
        if(price <= (lo + hi) // 2, lo, (lo + hi) // 2 + 1),
        if(price <= (lo + hi) // 2, (lo + hi) // 2, hi),
        count(*) OVER (PARTITION BY marketplace, category, is_new, lo, price <= (lo + hi) // 2)
    FROM descent
    WHERE n > cap AND lo < hi
),
planned AS (
    SELECT marketplace, category,
        count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new,
        sum(n - cap) FILTER (is_new AND n > cap) AS hidden
    FROM (SELECT DISTINCT * EXCLUDE (price) FROM descent WHERE n <= cap OR lo = hi)
    GROUP BY ALL
)
SELECT marketplace, category, needed_bound, price_bound,
    count(*) FILTER (price >= 10000000) AS open_before,
    count(*) FILTER (price >= price_bound) AS open_after,
    coalesce(old, 0) AS ranges_before, coalesce(new, 0) AS ranges_after,
    coalesce(hidden, 0)::BIGINT AS still_hidden
FROM bounded LEFT JOIN planned USING (marketplace, category)
GROUP BY ALL
