-- The share of each top category's new products that outlast each age, counted in runs.
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY marketplace ORDER BY run_ts) AS run
    FROM products
    WHERE url IS NOT NULL
),
lives AS (
    SELECT marketplace, min(run) AS first_run, max(run) AS last_run,
        max(max(run)) OVER (PARTITION BY marketplace) AS latest_run,
        first(categories[1] ORDER BY run_ts, row_id) AS top_category
    FROM numbered
    GROUP BY marketplace, url
),
counted AS (
    SELECT marketplace, top_category, (run - first_run)::INT AS age, count(*) AS at_risk,
        count(*) FILTER (run = last_run) AS ended
    FROM (SELECT *, unnest(generate_series(first_run, last_run)) AS run FROM lives)
    WHERE top_category IS NOT NULL AND first_run > 1 AND run < latest_run
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER by_age AS survival
FROM counted
WINDOW by_age AS (PARTITION BY marketplace, top_category ORDER BY age)
