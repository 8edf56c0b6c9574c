-- Stretches of observations without stock.
WITH observed AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY row_id) = 1
),
stocked AS (
    SELECT url, run_ts, stock,
        row_number() OVER (PARTITION BY url ORDER BY run_ts) AS step,
        row_number() OVER (PARTITION BY url, stock <= 0 ORDER BY run_ts) AS step_of_kind
    FROM observed
    WHERE stock IS NOT NULL
),
spells AS (
    SELECT url, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS observations,
        min(step) AS first_step, max(step) AS last_step
    FROM stocked
    WHERE stock <= 0
    GROUP BY url, step - step_of_kind
)
SELECT spells.url, first_run_ts, last_run_ts, observations,
    earlier.stock AS stock_before, later.run_ts AS restocked_at, later.stock AS restocked_to
FROM spells
LEFT JOIN stocked AS earlier ON earlier.url = spells.url AND earlier.step = first_step - 1
LEFT JOIN stocked AS later ON later.url = spells.url AND later.step = last_step + 1
