-- The T category that most matches of each B category lie in.
WITH latest AS (
    SELECT * FROM products
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_ts DESC, row_id) = 1
),
named AS (
    SELECT url, marketplace,
        list_distinct([lower(word) FOR word IN regexp_extract_all(name, '[A-Za-z0-9]+')]) AS words
    FROM latest
),
word_rows AS (
    SELECT url, marketplace, len(words) AS size, unnest(words) AS word FROM named
),
pairs AS (
    SELECT b.url AS b_url, t.url AS t_url, count(*) / (b.size + t.size - count(*)) AS similarity
    FROM word_rows AS b JOIN word_rows AS t USING (word)
    WHERE b.marketplace = 'B' AND t.marketplace = 'T'
    GROUP BY b.url, t.url, b.size, t.size
    HAVING 5 * count(*) >= 3 * (b.size + t.size - count(*))
),
best AS (
    SELECT *, count(*) OVER (PARTITION BY b_url) AS candidates
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY b_url ORDER BY similarity DESC, t_url) = 1
),
tally AS (
    SELECT b.category_breadcrumb AS b_category, t.category_breadcrumb AS t_category,
        count(*) AS votes
    FROM best JOIN latest AS b ON b.url = b_url JOIN latest AS t ON t.url = t_url
    WHERE b.category_breadcrumb IS NOT NULL AND t.category_breadcrumb IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(votes) OVER (PARTITION BY b_category)::BIGINT AS all_votes,
    votes / all_votes AS confidence
FROM tally
QUALIFY row_number() OVER (PARTITION BY b_category ORDER BY votes DESC, t_category) = 1
