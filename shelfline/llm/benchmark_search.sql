-- The 20 best documents for each benchmark item, by scoring every document that shares a term.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
counts AS (SELECT is_item, id, term, count(*) AS tf FROM terms GROUP BY ALL),
asked AS (SELECT id AS item_id, term, tf AS repeats FROM counts WHERE is_item),
postings AS (SELECT id AS doc_id, term, tf FROM counts WHERE NOT is_item),
corpus AS (SELECT count(DISTINCT doc_id) AS size, sum(tf) AS length FROM postings),
weights AS (
    SELECT term, floor(1000 * ln((2 * size + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, size
),
norms AS (
    SELECT doc_id, 100 - 25 + (25 * sum(tf) * size) // length AS m
    FROM postings, corpus
    GROUP BY doc_id, size, length
),
scores AS (
    SELECT item_id, doc_id,
        sum(repeats * w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
