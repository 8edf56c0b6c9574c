-- Each url that T's listings show in a run, with the first reply that settles its product there.
WITH states AS (
    SELECT DISTINCT capture_id, run_ts, url,
        regexp_extract(body, '(?s)<section class="css-1dq1dix">(.*?)</section>', 1) AS counts,
        regexp_extract(body, '(?s)window\.__cache=(.*?\}\});', 1) AS state
    FROM listing_pages
    WHERE marketplace = 'T' AND status BETWEEN 200 AND 299
),
entries AS (
    SELECT capture_id, run_ts, key, min(id) AS place, last(value ORDER BY id) AS entry
    FROM states, json_each(CASE WHEN json_valid(state) THEN state END)
    GROUP BY capture_id, run_ts, key
),
pages AS (
    SELECT capture_id,
        regexp_extract_all(counts, '<strong>(.*?)</strong>', 1)[-1].replace('.', '') AS count_text,
        list_transform(['page', 'pmin', 'pmax'], lambda name: coalesce(try_cast(
            regexp_extract(regexp_extract(url, '[?&]' || name || '=([^&#]*)', 1), '^-?\d+$')
        AS BIGINT), 0)) AS asked
    FROM states
),
unsplit AS (
    SELECT capture_id FROM pages
    WHERE regexp_full_match(count_text, '-?\d+') AND NOT (
        asked[1] = 1 AND try_cast(count_text AS BIGINT) > 6000
        AND asked[3] <> 0 AND asked[3] > asked[2])
),
listed AS (
    SELECT capture_id, unnest(first(entry ORDER BY place) ->> '$.products[*].id') AS key
    FROM entries JOIN unsplit USING (capture_id)
    WHERE starts_with(entries.key, '$ROOT_QUERY.searchProduct')
    GROUP BY capture_id
),
messages AS (
    SELECT DISTINCT run_ts, entry ->> 'url' AS url,
        string_split(replace(url, 'https://t.example/', ''), '/') AS parts,
        CASE WHEN parts[1] <> '' THEN nullif(split_part(parts[2], '?', 1), '') END AS product_key,
        CASE WHEN product_key IS NOT NULL THEN parts[1] END AS shop_domain
    FROM listed JOIN entries USING (capture_id, key)
    WHERE url IS NOT NULL
),
exchanges AS (
    SELECT capture_id, run_ts, list_transform([request_body, body], lambda text: CASE
        WHEN NOT json_valid(text) THEN NULL
        WHEN json_type(text) = 'OBJECT' THEN [text::JSON]
        ELSE json_extract(text, '$[*]') END) AS sides
    FROM detail_replies
    WHERE marketplace = 'T' AND status BETWEEN 200 AND 299
),
answers AS (
    SELECT capture_id, pos, run_ts, request ->> '$.variables.shopDomain' AS shop_domain,
        request ->> '$.variables.productKey' AS product_key,
        reply ->> '$.data.pdpGetLayout' AS layout,
        list_filter(json_extract(layout, '$.components[*]'),
                    lambda part: (part ->> 'name') = 'new_variant_options')[1] AS variants
    FROM (
        SELECT capture_id, run_ts, unnest(range(len(sides[2])))::INT AS pos,
            unnest(sides[1]) AS request, unnest(sides[2]) AS reply
        FROM exchanges
    )
    WHERE json_type(reply, 'data') = 'OBJECT'
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, shop_domain, product_key ORDER BY capture_id, pos) = 1
)
SELECT run_ts, url, shop_domain, product_key,
    CASE WHEN product_key IS NULL THEN 'unusable'
         WHEN capture_id IS NULL THEN 'unanswered'
         WHEN layout IS NULL THEN 'no_product'
         ELSE 'product' END AS outcome,
    capture_id, pos,
    CASE WHEN variants IS NULL THEN (layout IS NOT NULL)::INT
         ELSE coalesce(json_array_length(variants, '$.data[0].children')::BIGINT, 0)
    END AS product_rows
FROM messages LEFT JOIN answers USING (run_ts, shop_domain, product_key)
