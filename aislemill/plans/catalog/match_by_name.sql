WITH described AS (
    SELECT feed, product_key, replace(lower(package_size), ' ', '') AS size,
        regexp_extract_all(lower(coalesce(brand, '')), '[\p{L}\p{N}]+') AS brand_words,
        regexp_extract_all(lower(coalesce(name, '')), '[\p{L}\p{N}]+') AS name_words
    FROM {{products}}
), sets AS (
    SELECT *, list_distinct(
        list_filter(name_words, lambda word: NOT list_contains(brand_words, word))) AS words
    FROM described
    WHERE len(brand_words) > 0
), pairs AS (
    SELECT a.product_key AS stockcode, b.product_key AS product_id,
        len(list_intersect(a.words, b.words)) AS shared,
        shared / len(list_distinct(a.words || b.words)) AS similarity
    FROM sets a JOIN sets b ON a.brand_words = b.brand_words AND a.size = b.size
    WHERE a.feed = 'bundled' AND b.feed = 'results'
)
SELECT stockcode, product_id, similarity, count(*) OVER (PARTITION BY stockcode) AS candidates
FROM pairs
WHERE shared > 0 AND similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY similarity DESC, product_id) = 1
