WITH listed AS (
    SELECT feed, slug, product_key, {{capitalized:brand}} AS brand,
        count(DISTINCT product_key) OVER (PARTITION BY feed, slug) AS size
    FROM {{listings}}
    WHERE product_key IS NOT NULL
), brands AS (
    SELECT feed, slug, brand, size, count(DISTINCT product_key) AS products
    FROM listed
    WHERE brand != ''
    GROUP BY ALL
)
SELECT feed, slug,
    row_number() OVER (PARTITION BY feed, slug ORDER BY products DESC, brand)::INTEGER AS place,
    brand, products, products / size AS share
FROM brands
QUALIFY place <= 5
