WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY slug) AS size
    FROM (SELECT DISTINCT slug, stockcode FROM bundled_products WHERE stockcode IS NOT NULL)
)
SELECT a.slug, b.slug AS other_slug, count(*) AS shared, count(*) / a.size AS coverage,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM ranges a JOIN ranges b ON a.stockcode = b.stockcode AND a.slug != b.slug
GROUP BY a.slug, b.slug, a.size, b.size
